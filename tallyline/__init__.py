"""Reconcile purchase orders against invoices on Apache Spark."""

import sys

from pyspark import cloudpickle

from tallyline.ledger import Ledger
from tallyline.session import build_session
from tallyline.sources.store import Store
from tallyline.sources.tables import read_ledger

__all__ = ["Ledger", "Store", "build_session", "read_ledger"]

# Pickle the few executor-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
