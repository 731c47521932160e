"""Registry of all plans, keyed by name."""

import inspect

from tallyline.plans import (
    analytics,
    audits,
    inbox,
    ingest,
    predictions,
    reports,
    streams,
    upkeep,
)

PLANS = {
    name: plan
    for module in (
        reports,
        inbox,
        ingest,
        upkeep,
        audits,
        analytics,
        streams,
        predictions,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
