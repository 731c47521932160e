"""Match credit notes to the charges that they reverse.

Credits and charges are matched within an account, keyed by order, item and unit price. Each credit changes the
balances available to the next, so an account must be processed sequentially. Spark filters to the few accounts
that have a credit and sorts their lines. Each task then streams through them, keeping only the current account's
charge ids and open balances in memory, and looks up each credit's charge in logarithmic time.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyline.functions.money import PRICE
from tallyline.ledger import Ledger
from tallyline.operators.skew import join_skewed
from tallyline.schemas import ORDER_ITEM_KEY
from tallyline.tasks import to_arrow_batches, iter_rows
from tallyline.workspace import materialize

_ACCOUNT_KEYS = [*ORDER_ITEM_KEY, "price"]
_FAN_OUT = 16


class _OpenBalanceTree:
    """A max segment tree over the open balances of an account's charges, in cents and indexed in billing order."""

    def __init__(self):
        self.cents, self._places = [], defaultdict(list)
        self._levels = [self.cents]

    def put(self, index: int, cents: int) -> None:
        """Set the open balance of the charge at `index`, appending a charge if it is the next unused index."""
        if index < len(self.cents):
            old_balance_indices = self._places[self.cents[index]]
            del old_balance_indices[bisect_left(old_balance_indices, index)]
        insort(self._places[cents], index)
        for level in self._levels:
            level[index : index + 1] = [cents]
            index //= _FAN_OUT
            cents = max(level[index * _FAN_OUT : (index + 1) * _FAN_OUT])
        if len(self._levels[-1]) == _FAN_OUT:
            self._levels.append([cents])

    def holding(self, cents: int) -> Iterator[int]:
        """Iterate over indices with a balance of exactly `cents`, then at least `cents`, each in descending order."""
        return chain(
            reversed(self._places.get(cents, ())),
            self._at_least(cents, len(self._levels) - 1, 0),
        )

    def _at_least(self, cents: int, depth: int, start: int) -> Iterator[int]:
        level = self._levels[depth]
        for index in reversed(range(start, min(start + _FAN_OUT, len(level)))):
            if level[index] >= cents:
                yield from (
                    self._at_least(cents, depth - 1, index * _FAN_OUT)
                    if depth
                    else [index]
                )


def _settle(lines: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the match result for each credit in one account. The lines must be in billing order."""
    charges = []
    balances = _OpenBalanceTree()
    charge_invoice_ids = set()
    for order_id, item_code, _, line_id, invoice_id, cents in lines:
        if cents > 0:
            balances.put(len(charges), cents)
            charges.append((line_id, invoice_id))
            charge_invoice_ids.add(invoice_id)
            continue
        credit = line_id, invoice_id, order_id, item_code, -cents
        charge_index = next(
            (
                index
                for index in balances.holding(-cents)
                if charges[index][1] != invoice_id
            ),
            None,
        )
        if charge_index is None:
            has_candidates = len(charge_invoice_ids) > (
                invoice_id in charge_invoice_ids
            )
            yield *credit, (
                "EXCEEDS_CHARGE" if has_candidates else "NO_CHARGE"
            ), None, None, None
        else:
            balances.put(charge_index, balances.cents[charge_index] + cents)
            yield *credit, "MATCHED", *charges[charge_index], balances.cents[
                charge_index
            ]


def _settle_accounts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    accounts = groupby(iter_rows(batches), itemgetter(0, 1, 2))
    int64, string = pa.int64(), pa.string()
    output_types = [int64, string, string, string, int64, string, int64, string, int64]
    return to_arrow_batches(
        chain.from_iterable(_settle(lines) for _, lines in accounts), output_types
    )


def match_credit_notes(ledger: Ledger) -> DataFrame:
    """Return one row per invoice line with a negative total, with the reversed charge and its remaining balance.

    A credit's candidates are the positive lines of its account on other invoices dated no later than its own.
    Credits are processed by invoice time and line id. Each matches the latest candidate whose open balance equals
    its amount, falling back to the latest with a larger balance. The `status` is MATCHED, NO_CHARGE if there are
    no candidates, or EXCEEDS_CHARGE if none has a sufficient balance.
    """
    cents_columns = {
        "price": expr("bigint(abs(unit_price) * 100)"),
        "cents": expr("bigint(total_price * 100)"),
    }
    lines = ledger.billed_lines.withColumns(cents_columns)
    credited_accounts = (
        lines.filter("total_price < 0")
        .groupBy(_ACCOUNT_KEYS)
        .agg(F.max("invoiced_at").alias("last_credit_at"))
    )
    match_results = (
        join_skewed(lines, materialize(credited_accounts), _ACCOUNT_KEYS)
        .filter("cents != 0 AND invoiced_at <= last_credit_at")
        .repartition(*_ACCOUNT_KEYS)
        .sortWithinPartitions(*_ACCOUNT_KEYS, "invoiced_at", col("cents") < 0, "id")
        .select(*_ACCOUNT_KEYS, "id", "invoice_id", "cents")
        .mapInArrow(
            _settle_accounts,
            "line_id bigint, invoice_id string, purchase_order_id string, item_code string, credit_amount bigint, "
            "status string, reversed_line_id bigint, reversed_invoice_id string, remaining_amount bigint",
        )
    )
    amount_columns = ["credit_amount", "remaining_amount"]
    return match_results.withColumns(
        {name: expr(f"CAST({name} * 0.01 AS {PRICE})") for name in amount_columns}
    )
