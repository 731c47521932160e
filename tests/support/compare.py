"""Helpers for comparing query results as multisets, ignoring row order."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb

from tallyline.plans import sql
from tallyline.plans.catalog import PLANS
from tallyline.schemas import SCHEMAS
from tallyline.sources.tables import table_path


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows):
    """Convert a DataFrame or a list of rows to a multiset."""
    return Counter(
        map(_to_hashable, rows if isinstance(rows, list) else rows.collect())
    )


def connect_duckdb(data_dir, *statement_names):
    """Open DuckDB with a view per table in `data_dir` and materialize each named statement as a table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    for name in statement_names:
        connection.execute(f"CREATE TABLE {name} AS {sql.build_statement(name)}")
    return connection


def query(connection, sql_text):
    return connection.sql(sql_text).fetchall()


def run_named_statement(data_dir, name):
    """Run a named SQL statement against `data_dir` in DuckDB and return the rows as a multiset."""
    return to_multiset(query(connect_duckdb(data_dir), sql.build_statement(name)))


@contextmanager
def running_plans(spark, runs):
    """Yield a dict mapping each (plan name, data directory) pair to a future of (DataFrame, row multiset).

    Plans run concurrently because small Spark jobs spend most of their time waiting.
    """

    def run_plan(plan_name, data_dir):
        result_df = PLANS[plan_name](spark, data_dir)
        return result_df, to_multiset(result_df)

    pool = ThreadPoolExecutor(4)
    try:
        yield {run: pool.submit(run_plan, *run) for run in runs}
    finally:
        pool.shutdown(cancel_futures=True)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
