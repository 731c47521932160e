"""Models trained on earlier ledger data and evaluated on later data."""

import json
import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyline.learning import anomalies, billing_delay, line_matcher, price_risk
from tallyline.plans.defaults import BOOK_YEAR
from tallyline.sources.files import Folder
from tallyline.sources.tables import read_ledger
from tallyline.workspace import new_folder_path, write_table

LAST_QUARTER = datetime(BOOK_YEAR, 10, 1)
LAST_FOUR_MONTHS = datetime(BOOK_YEAR, 9, 1)

_log = logging.getLogger(__name__)


def _write_predictions(
    df: DataFrame, evaluate: Callable[[DataFrame], dict], work_dir: str | None
) -> DataFrame:
    """Write the table `predictions` and, beside it, their figures as `quality.json`."""
    output_dir = work_dir or new_folder_path(df.sparkSession, "model")
    written_df = write_table(df, f"{output_dir}/predictions")
    metrics_json = json.dumps(evaluate(written_df))
    Folder(df.sparkSession, output_dir).create_text("quality.json", metrics_json)
    _log.info("Quality of the predictions in %s: %s", output_dir, metrics_json)
    return written_df


def predict_price_discrepancy(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = LAST_QUARTER,
) -> DataFrame:
    """Predict the probability of a price discrepancy for each ordered item on a post-cutoff invoice."""
    predictions_df = price_risk.predict_price_discrepancy(
        read_ledger(spark, data_dir), cutoff
    )
    return _write_predictions(predictions_df, price_risk.price_risk_quality, work_dir)


def predict_days_to_first_invoice(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = LAST_FOUR_MONTHS,
) -> DataFrame:
    """Predict the number of days until the first invoice for each post-cutoff order."""
    predictions_df = billing_delay.predict_days_to_first_invoice(
        read_ledger(spark, data_dir), cutoff
    )
    return _write_predictions(
        predictions_df, billing_delay.billing_delay_quality, work_dir
    )


def suggest_order_line(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: datetime = LAST_QUARTER,
) -> DataFrame:
    """Suggest an order line for each post-cutoff invoice line, using only description, quantity and price."""
    suggestions_df = line_matcher.suggest_order_line(
        read_ledger(spark, data_dir), cutoff
    )
    return _write_predictions(
        suggestions_df, line_matcher.line_matcher_quality, work_dir
    )


def invoice_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all invoices by an anomaly score based on amounts, prices, timing and items."""
    return anomalies.score_invoice_anomalies(read_ledger(spark, data_dir))
