"""Two reports defined in SQL files, which also serve as usage examples for the runner."""

from datetime import datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from acquaint.functions.times import TimestampLike
from acquaint.sql.runner import run_query, run_script

_PACKAGE_FILES = resources.files(__package__)


def regional_orders_in_period(
    spark: SparkSession,
    data_dir: str,
    *,
    start: TimestampLike = "1996-01-01",
    stop: TimestampLike = "1998-01-01"
) -> DataFrame:
    """Aggregate orders, buyers and order value per region over ``[start, stop)``."""
    sql = (_PACKAGE_FILES / "regional_orders_in_period.sql").read_text(encoding="utf-8")
    period = {"start": start, "stop": stop}
    parameters = {
        name: datetime.fromisoformat(str(value)) for name, value in period.items()
    }
    return run_query(spark, data_dir, sql, parameters)


def revenue_by_payer_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue by new, returning and anonymous payers.

    A payer counts as new for the entire month of their first paid payment.
    """
    with resources.as_file(_PACKAGE_FILES / "revenue_by_payer_kind.sql") as script_file:
        return run_script(spark, data_dir, str(script_file))
