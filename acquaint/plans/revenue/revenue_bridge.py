"""Month-over-month revenue bridge."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lead, when, zeroifnull

from acquaint.functions.money import sum_revenue
from acquaint.operators.frames import fan_out
from acquaint.sources.feeds import get_monthly_account_payments


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's change in revenue by type of account movement.

    ``opening`` is the previous month's revenue and ``closing`` is the current month's. Six
    movements sum to the difference: ``gained`` from first-time payers, ``regained`` from
    reactivated accounts, ``expanded`` and ``contracted`` from accounts that paid more or less than
    in the previous month, ``lost`` from accounts that paid in the previous month but not this one,
    and ``anonymous``, the change in payments without an account.

    A month is included if it or the previous month has payments, up to the last month with any.
    """
    month = col("month_start")
    amount = col("amount")
    # Each monthly amount is the closing value of its month and the opening value of the next.
    closing_and_opening_rows = fan_out(
        ["month_start", "before", "now"],
        [(month, None, amount), (add_months(month, 1), amount, None)],
    )
    account_months = (
        get_monthly_account_payments(spark, data_dir)
        .repartition("account_id")
        .select("account_id", closing_and_opening_rows)
        .groupBy("account_id", "month_start")
        .agg(F.max("before").alias("before"), F.max("now").alias("now"))
        .withColumn(
            "is_first", month == F.min(month).over(Window.partitionBy("account_id"))
        )
    )

    previous = col("before")
    current = col("now")
    is_first = col("is_first")
    account_movements = {
        "gained": when(is_first, current),
        "regained": when(~is_first & previous.isNull(), current),
        "expanded": when(current > previous, current - previous),
        "contracted": when(current < previous, current - previous),
        "lost": when(current.isNull(), -previous),
    }
    has_account = col("account_id").isNotNull()
    movements = {
        "opening": previous,
        **{name: when(has_account, value) for name, value in account_movements.items()},
        "anonymous": when(~has_account, zeroifnull(current) - zeroifnull(previous)),
        "closing": current,
    }
    # Drop the last row, which is the month after the data ends. The unpartitioned window is safe
    # because there is only one row per month.
    return (
        account_months.groupBy("month_start")
        .agg(*[sum_revenue(value).alias(name) for name, value in movements.items()])
        .withColumn("next_month", lead(month).over(Window.orderBy(month)))
        .filter("next_month IS NOT NULL")
        .drop("next_month")
    )
