import math
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, struct

from acquaint.functions.money import round_to_cents
from acquaint.functions.text import normalize_code
from acquaint.functions.times import (
    truncate_to_hour,
    interval_to_microseconds,
    timestamp_literal,
    truncate_to_month,
    time_bucket,
    truncate_to_week,
)
from tests.support import at, evaluate_expression


def cents_as_printed(price: float | None) -> Decimal:
    if price is None or not math.isfinite(price) or abs(price) >= 1e16:
        return Decimal(0)
    return Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_round_to_cents_uses_shortest_decimal_representation(spark):
    rng = random.Random(1)
    prices = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        1.005,
        -2.675,
        0.004999,
        1e16,
        1e16 - 2,
        1e300,
    ]
    prices += [2.0**power for power in range(-20, 60)]
    prices += [
        rng.randrange(-(10**n), 10**n) / 1000 for n in range(1, 20) for _ in range(2000)
    ]
    assert evaluate_expression(spark, round_to_cents("x"), "double", prices) == list(
        map(cents_as_printed, prices)
    )


def test_normalize_code_only_trims_spaces_and_lowercases_ascii(spark):
    codes = {
        " WeB ": "web",
        "\tWEB": "\tweb",
        "ÉTE": "Éte",
        "A B": "a b",
        " ": None,
        None: None,
    }
    assert evaluate_expression(spark, normalize_code("x"), "string", codes) == list(
        codes.values()
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    time_fields = struct(
        truncate_to_hour("x"),
        truncate_to_week("x"),
        truncate_to_month("x"),
        interval_to_microseconds(col("x") - timestamp_literal("2024-03-10")),
    )
    assert evaluate_expression(
        spark, time_fields, "timestamp_ntz", [at("2024-03-10 02:30:00.000001")]
    ) == [(at("2024-03-10 02:00"), date(2024, 3, 4), date(2024, 3, 1), 9_000_000_001)]


def test_interval_to_microseconds_is_exact_over_full_datetime_range(spark):
    duration = interval_to_microseconds(
        timestamp_literal(datetime.min) - timestamp_literal(datetime.max)
    )
    expected = (datetime.min - datetime.max) // timedelta(microseconds=1)
    assert evaluate_expression(spark, duration, "int", [0]) == [expected]


def test_time_buckets_have_constant_width_across_unix_epoch(spark):
    times = [
        "1969-12-31 23:59:59.5",
        "1970-01-01",
        "1970-01-01 00:29:59.9",
        "1970-01-01 00:30",
    ]
    bucket = time_bucket("x", timedelta(minutes=30))
    first, *others = evaluate_expression(spark, bucket, "timestamp_ntz", map(at, times))
    assert [other - first for other in others] == [1, 1, 2]


def test_timestamp_literal_rejects_time_zone():
    with pytest.raises(ValueError, match="time zone"):
        timestamp_literal("2024-01-01T00:00+02:00")
