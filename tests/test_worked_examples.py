"""Test reports on small inputs against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest

from acquaint.catalog import REPORTS
from acquaint.plans.profiling.column_profile import profile_columns
from acquaint.sources.schemas import SCHEMAS
from tests.support import (
    make_account,
    add_file,
    add_rows,
    at,
    to_multiset,
    make_event,
    make_payment,
    collect_multiset,
    update,
)

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))


@pytest.fixture
def given(data_dir):
    """Return a function that populates the given tables and creates the rest as empty tables."""
    return lambda **tables: add_rows(
        data_dir, **{name: tables.get(name, []) for name in SCHEMAS}
    )


@pytest.fixture
def report(spark, data_dir):
    return lambda name, **options: collect_multiset(
        REPORTS[name](spark, data_dir, **options)
    )


class TestOrders:
    @pytest.fixture(autouse=True)
    def orders(self, given):
        order_rows = [
            (1, 1.005, "2024-01-31"),
            (1, 2.0, "2024-04-01"),
            (2, 3.01, "2024-01-01"),
        ]
        order_rows += [(3, float("nan"), None), (None, 9.0, "2024-04-01")]
        given(
            region=[{"r_regionkey": 0, "r_name": "north"}],
            nation=[{"n_nationkey": 0, "n_name": "isle", "n_regionkey": 0}],
            customer=[{"c_custkey": key, "c_nationkey": 0} for key in range(1, 5)],
            orders=[
                {
                    "o_orderkey": n,
                    "o_custkey": customer_key,
                    "o_totalprice": price,
                    "o_orderdate": order_date,
                }
                for n, (customer_key, price, order_date) in enumerate(order_rows)
            ],
        )

    def test_region_order_count_includes_nan_prices(self, report):
        assert report("orders_by_region") == to_multiset(
            ("north", 4, 3, Decimal("6.02"))
        )

    def test_trend_compares_to_previous_month_with_orders(self, report):
        assert report("monthly_order_trend") == to_multiset(
            (None, JAN, 2, Decimal("4.02"), None, None),
            (None, APR, 1, 2, -1, Decimal("-2.02")),
        )

    def test_top_customers_breaks_ties_by_lowest_key(self, report):
        assert report("top_customers", per_nation=1) == to_multiset(
            ("isle", 1, 1, None, Decimal("3.01"))
        )

    def test_customer_with_order_on_cutoff_is_not_dormant(self, report):
        assert {row[0] for row in report("dormant_customers", cutoff=JAN)} == {3, 4}
        assert {row[0] for row in report("dormant_customers", cutoff=APR)} == {2, 3, 4}


class TestAccounts:
    def test_retention_includes_week_zero_and_skips_inactive_weeks(self, given, report):
        given(
            accounts=[
                make_account(1, "2024-01-07 23:59"),
                make_account(2),
                make_account(3, "2024-01-08"),
            ],
            activity_log=[
                make_event(1),
                make_event(2),
                make_event(3, 1, "2024-01-15"),
                make_event(4, 3, "2024-01-07"),
            ],
        )
        assert report("signup_retention") == to_multiset(
            (JAN, 0, 2, 1, 0.5), (JAN, 2, 2, 1, 0.5), (date(2024, 1, 8), 0, 1, 0, 0.0)
        )

    def test_funnel_requires_ordered_steps_within_conversion_window(
        self, given, report
    ):
        step_days_by_outcome = {
            (1, 1, 1): (2, 2, 2),
            (1, 0, 0): (3, 2, 4),
            (1, 1, 0): (2, 4, 5),
            (0, 0, 0): (1, 2, 3),
        }
        tables = {"accounts": [make_account(99)], "activity_log": [], "payments": []}
        for n, days in enumerate(step_days_by_outcome.values()):
            view_date, checkout_date, payment_date = (f"2024-01-0{day}" for day in days)
            tables["accounts"].append(make_account(n, "2024-01-02", channel_id=n))
            tables["activity_log"] += [
                make_event(n, n, view_date),
                make_event(n + 10, n, checkout_date, "checkout"),
            ]
            tables["payments"].append(make_payment(n, n, payment_date))
        given(**tables)
        assert report("signup_funnel", since="2024-01-02", limit_days=3) == to_multiset(
            *[(n, 1, *outcome) for n, outcome in enumerate(step_days_by_outcome)]
        )

    def test_referral_roots_handles_missing_referrers_and_cycles(self, given, report):
        referrers = {1: 99, 2: 1, 3: 2, 4: 4, 5: 4}
        given(
            accounts=[
                make_account(account_id, referrer_id=referrer_id)
                for account_id, referrer_id in referrers.items()
            ]
        )
        assert report("referral_roots") == to_multiset(
            (1, 1, 0, 3),
            (2, 1, 1, 3),
            (3, 1, 2, 3),
            (4, None, None, None),
            (5, None, None, None),
        )

    def test_plan_changes_ignores_updates_that_keep_the_same_plan(self, given, report):
        plans = ["free", "plus", "free", "plus"]
        given(
            accounts=[make_account(1, plan_code="free")],
            account_updates=[update(n, plan_code=plan) for n, plan in enumerate(plans)]
            * 2
            + [update(-1, 1, "2024-02-01", "plus", change_kind="delete")],
        )
        assert report("plan_changes") == to_multiset(
            (JAN, "free", "plus", 2, 1),
            (JAN, "plus", "free", 1, 1),
            (FEB, "plus", None, 1, 1),
        )


class TestActivity:
    def test_session_spans_midnight_and_gap_equal_to_timeout(self, given, report):
        start = "2024-01-01 23:45"
        end = "2024-01-02 00:15"
        next_start = "2024-01-02 00:45:00.000001"
        events = [
            make_event(2, 1, start, "open", product_id=5),
            make_event(1, 1, start, None, product_id=5),
        ]
        given(
            activity_log=[
                *events,
                *events,
                make_event(3, 1, end, "save"),
                make_event(4, 1, next_start),
            ]
        )
        assert report("activity_sessions") == to_multiset(
            (1, at(start), at(end), None, "save", 3, 1),
            (1, at(next_start), at(next_start), "view", "view", 1, 0),
        )
        assert report("event_transitions") == to_multiset(
            (None, "open", 1, 1.0), ("open", "save", 1, 1.0)
        )

    def test_payload_census_counts_type_of_last_value_per_top_level_key(
        self, given, report
    ):
        # The truncated payload is synthetic test data.
        payloads = [
            '{"n":1,"a.b":{"n":[]}}',
            '{"n":"x","\\u006e":2,"N":null}',
            '{"n":"3"}',
        ]
        payloads.append('{"n":4')
        events = [
            make_event(n, 1, f"2024-0{n}-01", payload=payload)
            for n, payload in enumerate(payloads, 1)
        ]
        given(activity_log=events * 2)
        jan_ts, feb_ts, mar_ts = (at(str(month)) for month in (JAN, FEB, MAR))
        assert report("payload_field_census") == to_multiset(
            ("n", "number", 2, jan_ts, feb_ts),
            ("n", "string", 1, mar_ts, mar_ts),
            ("N", "null", 1, feb_ts, feb_ts),
            ("a.b", "object", 1, jan_ts, jan_ts),
        )

    def test_unusual_days_flags_outage_and_spike_but_not_weekends_or_later_days(
        self, given, report
    ):
        days = [JAN + timedelta(n) for n in range(56)]
        counts = {day: 20 if day.weekday() < 5 else 8 for day in days} | {
            days[24]: 0,
            days[36]: 60,
        }
        timestamps = [str(day) for day in days for _ in range(counts[day])]
        given(
            activity_log=[
                make_event(event_id, 1, ts) for event_id, ts in enumerate(timestamps)
            ]
        )
        rows = report("unusual_days")
        assert len(rows) == 35
        assert to_multiset(*[row for row in rows if row[-1]]) == to_multiset(
            (days[24], "view", 0, 20, -20.0, True),
            (days[36], "view", 60, 20, 40.0, True),
        )


class TestRevenue:
    def test_revenue_uses_plan_as_of_payment_time(self, given, report):
        given(
            accounts=[make_account(1, plan_code="free")],
            account_updates=[
                update(2, 1, "2024-02-01", "team"),
                update(1, 1, "2024-02-01", "plus"),
                update(3, 1, "2024-02-20", "plus", change_kind="delete"),
            ],
            payments=[make_payment(n, 1, f"2024-0{n}-01", str(n)) for n in (1, 2, 3)],
        )
        assert report("revenue_by_plan") == to_multiset(
            (JAN, "free", 1, 1), (FEB, "team", 1, 2), (MAR, None, 1, 3)
        )

    def test_concentration_ranks_only_payers_with_positive_spend(self, given, report):
        amounts = [(1, "25"), (2, "50"), (3, "25"), (4, "5"), (4, "-5"), (None, "99")]
        given(
            payments=[
                make_payment(n, account_id, amount=amount)
                for n, (account_id, amount) in enumerate(amounts)
            ]
        )
        assert report("spend_concentration") == to_multiset(
            (2, 50, 1, 4, 0.5), (1, 25, 2, 7, 0.75), (3, 25, 3, 10, 1.0)
        )

    def test_lift_counts_distinct_buyers(self, given, report):
        purchases = [(1, 7), (1, 7), (1, 8), (2, 7), (2, 8), (3, 7), (3, 9), (4, 6)]
        given(
            payments=[
                make_payment(n, account_id, product_id=product_id)
                for n, (account_id, product_id) in enumerate(purchases)
            ]
        )
        frequent_pair = (7, 8, 2, 3, 2, 4 / 3)
        rare_pair = (7, 9, 1, 3, 1, 4 / 3)
        assert report("products_bought_together") == to_multiset(frequent_pair)
        assert report("products_bought_together", min_common_buyers=1) == to_multiset(
            frequent_pair, rare_pair
        )

    def test_rollup_distinguishes_null_category_from_subtotal(self, given, report):
        given(
            products=[{"product_id": 7, "category": "toys"}],
            payments=[make_payment(1, product_id=7), make_payment(2, product_id=8)],
        )
        assert report("revenue_rollup") == to_multiset(
            *[
                (level, category, None, 1, 1, 1)
                for level in ("both", "category")
                for category in ("toys", None)
            ],
            *[(level, None, None, 2, 1, 2) for level in ("channel_kind", "total")],
        )

    def test_bridge_and_cohorts_track_payers_across_months(self, given, report):
        payment_rows = [
            (1, JAN, 10),
            (1, FEB, 15),
            (1, MAR, 12),
            (2, JAN, 4),
            (2, MAR, 6),
            (None, APR, 9),
        ]
        given(
            accounts=[
                make_account(1),
                make_account(2),
                make_account(3, "2024-02-10"),
                make_account(4, "2022-05-05"),
            ],
            payments=[
                make_payment(n, account_id, *map(str, rest))
                for n, (account_id, *rest) in enumerate(payment_rows)
            ],
        )
        assert report("revenue_bridge") == to_multiset(
            (JAN, 0, 14, 0, 0, 0, 0, 0, 14),
            (FEB, 14, 0, 0, 5, 0, -4, 0, 15),
            (MAR, 15, 0, 6, 0, -3, 0, 0, 18),
            (APR, 18, 0, 0, 0, 0, -18, 9, 9),
        )
        assert report("cohort_revenue") == to_multiset(
            (date(2022, 5, 1), 0, 1, 0, 0, 0.0, True),
            (JAN, 0, 2, 2, 14, 7.0, False),
            (JAN, 1, 2, 1, 15, 14.5, False),
            (JAN, 2, 2, 2, 18, 23.5, False),
            (FEB, 0, 1, 0, 0, 0.0, False),
        )

    def test_bridge_closing_balance_matches_total_monthly_revenue(
        self, spark, sample_dir
    ):
        by_plan_df = REPORTS["revenue_by_plan"](spark, sample_dir)
        bridge_rows = REPORTS["revenue_bridge"](spark, sample_dir).collect()
        monthly_totals = collect_multiset(
            by_plan_df.groupBy("month_start").sum("revenue")
        )
        assert (
            to_multiset(*[(row.month_start, row.closing) for row in bridge_rows])
            == monthly_totals
        )
        assert all(sum(row[1:-1]) == row.closing for row in bridge_rows)
        assert any(row.anonymous for row in bridge_rows)

    def test_payer_is_new_for_entire_month_of_first_paid_payment(self, given, report):
        refunded = [
            make_payment(1, 2, str(JAN)),
            make_payment(1, 2, revision=2, pay_status="refunded"),
        ]
        paid_rows = [
            (1, JAN, "3"),
            (1, "2024-01-31 23:59", "4"),
            (1, FEB, None),
            (2, FEB, "-2"),
        ]
        paid_rows.append((None, FEB, "9"))
        payments = [
            make_payment(n, account_id, str(paid_at), amount)
            for n, (account_id, paid_at, amount) in enumerate(paid_rows, 2)
        ]
        given(payments=refunded + payments * 2)
        assert report("revenue_by_payer_kind") == to_multiset(
            (JAN, "new", 2, 1, 7),
            (FEB, "returning", 1, 1, 0),
            (FEB, "new", 1, 1, -2),
            (FEB, "anonymous", 1, 0, 9),
        )

    def test_reconciliation_prefers_same_product_checkout_over_later_checkout(
        self, given, report
    ):
        minute_by_product = {7: "01", 8: "02", 9: "00"}
        given(
            activity_log=[
                make_event(
                    product_id,
                    1,
                    f"2024-01-01 10:{minute}",
                    "checkout",
                    product_id=product_id,
                )
                for product_id, minute in minute_by_product.items()
            ],
            payments=[
                make_payment(n, 1, "2024-01-01 10:06", str(n), product_id=n)
                for n in (7, 9)
            ],
        )
        assert report("checkout_reconciliation", within_minutes=5) == to_multiset(
            (JAN, "matched", 1, 7), (JAN, "other_product", 1, 9)
        )

    def test_payment_is_reconciled_against_latest_checkout(self, given, report):
        given(
            activity_log=[
                make_event(1, 1, "2024-01-01 10:00", "checkout", product_id=7)
            ],
            payments=[
                make_payment(1, 1, "2024-01-01 10:05", "1", product_id=7),
                make_payment(2, 1, "2024-01-01 10:00", "2", product_id=8),
                make_payment(3, 1, "2024-01-01 10:06", "4", product_id=7),
                make_payment(4, 1, "2024-01-01 09:59", "8", product_id=7),
                make_payment(5, None, "2024-01-01 10:00", "16"),
            ],
        )
        assert report("checkout_reconciliation", within_minutes=5) == to_multiset(
            (JAN, "matched", 1, 1),
            (JAN, "other_product", 1, 2),
            (JAN, "no_checkout", 2, 12),
            (JAN, "anonymous", 1, 16),
        )

    def test_status_flow_detects_gaps_out_of_order_revisions_and_corrections(
        self, given, report
    ):
        first_revision = make_payment(1, pay_status="pending", received_at="2024-01-09")
        given(
            payments=[
                first_revision,
                first_revision,
                make_payment(1, revision=3, amount=None),
            ]
        )
        assert report("payment_status_flow") == to_multiset(
            (None, "pending", 1, 0, 0, 0), ("pending", "paid", 1, 1, 1, 1)
        )


class TestUnfamiliarTables:
    @pytest.fixture(autouse=True)
    def tables(self, data_dir):
        sales = {
            "shop.id": [1, 1, 2, 2, 9, None],
            "paid by": ["cash", "cash", "Cash ", None, "card", "card"],
            "note": ["x", "x", None, "Cash ", "", ""],
            "day": [JAN, JAN, FEB, FEB, FEB, MAR],
        }
        add_file(data_dir, "sales", pa.table(sales))
        add_file(data_dir, "shops", pa.table({"id": pa.array([1, 2, 3], pa.int32())}))

    def test_key_reports_distinguish_exact_duplicates_from_rows_with_swapped_nulls(
        self, report
    ):
        candidates = ["sales(shop.id)", "sales(day, paid by)", "sales(paid by,day)"]
        assert report("key_audit", candidates=candidates) == to_multiset(
            (candidates[0], 1, 3, 2, 1, 2),
            *[(composite_key, 1, 4, 1, 0, 2) for composite_key in candidates[1:]],
        )
        assert report("changing_columns", keys=candidates[:1]) == to_multiset(
            (candidates[0], "paid by", 2, 1, 0.5),
            (candidates[0], "note", 2, 1, 0.5),
            (candidates[0], "day", 2, 0, 0.0),
        )

    def test_discovered_foreign_key_can_be_audited(self, report):
        discovered = report(
            "link_discovery", tables=["sales", "shops"], min_coverage=0.5
        )
        assert discovered == to_multiset(("sales.shop.id", "shops.id", 3, 2, 2 / 3))
        foreign_keys = dict(row[:2] for row in discovered)
        assert report("link_audit", links=foreign_keys) == to_multiset(
            ("sales.shop.id", 1, 4, 1, 1, 1, 2)
        )

    def test_discovers_foreign_keys_in_wide_table(self, data_dir, report):
        columns = {f"c{n}": [100 * n, 100 * n + 1] for n in range(1, 70)}
        add_file(
            data_dir,
            "wide",
            pa.table({**columns, "a": [6400, 6400], "b": [6900, None]}),
        )
        assert report("link_discovery", tables=["wide"]) == to_multiset(
            ("wide.a", "wide.c64", 1, 1, 1.0), ("wide.b", "wide.c69", 1, 1, 1.0)
        )

    def test_reports_frequent_values_and_spelling_variants(self, report):
        column = "sales.paid by"
        assert report("frequent_values", columns=[column], per_column=2) == to_multiset(
            (column, 1, "card", 2, 1 / 3), (column, 2, "cash", 2, 1 / 3)
        )
        assert report("spelling_variants", columns=[column]) == to_multiset(
            (column, "Cash ", "cash", 1, 1 / 3)
        )

    def test_drift_measures_month_over_month_distribution_shift(self, report):
        column = "sales.paid by"
        assert report(
            "column_drift", columns=[column], time_column="day"
        ) == to_multiset(
            (column, JAN, 2, 0.0, 1, None),
            (column, FEB, 3, 1 / 3, 3, 1.0),
            (column, MAR, 1, 0.0, 0, 2 / 3),
        )

    def test_profile_reports_min_and_max_of_numeric_and_timestamp_columns(
        self, data_dir, report
    ):
        min_ts = at("1969-12-31 23:59:59.999999")
        max_ts = at("2024-03-10 02:30")
        columns = {
            "count": [10, -(2**63), 9],
            "price": [Decimal("-0.05"), None, Decimal("12.30")],
            "time": [max_ts, min_ts, max_ts],
            "unset": pa.array([None] * 3, pa.int32()),
        }
        add_file(data_dir, "stock", pa.table(columns))
        assert report("column_profile", tables=["stock"]) == to_multiset(
            ("stock", "count", 3, 0, 3, -(2**63), 10, None, None, None),
            (
                "stock",
                "price",
                3,
                1,
                2,
                Decimal("-0.05"),
                Decimal("12.30"),
                None,
                None,
                None,
            ),
            ("stock", "time", 3, 0, 2, None, None, min_ts, max_ts, None),
            ("stock", "unset", 3, 3, 0, None, None, None, None, None),
        )

    def test_profile_supports_any_column_type(self, spark):
        df = spark.range(4).selectExpr(
            "map('k', id % 2) AS `a.map`",
            "id / 3 AS rate",
            "id > 0 AS flag",
            "'😀e\u0301' AS value",
        )
        null_bounds = (None,) * 4
        assert collect_multiset(profile_columns(spark, {"t": df})) == to_multiset(
            ("t", "a.map", 4, 0, 2, *null_bounds, None),
            ("t", "rate", 4, 0, 4, *null_bounds, None),
            ("t", "flag", 4, 0, 2, *null_bounds, None),
            ("t", "value", 4, 0, 1, *null_bounds, 3),
        )
