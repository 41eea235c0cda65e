import csv
import random
from datetime import date
from decimal import Decimal
from hashlib import sha256
from pathlib import Path

import pytest

from acquaint.jobs.account_history import (
    account_history,
    get_history_table,
    read_history,
    apply_updates,
)
from acquaint.jobs.account_overview import account_overview
from acquaint.jobs.accounts_merge import (
    get_account_table,
    accounts_merge,
    read_current_accounts,
    merge_updates,
)
from acquaint.jobs.activity_clean_load import (
    activity_clean_load,
    read_clean_events,
    read_quarantined_events,
)
from acquaint.jobs.daily_report_backfill import (
    get_daily_report_table,
    daily_report_backfill,
)
from acquaint.jobs.report_export import get_export_table, report_export
from acquaint.jobs.study_extract import study_extract
from acquaint.operators.salting import ROWS_PER_SALT_BUCKET
from acquaint.sources.schemas import SCHEMAS, SERVICE_TABLES
from acquaint.sources.tables import read_table
from acquaint.sql.runner import run_query
from tests.awkward_tables import REMARKS, write_edge_case_tables
from tests.support import (
    make_account,
    add_rows,
    assert_matches_sql,
    at,
    to_multiset,
    make_event,
    get_executed_plan,
    make_payment,
    collect_multiset,
    stopped_at_commit,
    update,
)


class TestExport:
    def test_arbitrary_text_round_trips_through_spark_and_csv_reader(
        self, spark, data_dir, output_dir
    ):
        rng = random.Random(1)
        alphabet = "\",\\\r\n \t#'\x00\ufeffa😀"
        remarks = REMARKS + [
            "".join(rng.choices(alphabet, k=n % 7)) for n in range(5000)
        ]
        remarks.append('long "\r\n' * 200_000)
        payments = [
            make_payment(payment_id, remark=remark)
            for payment_id, remark in enumerate(remarks)
        ]
        add_rows(data_dir, payments=payments, products=[])

        export_df = report_export(spark, data_dir, output_dir=output_dir)
        assert not collect_multiset(export_df, "payment_id", "remark") - to_multiset(
            *enumerate(remarks)
        )
        assert export_df.count() == len(remarks)

        csv.field_size_limit(10**7)
        csv_remarks = {}
        for path in Path(output_dir).rglob("*.csv"):
            with path.open(encoding="utf-8", newline="") as csv_file:
                csv_remarks |= {
                    int(r["payment_id"]): r["remark"] for r in csv.DictReader(csv_file)
                }
        assert csv_remarks == {
            payment_id: remark or "" for payment_id, remark in enumerate(remarks)
        }

    def test_rerun_replaces_export_atomically(self, spark, data_dir, output_dir):
        def list_partitions():
            return [
                Path(path).name for path in get_export_table(spark, output_dir).paths()
            ]

        add_rows(
            data_dir,
            payments=[make_payment(1), make_payment(2, created_at="2024-02-29")],
            products=[],
        )
        report_export(spark, data_dir, output_dir=output_dir)
        add_rows(
            data_dir, payments=[make_payment(1, revision=2, pay_status="refunded")]
        )
        with stopped_at_commit(1):
            report_export(spark, data_dir, output_dir=output_dir)
        assert list_partitions() == ["month_start=2024-01-01", "month_start=2024-02-01"]

        export_df = report_export(spark, data_dir, output_dir=output_dir)
        assert collect_multiset(export_df, "payment_id") == to_multiset((2,))
        assert list_partitions() == ["month_start=2024-02-01"]

    def test_manifest_files_contain_each_payment_once_after_rerun(
        self, spark, data_dir, tmp_path
    ):
        payments = [
            make_payment(1),
            make_payment(2),
            make_payment(3, created_at="2024-02-29"),
        ]
        add_rows(data_dir, payments=payments, products=[])
        report_export(spark, data_dir, output_dir=str(tmp_path))
        add_rows(
            data_dir, payments=[make_payment(1, revision=2, pay_status="refunded")]
        )
        report_export(spark, data_dir, output_dir=str(tmp_path))

        payment_ids = []
        for relative_path in (
            max(tmp_path.glob("export-*.txt")).read_text().splitlines()
        ):
            with (tmp_path / relative_path).open(
                encoding="utf-8", newline=""
            ) as csv_file:
                payment_ids += [row["payment_id"] for row in csv.DictReader(csv_file)]
        assert sorted(payment_ids) == ["2", "3"]


class TestCleanLoad:
    def test_outcome_is_first_failed_check_and_bounds_are_inclusive(
        self, spark, data_dir
    ):
        # The malformed payloads are synthetic.
        cases = [
            ("no_name", {"event_name": "", "occurred_at": None, "payload": "{"}),
            ("no_time", {"occurred_at": None, "payload": "{"}),
            (
                "bad_clock",
                {"occurred_at": "2024-03-31 00:05:00.000001", "payload": "{"},
            ),
            ("bad_clock", {"occurred_at": "2024-02-29 23:59:59.999999"}),
            ("bad_payload", {"occurred_at": "2024-03-31", "payload": '{"a":1,}'}),
            ("bad_payload", {"occurred_at": "2024-03-31", "payload": ""}),
            ("ok", {"occurred_at": "2024-03-31 00:05", "payload": "{}"}),
            ("ok", {"occurred_at": "2024-03-01"}),
        ]
        events = [
            make_event(n, received_at="2024-03-31", **row)
            for n, (_, row) in enumerate(cases)
        ]
        add_rows(data_dir, activity_log=events)
        actual = collect_multiset(
            activity_clean_load(spark, data_dir), "event_id", "outcome"
        )
        assert actual == to_multiset(*enumerate(outcome for outcome, _ in cases))

    def test_load_is_idempotent_across_failures_and_reruns(
        self, spark, data_dir, output_dir
    ):
        write_edge_case_tables(data_dir, seed=2)
        with stopped_at_commit(1):
            activity_clean_load(spark, data_dir, output_dir=output_dir)
        for _ in range(2):
            result_df = activity_clean_load(spark, data_dir, output_dir=output_dir)
            assert_matches_sql(result_df, activity_clean_load, data_dir)

        clean_df = read_clean_events(spark, output_dir)
        quarantine_df = read_quarantined_events(spark, output_dir)
        raw_columns = list(SCHEMAS["activity_log"])
        assert quarantine_df.columns == [*raw_columns, "outcome"]
        assert set(collect_multiset(clean_df, "outcome")) == {("ok",)}
        assert ("ok",) not in collect_multiset(quarantine_df, "outcome")
        events_df = read_table(spark, data_dir, "activity_log").distinct()
        assert collect_multiset(clean_df, *raw_columns) + collect_multiset(
            quarantine_df, *raw_columns
        ) == collect_multiset(events_df)

    def test_deduplicates_event_exceeding_salt_bucket_size(self, spark, data_dir):
        add_rows(
            data_dir,
            activity_log=[make_event(1)] * (ROWS_PER_SALT_BUCKET + 1)
            + [make_event(2)] * 2,
        )
        assert collect_multiset(
            activity_clean_load(spark, data_dir), "event_id"
        ) == to_multiset((1,), (2,))

    def test_event_day_filter_prunes_partitions(self, spark, data_dir, output_dir):
        add_rows(
            data_dir,
            activity_log=[make_event(1), make_event(2, occurred_at="2024-01-02")],
        )
        activity_clean_load(spark, data_dir, output_dir=output_dir)
        filtered_df = read_clean_events(spark, output_dir).filter(
            "event_day = '2024-01-02'"
        )
        assert "PartitionFilters: [isnotnull(event_day" in get_executed_plan(
            filtered_df
        )


class TestAccountsMerge:
    def test_deleted_account_is_restored_by_newer_update_but_not_stale_one(
        self, spark, data_dir
    ):
        add_rows(
            data_dir,
            accounts=[
                make_account(account_id, channel_id=7, plan_code="free")
                for account_id in (1, 2, 3)
            ],
            account_updates=[
                update(1, 1, "2024-02-01", change_kind="delete"),
                update(2, 1, "2024-01-15", "plus", received_at="2024-06-01"),
                update(3, 2, "2024-02-01", change_kind="delete"),
                update(4, 2, "2024-02-01", None, received_at="2024-06-01"),
                update(5, 4, "2024-04-01", "team"),
            ],
        )
        merged_df = accounts_merge(spark, data_dir)
        assert collect_multiset(
            merged_df, "account_id", "channel_id", "plan_code", "last_update_id"
        ) == to_multiset((2, 7, None, 4), (3, 7, "free", None), (4, None, "team", 5))

    @pytest.mark.parametrize("batches", [1, 2])
    def test_higher_update_id_breaks_ties_regardless_of_arrival_order(
        self, spark, data_dir, batches
    ):
        arrivals = [(1, 1, "01"), (2, 1, "02"), (3, 2, "02"), (4, 2, "01")]
        updates = [
            update(n, account_id, received_at=f"2024-{month}-01")
            for n, account_id, month in arrivals
        ]
        add_rows(data_dir, accounts=[], account_updates=updates)
        merged_df = accounts_merge(spark, data_dir, batches=batches)
        assert collect_multiset(
            merged_df, "account_id", "last_update_id"
        ) == to_multiset((1, 2), (2, 4))

    def test_merge_is_idempotent_and_independent_of_order_and_batching(
        self, spark, data_dir, tmp_path
    ):
        write_edge_case_tables(data_dir, seed=3)
        accounts = [
            row.asDict() for row in read_table(spark, data_dir, "accounts").collect()
        ]
        add_rows(tmp_path, accounts=accounts, account_updates=[])
        accounts_merge(spark, str(tmp_path), output_dir=str(tmp_path / "table"))

        table = get_account_table(spark, str(tmp_path / "table"))
        updates_df = read_table(spark, data_dir, "account_updates")
        for remainder in (2, 0, 0, 1, 2):
            merge_updates(table, updates_df.filter(f"update_id % 3 = {remainder}"))
        assert_matches_sql(read_current_accounts(table), accounts_merge, data_dir)

    def test_restart_resumes_from_last_committed_merge(
        self, spark, data_dir, output_dir
    ):
        updates = [update(n, 1, f"2024-0{n}-01", f"plan {n}") for n in (1, 2, 3)]
        add_rows(data_dir, accounts=[make_account(1)], account_updates=updates)
        table = get_account_table(spark, output_dir)
        with stopped_at_commit(4):
            accounts_merge(spark, data_dir, output_dir=output_dir)
        assert collect_multiset(
            read_current_accounts(table), "plan_code"
        ) == to_multiset(("plan 2",))

        merged_df = accounts_merge(spark, data_dir, output_dir=output_dir)
        assert collect_multiset(merged_df, "plan_code") == to_multiset(("plan 3",))
        assert table.commit().version == 4

        add_rows(data_dir, account_updates=[update(4, 1, "2024-03-01", "plan 4")])
        merged_df = accounts_merge(spark, data_dir, output_dir=output_dir)
        assert collect_multiset(merged_df, "plan_code") == to_multiset(("plan 4",))

    def test_late_arriving_file_is_merged_by_next_run(
        self, spark, data_dir, output_dir
    ):
        add_rows(
            data_dir,
            accounts=[],
            account_updates=[update(1, 1), update(2, 2, "2024-06-01")],
        )
        accounts_merge(spark, data_dir, output_dir=output_dir)
        add_rows(data_dir, account_updates=[update(3, 3), update(4, 4, "2024-03-01")])
        merged_df = accounts_merge(spark, data_dir, output_dir=output_dir)
        assert_matches_sql(merged_df, accounts_merge, data_dir)

        latest_commit = get_account_table(spark, output_dir).commit()
        accounts_merge(spark, data_dir, output_dir=output_dir)
        assert get_account_table(spark, output_dir).commit() == latest_commit


class TestAccountHistory:
    def test_late_arriving_update_splits_existing_period(
        self, spark, data_dir, output_dir
    ):
        def run_with_updates(*updates):
            add_rows(data_dir, account_updates=list(updates))
            history_df = account_history(
                spark, data_dir, output_dir=output_dir, batches=1
            )
            return collect_multiset(
                history_df, "period_number", "valid_from", "valid_to", "plan_code"
            )

        feb, mar, apr, may = (at(f"2024-0{month}-01") for month in range(2, 6))
        add_rows(data_dir, accounts=[make_account(1, plan_code="free")])
        update_then_delete = [
            update(2, 1, apr, "team"),
            update(3, 1, apr, change_kind="delete"),
        ]
        assert run_with_updates(
            update(1, 1, mar, "free"), *update_then_delete, update(4, 1, may)
        ) == to_multiset((1, None, apr, "free"), (2, may, None, None))
        assert run_with_updates(
            update(5, 1, feb, "plus", received_at="2024-06-01")
        ) == to_multiset(
            (1, None, feb, "free"),
            (2, feb, mar, "plus"),
            (3, mar, apr, "free"),
            (4, may, None, None),
        )

    def test_updates_are_idempotent_and_independent_of_order_and_batching(
        self, spark, awkward_dir, tmp_path
    ):
        accounts = [
            row.asDict() for row in read_table(spark, awkward_dir, "accounts").collect()
        ]
        add_rows(tmp_path, accounts=accounts, account_updates=[])
        account_history(spark, str(tmp_path), output_dir=str(tmp_path / "table"))

        table = get_history_table(spark, str(tmp_path / "table"))
        updates_df = read_table(spark, awkward_dir, "account_updates")
        for remainder in (1, 0, 1):
            apply_updates(table, updates_df.filter(f"update_id % 2 = {remainder}"))
        assert_matches_sql(read_history(table), account_history, awkward_dir)


def test_overview_is_queryable_by_name_and_replaced_on_rerun(
    spark, data_dir, output_dir
):
    days = ["01-31", "02-01", "02-01", "02-02", "02-04"]
    add_rows(
        data_dir,
        accounts=[make_account(1, channel_id=7), make_account(2)],
        channels=[{"channel_id": 7, "channel_name": "mail"}],
        products=[
            {"product_id": 1, "category": "b"},
            {"product_id": 2, "category": "B"},
        ],
        activity_log=[make_event(n, 1, f"2024-{day}") for n, day in enumerate(days)]
        * 2,
        payments=[make_payment(n, 3, amount="-1", product_id=n) for n in (1, 2)]
        + [make_payment(3, 3)],
    )
    assert collect_multiset(
        account_overview(spark, data_dir, output_dir=output_dir)
    ) == to_multiset(
        (1, True, "mail", 5, date(2024, 1, 31), date(2024, 2, 4), 3, 0, None, 0, None),
        (2, True, None, 0, None, None, 0, 0, None, 0, None),
        (3, False, None, 0, None, None, 0, 3, at("2024-01-01"), -1, "B"),
    )
    add_rows(data_dir, payments=[make_payment(2, 3, revision=2, pay_status="refunded")])
    account_overview(spark, data_dir, output_dir=output_dir)
    result_df = run_query(
        spark, data_dir, "SELECT count(*), max(top_category) FROM account_overview"
    )
    assert collect_multiset(result_df) == to_multiset((3, "b"))


class TestStudyExtract:
    def test_sample_includes_related_revisions_and_referrers(self, spark, data_dir):
        ids_by_hash = sorted(
            range(200), key=lambda n: sha256(f"study:{n}".encode()).digest()
        )
        sampled, missing_account, *_, referrer, payer, cyclic_referrer, unsampled = (
            ids_by_hash
        )
        referrers = {
            sampled: referrer,
            referrer: None,
            payer: cyclic_referrer,
            cyclic_referrer: payer,
            unsampled: sampled,
        }
        add_rows(
            data_dir,
            accounts=[
                make_account(account_id, referrer_id=referrer_id)
                for account_id, referrer_id in referrers.items()
            ],
            activity_log=[
                make_event(sampled, None),
                make_event(unsampled, missing_account),
                make_event(missing_account, payer),
            ]
            * 2,
            payments=[
                make_payment(1, sampled),
                make_payment(1, payer, revision=2),
                make_payment(2, payer),
            ],
            account_updates=[update(1, sampled), update(2, referrer)],
            products=[{"product_id": 5}],
            channels=[],
        )
        assert collect_multiset(study_extract(spark, data_dir)) == to_multiset(
            *[
                ("accounts", account_id, 1)
                for account_id in (sampled, referrer, payer, cyclic_referrer)
            ],
            *[("activity_log", event_id, 2) for event_id in (sampled, unsampled)],
            ("payments", 1, 2),
            ("account_updates", 1, 1),
            ("products", 5, 1),
        )

    def test_full_extract_matches_source_and_is_never_overwritten(
        self, spark, awkward_dir, output_dir
    ):
        study_extract(spark, awkward_dir, output_dir=output_dir, percent=100)
        for table_name in SERVICE_TABLES:
            extract_df, source_df = (
                read_table(spark, base_dir, table_name)
                for base_dir in (output_dir, awkward_dir)
            )
            assert collect_multiset(extract_df) == collect_multiset(source_df)
        with pytest.raises(FileExistsError):
            study_extract(spark, awkward_dir, output_dir=output_dir)


class TestBackfill:
    @pytest.fixture
    def backfill(self, spark, data_dir, output_dir):
        def run(**options):
            return daily_report_backfill(
                spark, data_dir, output_dir=output_dir, **options
            )

        return run

    @pytest.fixture
    def add_event_on_each_day(self, data_dir):
        add_rows(data_dir, accounts=[], payments=[])
        event_ids = iter(range(100))
        return lambda: add_rows(
            data_dir,
            activity_log=[
                make_event(next(event_ids), 1, f"2024-01-0{n}") for n in (1, 2, 3)
            ],
        )

    @staticmethod
    def event_counts(report_df) -> list[int]:
        return [row.event_count for row in report_df.orderBy("report_day").collect()]

    def test_empty_day_has_zero_metrics_and_cumulative_account_count(
        self, data_dir, backfill
    ):
        add_rows(
            data_dir,
            activity_log=[
                make_event(1),
                make_event(1),
                make_event(2, None, "2024-01-03"),
            ],
            accounts=[
                make_account(1, "2022-05-05"),
                make_account(2, None),
                make_account(3, "2024-01-03"),
            ],
            payments=[
                make_payment(1, amount="-2.50"),
                make_payment(2, created_at="2024-01-04"),
            ],
        )
        assert collect_multiset(backfill()) == to_multiset(
            (date(2024, 1, 1), 1, 1, 0, 1, 1, Decimal("-2.50")),
            (date(2024, 1, 2), 0, 0, 0, 1, 0, 0),
            (date(2024, 1, 3), 1, 0, 1, 2, 0, 0),
        )

    def test_long_range_of_empty_days_is_written_in_one_commit(
        self, spark, data_dir, output_dir, backfill
    ):
        events = [make_event(1, received_at="1970-01-01"), make_event(2)]
        add_rows(data_dir, activity_log=events, accounts=[], payments=[])
        assert backfill().count() == (date(2024, 1, 1) - date(1970, 1, 1)).days + 1
        assert get_daily_report_table(spark, output_dir).commit().version == 1

    def test_resume_skips_existing_day_between_missing_days(
        self, backfill, add_event_on_each_day
    ):
        add_event_on_each_day()
        backfill(first_day="2024-01-02", last_day="2024-01-02")
        add_event_on_each_day()
        assert self.event_counts(backfill(resume=True)) == [2, 1, 2]

    def test_result_is_independent_of_date_range_splits(self, data_dir, backfill):
        write_edge_case_tables(data_dir, seed=4)
        backfill(first_day="2024-03-10", days_per_step=10)
        backfill(first_day="2020-01-01", last_day=date(2024, 1, 14))
        result_df = backfill(first_day="2024-01-14", last_day="2024-03-24")
        assert_matches_sql(result_df, daily_report_backfill, data_dir)

    def test_rerun_overwrites_only_requested_days(
        self, backfill, add_event_on_each_day
    ):
        add_event_on_each_day()
        backfill()
        add_event_on_each_day()
        result_df = backfill(first_day="2024-01-02", last_day="2024-01-02")
        assert self.event_counts(result_df) == [1, 2, 1]

    def test_resume_backfills_missing_days(
        self, spark, output_dir, backfill, add_event_on_each_day
    ):
        add_event_on_each_day()
        with stopped_at_commit(2):
            backfill(days_per_step=1)
        assert self.event_counts(get_daily_report_table(spark, output_dir).read()) == [
            1
        ]
        add_event_on_each_day()
        assert self.event_counts(backfill(resume=True)) == [1, 2, 2]

    @pytest.mark.parametrize(("step", "counts"), [(1, [3, 3, 3]), (2, [2, 3, 3])])
    def test_resume_completes_interrupted_rerun(
        self, backfill, add_event_on_each_day, step, counts
    ):
        add_event_on_each_day()
        backfill()
        add_event_on_each_day()
        with stopped_at_commit(step):
            backfill(days_per_step=1)
        add_event_on_each_day()
        assert self.event_counts(backfill(resume=True)) == counts
