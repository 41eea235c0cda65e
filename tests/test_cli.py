import pytest

from acquaint.catalog import REPORTS
from acquaint.cli import main
from acquaint.sources.commits import CommitLog
from acquaint.sources.workspace import stage_as_parquet
from tests.support import (
    make_account,
    add_rows,
    to_multiset,
    make_event,
    make_payment,
    collect_multiset,
    list_staged_tables,
)


def test_list_prints_every_report(capsys):
    assert main(["list"]) == 0
    assert set(REPORTS) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "command", [[], *[[name] for name in ("sql", "script", "diff", *REPORTS)]]
)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--help"])
    assert exc_info.value.code == 0 and "usage: acquaint" in capsys.readouterr().out


def test_report_kwargs_are_exposed_as_cli_options(spark, data_dir, output_dir):
    add_rows(
        data_dir, activity_log=[make_event(1), make_event(2, 1, "2024-01-01 00:45")]
    )
    args = ["activity_sessions", data_dir, "--gap-minutes", "60", "--save", output_dir]
    assert main(args, spark) == 0
    assert collect_multiset(
        spark.read.parquet(output_dir), "event_count"
    ) == to_multiset((2,))


def test_command_cleans_up_only_its_own_staged_tables(spark, data_dir, output_dir):
    add_rows(data_dir, accounts=[make_account(1), make_account(2, referrer_id=1)])
    existing_df = stage_as_parquet(spark.range(3))
    staged_before = list_staged_tables(spark)
    assert main(["referral_roots", data_dir, "--save", output_dir], spark) == 0
    assert list_staged_tables(spark) == staged_before and existing_df.count() == 3
    assert spark.read.parquet(output_dir).count() == 2


def test_save_does_not_overwrite_existing_directory(spark, data_dir, tmp_path, capsys):
    assert main(["sql", data_dir, "SELECT 1", "--save", str(tmp_path)], spark) == 1
    assert "already exists" in capsys.readouterr().err


def test_links_option_accepts_column_pairs(spark, data_dir, capsys):
    add_rows(data_dir, accounts=[make_account(1)], payments=[make_payment(1)])
    link = "accounts.account_id=payments.account_id"
    assert main(["link_audit", data_dir, "--links", link], spark) == 0
    assert "|accounts.account_id|0 " in capsys.readouterr().out


def test_job_requires_output_dir(spark, data_dir, output_dir, capsys):
    add_rows(data_dir, payments=[make_payment(1)], products=[])
    with pytest.raises(SystemExit):
        main(["report_export", data_dir], spark)
    assert main(["report_export", data_dir, "--output-dir", output_dir], spark) == 0
    capsys.readouterr()
    assert main(["folders", output_dir], spark) == 0
    (month_dir,) = capsys.readouterr().out.splitlines()
    assert spark.read.csv(month_dir, header=True).count() == 1


def test_folders_command_fails_on_invalid_table_path(spark, output_dir, capsys):
    assert main(["folders", output_dir, "--unused"], spark) == 1
    assert "holds no stored table" in capsys.readouterr().err


def test_boolean_flag_takes_no_value(spark, data_dir, output_dir):
    add_rows(data_dir, activity_log=[make_event(1)], accounts=[], payments=[])
    args = ["daily_report_backfill", data_dir, "--output-dir", output_dir]
    assert main(args, spark) == 0
    assert main([*args, "--resume"], spark) == 0
    assert CommitLog(spark, output_dir).commit().version == 1


def test_sql_parameters_use_declared_types(spark, data_dir, capsys):
    query = "SELECT concat_ws(' ', :a, typeof(:b), typeof(:c)) AS types"
    param_args = [
        "--param",
        "a=x=1",
        "--param",
        "b:int=5",
        "--param",
        "c:timestamp=2024-01-01",
    ]
    assert main(["sql", data_dir, query, *param_args], spark) == 0
    assert "x=1 int timestamp_ntz" in capsys.readouterr().out


def test_error_prints_message_and_returns_nonzero_exit_code(spark, data_dir, capsys):
    assert main(["load_tables", data_dir, "--tables", "products"], spark) == 1
    assert "acquaint: table products is missing" in capsys.readouterr().err
