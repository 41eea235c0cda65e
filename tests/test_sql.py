from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from acquaint.sql.reports import regional_orders_in_period
from acquaint.sql.runner import ScriptError, run_query, run_script
from acquaint.sql.statements import split_statements
from tests.support import (
    make_account,
    add_file,
    add_rows,
    at,
    to_multiset,
    collect_multiset,
    settings,
)


@pytest.fixture
def script(tmp_path):
    def write_script(text: str) -> str:
        (tmp_path / "script.sql").write_bytes(text.encode("utf-8"))
        return str(tmp_path / "script.sql")

    return write_script


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT 'a;b'",
        'SELECT "a;b"',
        "SELECT 'it''s;'",
        r"SELECT 'it\'s;'",
        r"SELECT 'ends in \\'",
        r"SELECT r'raw \'",
        r"SELECT 1 WHERE false OR'x\';' = ''",
        "SELECT 1 AS `a;``b\\`",
        "SELECT 1 -- it's; a comment\n + 1",
        "SELECT 1 -- goes on \\\n here; too\n + 1",
        "SELECT /* a; /* nested; */ it's; */ 1",
        "SELECT /*+ COALESCE(1) */ 1",
        "SELECT '--', '/*'",
    ],
)
def test_split_matches_spark_statement_boundaries(spark, statement):
    parsed = split_statements(f"{statement};\nSELECT 'next'")
    assert [stmt.text for stmt in parsed] == [statement, "SELECT 'next'"]
    spark.sql(statement)


@given(st.lists(st.text("'\"`;\\-/*r \n"), max_size=5))
def test_split_preserves_escaped_string_literals(values):
    escaped = [value.replace("\\", "\\\\").replace("'", "\\'") for value in values]
    statements = [f"SELECT '{value}'" for value in escaped]
    assert [stmt.text for stmt in split_statements(";".join(statements))] == statements


def test_split_skips_comments_and_empty_statements():
    parsed = split_statements(
        "-- head;\n;;\nSELECT 1;\n/* gap */;\n\nSELECT 2; -- tail"
    )
    assert parsed == [(1, 3, "SELECT 1"), (2, 6, "SELECT 2")]


# Synthetic SQL injection attempts passed as parameter values.
@pytest.mark.parametrize(
    "name", ["O'Hara", "' OR 1=1 --", "\\' OR true --", ":other", "${x}", "\\"]
)
def test_parameter_binding_prevents_sql_injection(spark, data_dir, name):
    add_rows(
        data_dir,
        accounts=[
            make_account(1, display_name=name),
            make_account(2, display_name="else"),
        ],
    )
    query = "SELECT account_id FROM Accounts WHERE display_name = :name"
    assert collect_multiset(
        run_query(spark, data_dir, query, {"name": name})
    ) == to_multiset((1,))


def test_parameters_keep_their_types(spark, data_dir):
    values = [
        at("2024-03-10 02:30:00.000001"),
        date(2024, 2, 29),
        Decimal("1.10"),
        2**40,
        None,
    ]
    result_df = run_query(
        spark, data_dir, "SELECT :a, :b, :c, :d, :e", dict(zip("abcde", values))
    )
    assert result_df.dtypes[0][1] == "timestamp_ntz"
    assert collect_multiset(result_df) == to_multiset(values)


def test_error_names_unbound_parameter(spark, data_dir):
    with pytest.raises(AnalysisException, match="unbound parameter: stop"):
        run_query(spark, data_dir, "SELECT :start, :stop", {"start": 1})


def test_tables_do_not_leak_between_data_dirs(spark, data_dir, tmp_path):
    add_file(data_dir, "field notes", pa.table({"text": ["hello"]}))
    assert run_query(spark, data_dir, "SELECT * FROM `field notes`").count() == 1
    with pytest.raises(AnalysisException, match="`field notes` cannot be found"):
        run_query(spark, str(tmp_path), "SELECT * FROM `field notes`")


def test_table_name_can_be_parameterized(spark, data_dir):
    add_rows(data_dir, accounts=[make_account(1)])
    assert (
        run_query(spark, data_dir, "FROM IDENTIFIER(:t)", {"t": "accounts"}).count()
        == 1
    )


def test_tables_can_be_listed(spark, data_dir):
    add_rows(data_dir, accounts=[], payments=[])
    table_names = collect_multiset(
        run_query(spark, data_dir, "SHOW TABLES").filter("isTemporary"), "tableName"
    )
    assert table_names == to_multiset(("accounts",), ("payments",))


def test_query_inherits_caller_config_and_returns_result_in_caller_session(
    spark, data_dir
):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        result_df = run_query(spark, data_dir, "SELECT 1 / 0 AS x, 2 AS x")
        assert collect_multiset(result_df) == to_multiset((None, 2))
    assert result_df.sparkSession is spark and result_df.columns == ["x", "x"]


def test_adjacent_periods_are_additive_and_reversed_period_is_empty(spark, sample_dir):
    def get_totals(start, stop):
        report_df = regional_orders_in_period(spark, sample_dir, start=start, stop=stop)
        return report_df.selectExpr("sum(order_count)", "sum(order_value)").first()

    first = get_totals("1996-01-01", "1997-03-05")
    second = get_totals("1997-03-05", date(1998, 1, 1))
    assert tuple(map(sum, zip(first, second))) == get_totals("1996-01-01", "1998-01-01")
    assert get_totals("1998-01-01", "1996-01-01") == (None, None)


def test_script_shares_state_between_statements_and_is_rerunnable(
    spark, data_dir, script
):
    add_rows(data_dir, accounts=[make_account(1), make_account(2), make_account(3)])
    script_path = script(
        "\ufeffSET spark.sql.shuffle.partitions = 3;"
        "DECLARE VARIABLE factor INT DEFAULT 10;"
        "CREATE TEMPORARY VIEW chosen AS SELECT * FROM accounts WHERE account_id >= :lowest;"
        "SELECT sum(account_id) * factor, 'é;\r\n业' FROM chosen; -- done"
    )
    for _ in range(2):
        assert collect_multiset(
            run_script(spark, data_dir, script_path, {"lowest": 2})
        ) == to_multiset((50, "é;\r\n业"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert not spark.catalog.tableExists("chosen")


def test_cached_tables_do_not_leak_between_script_runs(spark, data_dir, script):
    script_path = script(
        "CACHE TABLE ids AS SELECT account_id FROM accounts; SELECT count(*) FROM ids"
    )
    for count in (1, 2):
        add_rows(data_dir, accounts=[make_account(count)])
        assert collect_multiset(
            run_script(spark, data_dir, script_path)
        ) == to_multiset((count,))


def test_script_supports_single_compound_statement(spark, data_dir, script):
    loop = "DECLARE n INT DEFAULT 1; WHILE n < 5 DO SET n = n * 2; END WHILE"
    script_path = script(f"-- doubling\nBEGIN {loop}; SELECT n; END;")
    assert collect_multiset(run_script(spark, data_dir, script_path)) == to_multiset(
        (8,)
    )


def test_script_supports_mixed_compound_and_simple_statements(spark, data_dir, script):
    block = "BEGIN step: BEGIN IF true THEN SET n = n + 1; END IF; END step; SELECT 'begin'; END"
    sql = f"DECLARE VARIABLE n INT DEFAULT 1; {block}; {block}; SELECT n"
    assert [stmt.text for stmt in split_statements(sql)][1:] == [
        block,
        block,
        "SELECT n",
    ]
    assert collect_multiset(run_script(spark, data_dir, script(sql))) == to_multiset(
        (3,)
    )


def test_script_preserves_row_order_of_last_statement(spark, data_dir, script):
    result_df = run_script(
        spark, data_dir, script("SELECT id FROM range(1000) ORDER BY id DESC")
    )
    assert [row_id for (row_id,) in result_df.collect()] == list(reversed(range(1000)))


def test_script_ending_in_ddl_returns_empty_result(spark, data_dir, script):
    assert run_script(
        spark, data_dir, script("CREATE TEMPORARY VIEW v AS SELECT 1")
    ).isEmpty()


@pytest.mark.parametrize(
    "faulty", ["SELEC 1", "FROM nowhere", "SELECT 1 / id FROM range(3)"]
)
def test_script_stops_at_first_failing_statement(
    spark, data_dir, script, tmp_path, faulty
):
    insert_sql = "INSERT OVERWRITE DIRECTORY '{}' USING csv SELECT 1"
    before_dir = tmp_path / "before"
    after_dir = tmp_path / "after"
    script_path = script(
        f"{insert_sql.format(before_dir)};\n\n{faulty};\n{insert_sql.format(after_dir)}"
    )
    with pytest.raises(ScriptError, match=r"statement 2 \(line 3\) failed"):
        run_script(spark, data_dir, script_path)
    assert before_dir.exists() and not after_dir.exists()


@pytest.mark.parametrize(
    "last", ["SELECT 1 / id FROM range(3)", "SELECT 'open", "/* open; SELECT 1"]
)
def test_error_in_last_statement_reports_statement_number(
    spark, data_dir, script, last
):
    with pytest.raises(ScriptError) as exc_info:
        run_script(spark, data_dir, script(f"SELECT 1; {last}"))
    assert exc_info.value.statement.number == 2


def test_script_without_statements_is_rejected(spark, data_dir, script):
    with pytest.raises(ValueError, match="no statement"):
        run_script(spark, data_dir, script("-- nothing yet;"))
