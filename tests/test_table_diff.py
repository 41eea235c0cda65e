import pytest

from acquaint.cli import main
from acquaint.plans.profiling.table_diff import diff_tables
from acquaint.sources.tables import TableError
from tests.support import to_multiset, collect_multiset


@pytest.fixture
def version(spark):
    return lambda values: spark.sql(
        f"VALUES {values} AS given (`shop.id`, key, old, tags)"
    )


def test_diff_lists_changes_by_key_and_column(version):
    old_df = version(
        "(1, NULL, 5, map('a', 1)), (1, 'x', NULL, NULL), (2, 'x', 7, NULL)"
    )
    new_df = version(
        "(1, NULL, '5', map('a', 2)), (2, 'x', NULL, NULL), (3, 'x', 'seven', NULL)"
    )
    assert collect_multiset(
        diff_tables(old_df, new_df, ["shop.id", "key"])
    ) == to_multiset(
        (1, None, "tags", "changed", '{"a":1}', '{"a":2}'),
        (1, "x", "old", "removed", None, None),
        (1, "x", "tags", "removed", None, None),
        (2, "x", "old", "changed", "7", None),
        (3, "x", "old", "added", None, "seven"),
        (3, "x", "tags", "added", None, None),
    )
    assert diff_tables(old_df, old_df, ["shop.id", "key"]).isEmpty()


def test_errors_name_duplicate_key_and_missing_columns(version):
    unique_df = version("(1, 'x', 5, 0)")
    duplicated_df = version("(1, 'x', 5, 0), (1, 'x', 5, 0)")
    with pytest.raises(TableError, match="new version has the key {'key': 'x'} twice"):
        diff_tables(unique_df, duplicated_df, ["key"])
    with pytest.raises(TableError, match="old version has no column key, tags"):
        diff_tables(unique_df.drop("key", "tags"), unique_df, ["key"], ["old", "tags"])


def test_cli_diffs_arbitrary_parquet_tables(spark, version, tmp_path, capsys):
    paths = [str(tmp_path / name) for name in ("before", "after")]
    for value, path in enumerate(paths):
        version(f"(1, 'x', {value}, {value})").write.parquet(path)
    assert main(["diff", *paths, "--key", "key", "--columns", "tags"], spark) == 0
    assert "|x|tags|changed|0|1|\n+" in capsys.readouterr().out.replace(" ", "")
