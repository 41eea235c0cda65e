from pathlib import Path
from unittest.mock import Mock

import pytest

from acquaint.sources import stored
from acquaint.sources.commits import MAX_RETAINED_COMMITS
from acquaint.sources.files import HadoopFolder
from acquaint.sources.keyed import IDS_PER_RANGE, UpsertTable
from acquaint.sources.stored import TransactionalTable
from acquaint.sources.workspace import new_scratch_path, get_checkpoint_dir
from tests.support import to_multiset, collect_multiset, stopped_at_commit


@pytest.fixture
def open_table(spark, output_dir):
    return lambda: TransactionalTable(
        spark, output_dir, {"part": "int", "text": "string"}, ["part"]
    )


@pytest.fixture
def frame(spark):
    return lambda values: spark.sql(f"VALUES {values} AS given (part, text)")


def test_table_is_empty_before_first_commit(open_table):
    assert open_table().read().dtypes == [("part", "int"), ("text", "string")]
    assert open_table().read().collect() == []


def test_replace_overwrites_or_clears_only_target_partitions(open_table, frame):
    open_table().replace(frame("(1, 'a'), (2, 'b'), (3, 'c')"))
    open_table().replace(frame("(1, 'new')"), [1, 2])
    assert collect_multiset(open_table().read()) == to_multiset((1, "new"), (3, "c"))
    assert collect_multiset(open_table().read([1, 1, 9], version=1)) == to_multiset(
        (1, "a")
    )
    assert open_table().commit().changed_since(open_table().commit(1)) == ["1", "2"]


def test_replace_rejects_rows_outside_target_partitions(open_table, frame):
    open_table().replace(frame("(2, 'kept')"))
    with pytest.raises(ValueError, match="outside"):
        open_table().replace(frame("(2, 'stray')"), [1])
    assert collect_multiset(open_table().read()) == to_multiset((2, "kept"))


def test_uncommitted_write_is_not_visible(open_table, frame):
    open_table().replace(frame("(1, 'old')"), progress={"step": 1})
    with stopped_at_commit(1):
        open_table().replace(frame("(1, 'new')"), progress={"step": 2})
    assert collect_multiset(open_table().read()) == to_multiset((1, "old"))
    assert open_table().commit().progress == {"step": 1}


def test_exceeding_max_appends_triggers_compaction(open_table, frame, monkeypatch):
    monkeypatch.setattr(stored, "MAX_APPENDS", 2)
    table = open_table()
    for text in "abc":
        table.append(frame(f"(1, '{text}')"))
    assert len(table.paths()) == 1
    assert collect_multiset(table.read(), "text") == to_multiset("a", "b", "c")


def test_writer_deletes_only_its_own_superseded_files(open_table, frame, output_dir):
    open_table().replace(frame("(1, 'earlier run')"))
    (previous_run_path,) = open_table().paths()
    unrelated_file = Path(output_dir, "data", "notes.txt")
    unrelated_file.write_text("not the table's")

    table = open_table()
    table.replace(frame("(1, 'replaced'), (2, 'lasting')"))
    (superseded_path,) = table.paths([1])
    for _ in range(MAX_RETAINED_COMMITS):
        assert Path(superseded_path).exists()
        table.replace(frame("(1, 'last')"), [1])
    assert not Path(superseded_path).exists()
    assert Path(previous_run_path).exists() and unrelated_file.exists()
    assert collect_multiset(table.read()) == to_multiset((1, "last"), (2, "lasting"))


def test_unused_paths_lists_expired_and_uncommitted_writes(open_table, frame):
    open_table().replace(frame("(1, 'first'), (2, 'lasting')"))
    for text in ("long replaced", "just replaced", "newest"):
        open_table().replace(frame(f"(1, '{text}')"), [1])
    with stopped_at_commit(1):
        open_table().replace(frame("(1, 'unfinished')"))
    unused_df = open_table().spark.read.parquet(
        *open_table().unused_paths(), recursiveFileLookup=True
    )
    assert collect_multiset(unused_df) == to_multiset(
        ("long replaced",), ("unfinished",)
    )


def test_second_writer_cannot_overwrite_existing_commit(spark, output_dir):
    folder = HadoopFolder(spark, output_dir)
    folder.publish_text("commit", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("commit", "second")
    assert (folder.entries(), folder.read_text("commit")) == (["commit"], "first")


def test_merge_writes_only_to_affected_id_ranges(spark, output_dir):
    columns = {"id": "bigint", "version": "int", "fixed": "string"}
    table = UpsertTable(spark, output_dir, columns, "id", ["version"])
    table.create(
        spark.sql(f"VALUES (1, 1, 'a'), ({IDS_PER_RANGE}, 1, 'b')").toDF(*columns)
    )
    table.merge(spark.sql("VALUES (1, 3), (1, 2), (2, 1) AS changes (id, version)"))
    assert table.commit().changed_since(table.commit(1)) == ["0"]
    assert collect_multiset(table.read(), *columns) == to_multiset(
        (1, 3, "a"), (2, 1, None), (IDS_PER_RANGE, 1, "b")
    )


def test_merge_into_large_table_writes_only_newer_rows(spark, output_dir):
    table = UpsertTable(
        spark, output_dir, {"id": "bigint", "version": "int"}, "id", ["version"]
    )
    table.create(spark.range(100_000).selectExpr("id", "5 AS version"))
    initial_paths = table.paths()
    table.merge(spark.sql("VALUES (7, 6), (8, 5), (9, 4) AS changes (id, version)"))
    *base_paths, delta_path = table.paths()
    assert base_paths == initial_paths
    assert collect_multiset(
        spark.read.parquet(delta_path), "id", "version"
    ) == to_multiset((7, 6))
    assert [collect_multiset(df, "version") for df in table.changes_since(1)] == [
        to_multiset((5,)),
        to_multiset((6,)),
    ]
    assert collect_multiset(table.read().groupBy("version").count()) == to_multiset(
        (5, 99_999), (6, 1)
    )


def test_compaction_drops_superseded_rows(spark, output_dir, monkeypatch):
    monkeypatch.setattr(stored, "MAX_APPENDS", 2)
    table = UpsertTable(
        spark, output_dir, {"id": "bigint", "version": "int"}, "id", ["version"]
    )
    for n in (1, 2, 3):
        table.merge(spark.sql(f"VALUES (0, {n}), ({n}, 1) AS changes (id, version)"))
    (compacted_path,) = table.paths()
    compacted_rows = collect_multiset(
        spark.read.parquet(compacted_path), "id", "version"
    )
    assert compacted_rows == to_multiset((0, 3), (1, 1), (2, 1), (3, 1))


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.applicationId = "app-1"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_uses_cluster_checkpoint_dir():
    scratch_path = new_scratch_path(
        make_mock_session("yarn", "hdfs:///shared/"), "trial"
    )
    assert scratch_path.startswith("hdfs:///shared/acquaint-app-1/trial-")


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn", None))


def test_local_mode_falls_back_to_temporary_checkpoint_dir():
    session = make_mock_session("local[2]", None)
    checkpoint_dir = get_checkpoint_dir(session)
    assert Path(checkpoint_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
