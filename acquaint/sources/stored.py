"""File-based output tables with atomic commits."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from acquaint.sources.commits import Commit, CommitLog
from acquaint.sources.formats import PARQUET, FileFormat
from acquaint.sources.schemas import to_ddl

# Maximum number of appends to a partition before its small files are compacted.
MAX_APPENDS = 32


class TransactionalTable(CommitLog):
    """A table at ``path`` with the given columns. It is empty until its first commit.

    Rows are read and overwritten at the granularity of the first ``partition_by`` column. Its
    values must be non-null dates, integers or strings without special characters.

    With ``cluster_by``, rows are range-partitioned and sorted by the partition and clustering
    columns. A small partition then produces one file, and a large one is split across many tasks.
    Without it, the input DataFrame's partitioning and order are used as is.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: dict[str, str],
        partition_by: Sequence[str] = (),
        *,
        cluster_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ):
        super().__init__(spark, path)
        self.spark = spark
        self.columns = columns
        self.partition_by = list(partition_by)
        self.cluster_by = list(cluster_by)
        self.file_format = file_format

    def read(
        self, partitions: Iterable | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all) without listing the files of any others."""
        return self.read_folders(self.commit(version).folders(partitions))

    def read_spans(
        self, column: str, ranges: Sequence[Sequence[int]], version: int | None = None
    ) -> DataFrame:
        """Read the stored rows in inclusive integer ranges, each given as (partition, low, high).

        If the table is clustered by ``column``, files and pages outside the ranges are skipped.
        """
        df = self.read_folders(self.commit(version).folders(span[0] for span in ranges))
        predicate = " OR ".join(
            f"{column} BETWEEN {low}L AND {high}L" for _, low, high in ranges
        )
        return df.filter(predicate or "false")

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given data directories, as listed in a commit."""
        paths = [f"{self.root.path}/{name}" for name in sorted(folders)]
        if not paths:
            nulls = [
                lit(None).cast(dtype).alias(name)
                for name, dtype in self.columns.items()
            ]
            return self.spark.range(1).select(nulls).limit(0)
        df = self.spark.read.load(
            paths,
            self.file_format.name,
            to_ddl(self.columns),
            basePath=f"{self.root.path}/data",
            **self.file_format.read_options,
        )
        return df.select(*self.columns)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable | None = None,
        progress: Mapping | None = None,
    ) -> None:
        """Overwrite the given partitions (default: the whole table) with ``df``.

        ``progress`` is committed atomically with the data so that a later run can resume from it.
        """
        base = self.commit()
        written = self._write(df, base)
        retained = {}
        if partitions is not None:
            replaced = set(map(str, partitions))
            if unexpected_partitions := sorted(written.keys() - replaced):
                raise ValueError(
                    f"rows lie outside the partitions to replace: {unexpected_partitions}"
                )
            retained = {
                v: folders
                for v, folders in base.partitions.items()
                if v not in replaced
            }
        self.publish(
            Commit(
                base.version + 1,
                retained | written,
                base.progress | dict(progress or {}),
            )
        )

    def append(self, df: DataFrame, progress: Mapping | None = None) -> None:
        """Append ``df``, then compact any partition with more than ``MAX_APPENDS`` directories."""
        base = self.commit()
        updated = {
            v: base.folders([v]) + folders
            for v, folders in self._write(df, base).items()
        }
        merged_progress = base.progress | dict(progress or {})
        self.publish(
            Commit(base.version + 1, base.partitions | updated, merged_progress)
        )
        if fragmented := [
            v for v, folders in updated.items() if len(folders) > MAX_APPENDS
        ]:
            self.replace(self.read(fragmented), fragmented)

    def note(self, progress: Mapping) -> None:
        """Record ``progress`` in a metadata-only commit."""
        base = self.commit()
        self.publish(
            Commit(base.version + 1, base.partitions, base.progress | dict(progress))
        )

    def _write(self, df: DataFrame, base: Commit) -> dict[str, list[str]]:
        """Write ``df`` to a new directory and return the directories written per partition."""
        write_folder = self.begin_write(base)
        typed_df = df.select(
            [col(column).cast(dtype) for column, dtype in self.columns.items()]
        )
        if self.cluster_by:
            sort_keys = self.partition_by + self.cluster_by
            typed_df = typed_df.repartitionByRange(*sort_keys).sortWithinPartitions(
                *sort_keys
            )
        typed_df.write.save(
            f"{self.root.path}/{write_folder}",
            self.file_format.name,
            partitionBy=self.partition_by or None,
            **self.file_format.write_options,
        )
        if not self.partition_by:
            return {"": [write_folder]}
        prefix = f"{self.partition_by[0]}="
        entries = [
            entry
            for entry in self.root.entries(write_folder)
            if entry.startswith(prefix)
        ]
        return {
            entry.removeprefix(prefix): [f"{write_folder}/{entry}"] for entry in entries
        }
