"""Keyed merge-on-read tables that write only the keys that change."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from acquaint.operators.frames import union_by_name
from acquaint.operators.salting import salted_join
from acquaint.operators.versions import latest_per_key, get_rows_to_upsert
from acquaint.sources.stored import TransactionalTable
from acquaint.sources.workspace import stage_as_parquet

# IDs are range-partitioned, so changes to recent IDs scan only a few partitions. Ranges wrap
# around, which bounds the partition count for any ID distribution. Both values are part of the
# storage layout: a table must be rebuilt if they change.
IDS_PER_RANGE = 2**25
RANGE_COUNT = 2048
ID_RANGE_COLUMN = "id_range"
LAYER_COLUMN = "layer"


class MergeOnReadTable(TransactionalTable):
    """A table in which new rows for an integer ``key`` supersede all earlier rows for that key.

    Each write appends a delta layer to the affected partitions, and reads take each key from its
    latest layer. A partition is compacted only after it has accumulated many layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: dict[str, str],
        key: str,
        secondary_sort_by: Sequence[str] = (),
    ):
        schema = {**columns, LAYER_COLUMN: "bigint", ID_RANGE_COLUMN: "int"}
        super().__init__(
            spark, path, schema, [ID_RANGE_COLUMN], cluster_by=[key, *secondary_sort_by]
        )
        self.key = key
        self._id_range = expr(f"pmod({key} div {IDS_PER_RANGE}, {RANGE_COUNT})")

    def create(self, df: DataFrame) -> None:
        """Initialize the table with ``df``, overwriting any existing rows."""
        self.replace(self._as_layer(df))

    def overlay(self, df: DataFrame, progress: Mapping | None = None) -> None:
        """Append ``df`` as a delta layer that supersedes all existing rows for its keys."""
        self.append(self._as_layer(df), progress)

    def read(
        self, partitions: Iterable | None = None, version: int | None = None
    ) -> DataFrame:
        """Return the current rows for each key. Only the delta layers are deduplicated."""
        commit = self.commit(version)
        folders = set(commit.folders(partitions))
        delta_folders = folders - {layers[0] for layers in commit.partitions.values()}
        base_df = self.read_folders(folders - delta_folders)
        if not delta_folders:
            return base_df
        delta_df = self.read_folders(delta_folders)
        return union_by_name(
            [base_df.join(delta_df, self.key, "left_anti"), self._top(delta_df)]
        )

    def lookup(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows for the keys in ``keys_df``, skipping files outside their key ranges."""
        if not self.commit(version).partitions:
            return self.read([])
        ranges = (
            keys_df.groupBy(self._id_range)
            .agg(F.min(self.key), F.max(self.key))
            .collect()
        )
        candidates_df = self.read_spans(self.key, ranges, version)
        return self._top(
            candidates_df.join(keys_df.select(self.key), self.key, "left_semi")
        )

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the before and after rows for the keys written since ``version``."""
        added_folders = set(self.commit().folders()) - set(
            self.commit(version).folders()
        )
        written_df = self.read_folders(added_folders)
        return self.lookup(written_df, version), self._top(written_df)

    def _as_layer(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {LAYER_COLUMN: lit(self.commit().version), ID_RANGE_COLUMN: self._id_range}
        )

    def _top(self, df: DataFrame) -> DataFrame:
        latest_layers = df.groupBy(self.key).agg(
            F.max(LAYER_COLUMN).alias(LAYER_COLUMN)
        )
        return salted_join(df, latest_layers, [self.key, LAYER_COLUMN]).select(
            df.columns
        )


class UpsertTable(MergeOnReadTable):
    """A table that keeps only the latest row per ``key``, ordered by the ``version`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: dict[str, str],
        key: str,
        version: Sequence[str],
    ):
        super().__init__(spark, path, columns, key)
        self.version = list(version)

    def merge(self, changes: DataFrame, progress: Mapping | None = None) -> None:
        """Upsert ``changes``: insert new keys and update those that have a newer version.

        Columns missing from ``changes`` keep their stored values. The merge is idempotent and
        independent of the order or batching of changes. Only inserted and updated rows are written.
        """
        latest_df = stage_as_parquet(latest_per_key(changes, [self.key], self.version))
        self.overlay(
            get_rows_to_upsert(
                self.lookup(latest_df), latest_df, [self.key], self.version
            ),
            progress,
        )

    def _top(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, [self.key], self.version)
