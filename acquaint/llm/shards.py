"""A sharded corpus, where each shard is an ordered list of Parquet files."""

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from acquaint.llm.lookups import create_lookup_table
from acquaint.sources.files import HadoopFolder
from acquaint.sources.workspace import stage_as_parquet

MANIFEST_FILE = "shards.json"


class ShardFile(NamedTuple):
    uri: str
    rows: int


@dataclass(frozen=True)
class Shards:
    """``files[n]`` lists the files of shard n. Like Spark's file index, it has one entry per file.

    ``temporary`` marks the files as intermediate results that may not outlive the application.
    """

    spark: SparkSession
    schema: StructType
    files: list[list[ShardFile]]
    temporary: bool = False

    @classmethod
    def of_files(cls, docs: DataFrame) -> "Shards":
        """Create one shard per Parquet file. Any other DataFrame is staged as Parquet first."""
        if temporary := not _is_plain_parquet_scan(docs):
            docs = stage_as_parquet(docs)
        return cls(
            docs.sparkSession,
            docs.schema,
            [[file] for file in list_files(docs)],
            temporary,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Shards":
        manifest = json.loads(HadoopFolder(spark, folder).read_text(MANIFEST_FILE))
        files = [[ShardFile(**file) for file in shard] for shard in manifest["shards"]]
        return cls(spark, StructType.fromJson(manifest["schema"]), files)

    def save(self, folder: str) -> None:
        """Write the schema and file lists as a plain JSON manifest that any tool can read."""
        shards = [[file._asdict() for file in shard] for shard in self.files]
        manifest = {"schema": self.schema.jsonValue(), "shards": shards}
        HadoopFolder(self.spark, folder).publish_text(
            MANIFEST_FILE, json.dumps(manifest, indent=1)
        )

    def read(self) -> DataFrame:
        """Read all rows with their ``shard`` and ``slot``, a contiguous zero-based index within it.

        These replace any stored columns with the same names. No shuffle is required.
        """
        file_offsets = [
            (file.uri, shard, first_slot)
            for shard, files in enumerate(self.files)
            for file, first_slot in zip(
                files, accumulate((f.rows for f in files), initial=0)
            )
        ]
        offsets_df = create_lookup_table(
            self.spark, file_offsets, "uri string, shard int, first_slot bigint"
        )
        slot = col("first_slot") + col("index")
        indexed_row = (
            col("row").withField("shard", col("shard")).withField("slot", slot)
        )
        joined_df = self.scan(uri for uri, _, _ in file_offsets).join(offsets_df, "uri")
        return joined_df.select(indexed_row.alias("row")).select("row.*")

    def scan(self, uris: Iterable[str]) -> DataFrame:
        """Read the given files as a ``row`` struct, with the file ``uri`` and row ``index``."""
        paths = [_uri_to_escaped_path(uri) for uri in uris]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        metadata = df.metadataColumn("_metadata")
        return df.select(
            struct("*").alias("row"),
            metadata["file_path"].alias("uri"),
            metadata["row_index"].alias("index"),
        )


def list_files(df: DataFrame) -> list[ShardFile]:
    """Return the non-empty files of a stored table with their row counts, sorted by URI."""
    uris_df = df.select(df.metadataColumn("_metadata")["file_path"].alias("uri"))
    return sorted(ShardFile(*row) for row in uris_df.groupBy("uri").count().collect())


def _is_plain_parquet_scan(docs: DataFrame) -> bool:
    """Return whether the DataFrame is an untransformed Parquet scan with no partition columns."""
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return False
    return plan.relation().partitionSchema().isEmpty()


def _uri_to_escaped_path(uri: str) -> str:
    """Decode and escape a URI, since Spark reports files as URIs but reads paths as globs."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))
