"""Readers and schema validation for the source tables in a data directory.

Each table is stored as ``<name>.parquet``, either a single file or a directory of files.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from acquaint.session import add_package_to_worker_path
from acquaint.sources.files import HadoopFolder, resolve_executor_filesystem
from acquaint.sources.schemas import SCHEMAS, to_ddl

TABLE_SUFFIX = ".parquet"
FILES_PER_BATCH = 10_000


class TableError(ValueError):
    """Raised when a table is missing, unreadable or doesn't match its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}{TABLE_SUFFIX}"


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the tables in ``data_dir``, whether or not they have a declared schema."""
    entries = HadoopFolder(spark, data_dir).entries()
    return [
        entry.removesuffix(TABLE_SUFFIX)
        for entry in entries
        if entry.endswith(TABLE_SUFFIX)
    ]


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without validation, merging the schemas of all its files."""
    return _read_parquet(spark, data_dir, name, merge_schemas=True)


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, check_all_files: bool = False
) -> DataFrame:
    """Read a table with its declared schema, or with the inferred schema if none is declared.

    Spark would fill a missing column with nulls and detect a type mismatch only mid-job, so the
    stored schema is validated up front. By default one file is checked; with ``check_all_files``,
    every file is checked on the executors.
    """
    df = _read_parquet(spark, data_dir, name, merge_schemas=check_all_files)
    if name not in SCHEMAS:
        return df
    _validate_schema(name, {column.lower(): sql_type for column, sql_type in df.dtypes})
    if check_all_files and len(files := df.inputFiles()) > 1:
        _validate_file_schemas(spark, name, files)
    if df.dtypes == list(SCHEMAS[name].items()):
        return df
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a table's existing and newly arriving files using its declared schema."""
    folder = HadoopFolder(spark, data_dir)
    entry = name + TABLE_SUFFIX
    is_empty_dir = folder.exists(entry) and not folder.entries(entry)
    if not is_empty_dir:
        read_table(spark, data_dir, name)
    # The file source requires a directory or a glob, so pass a single file as a glob pattern.
    path = (
        f"{folder.path}/{{{entry}}}"
        if folder.is_file(entry)
        else table_path(data_dir, name)
    )
    reader = spark.readStream.schema(to_ddl(SCHEMAS[name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _read_parquet(
    spark: SparkSession, data_dir: str, name: str, merge_schemas: bool
) -> DataFrame:
    path = table_path(data_dir, name)
    if not HadoopFolder(spark, data_dir).exists(name + TABLE_SUFFIX):
        raise TableError(f"table {name} is missing: there is no {path}")
    try:
        return spark.read.parquet(path, mergeSchema=merge_schemas)
    except PySparkException as error:
        raise TableError(f"table {name} cannot be read: {error}") from error
    except Py4JJavaError as error:
        reason = error.java_exception.getMessage()
        raise TableError(f"table {name} cannot be read: {reason}") from error


def _validate_file_schemas(spark: SparkSession, name: str, files: list[str]) -> None:
    """Check that every file has all declared columns.

    Schema merging detects type mismatches, but hides columns that are missing from only some files.
    """
    expected_columns = list(SCHEMAS[name])

    def find_missing_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            file_system, path = resolve_executor_filesystem(uri)
            file_columns = {
                col.lower()
                for col in pq.read_schema(path, filesystem=file_system).names
            }
            if errors := [
                f"column {col} is missing"
                for col in expected_columns
                if col not in file_columns
            ]:
                yield pa.record_batch({"fault": [f"file {uri}: {'; '.join(errors)}"]})

    add_package_to_worker_path(spark)
    files_df = spark.createDataFrame(pa.table({"uri": files}))
    if (
        first_error := files_df.mapInArrow(find_missing_columns, "fault string")
        .orderBy("fault")
        .first()
    ):
        raise TableError(f"table {name}, {first_error.fault}")


def _validate_schema(name: str, actual_schema: dict[str, str]) -> None:
    errors = []
    for column, expected_type in SCHEMAS[name].items():
        if column not in actual_schema:
            errors.append(f"column {column} is missing")
        elif actual_schema[column] != expected_type:
            errors.append(
                f"column {column} is {actual_schema[column]}, not {expected_type}"
            )
    if errors:
        raise TableError(f"table {name}: {'; '.join(errors)}")
