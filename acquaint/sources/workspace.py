"""Checkpointing and staging in shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from acquaint.sources.files import HadoopFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_step_staging_paths: ContextVar[list[str]] = ContextVar("staged_in_step")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a session on a single machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="acquaint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/acquaint-{app_id}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(
    df: DataFrame, write_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet. Unlike ``checkpoint_dataframe``, this loses row order.

    Downstream steps benefit from column pruning and accurate size statistics. A checkpoint
    propagates the original size estimate, which grows without bound in iterative joins.
    """
    path = new_scratch_path(df.sparkSession, "staged")
    _step_staging_paths.get([]).append(path)
    df.write.options(**(write_options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def tidy_step(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged in the block on success. The block must write its output first."""
    token = _step_staging_paths.set(paths := [])
    try:
        yield
    finally:
        _step_staging_paths.reset(token)
    for path in paths:
        parent_dir, _, name = path.rpartition("/")
        HadoopFolder(spark, parent_dir).remove(name)
