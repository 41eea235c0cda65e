"""Run SQL against the tables in a data directory.

Each run uses an isolated session initialized with the caller's configuration. Views, variables and
settings created by the SQL are scoped to that run, so every run starts from the same state and
never resolves a stale table from a previous data directory.
"""

import re
import uuid
from collections.abc import Mapping
from contextlib import suppress
from datetime import datetime
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from acquaint.functions.names import quoted
from acquaint.functions.times import timestamp_literal
from acquaint.sources.tables import read_raw_table, list_tables
from acquaint.sources.workspace import checkpoint_dataframe, get_checkpoint_dir
from acquaint.sql.statements import Statement, split_statements

Parameters = Mapping[str, object]

# Keywords that let SQL reference a table without its literal name.
_DYNAMIC_TABLE_KEYWORDS = "SHOW|IDENTIFIER|IMMEDIATE"


class ScriptError(RuntimeError):
    """Raised when a script statement fails. Earlier statements have run; later ones have not."""

    def __init__(self, statement: Statement, cause: Exception):
        super().__init__(
            f"statement {statement.number} (line {statement.line}) failed: {cause}"
        )
        self.statement = statement


def run_query(
    spark: SparkSession, data_dir: str, sql: str, parameters: Parameters | None = None
) -> DataFrame:
    """Run a single SQL query against the tables in ``data_dir`` and return its result.

    Each ``:name`` marker is bound to a value in ``parameters``, which is never parsed as SQL.
    A naive ``datetime`` is bound as ``timestamp_ntz``. A missing parameter or an unknown table
    raises Spark's ``AnalysisException``, which names it.
    """
    session = _create_isolated_session(spark, data_dir, sql)
    return _transfer_to_session(session.sql(sql, args=_to_sql_args(parameters)), spark)


def run_script(
    spark: SparkSession,
    data_dir: str,
    script_file: str,
    parameters: Parameters | None = None,
) -> DataFrame:
    """Run the statements in a UTF-8 file in order and return the result of the last one.

    Statements share results through ``CREATE TEMPORARY VIEW`` and may use ``parameters`` as in
    ``run_query``. Each statement is executed eagerly, so the first failure raises a ``ScriptError``
    with its statement number. Views are lazy: they are evaluated, and may fail, in the statements
    that read them.
    """
    statements = split_statements(Path(script_file).read_bytes().decode("utf-8-sig"))
    if not statements:
        raise ValueError(f"{script_file} holds no statement")
    get_checkpoint_dir(spark)
    script_sql = "\n".join(statement.text for statement in statements)
    session = _create_isolated_session(spark, data_dir, script_sql)
    source_views = _list_temporary_views(session)
    try:
        for statement in statements:
            result_df = session.sql(statement.text, args=_to_sql_args(parameters))
            if statement is statements[-1]:
                result_df = checkpoint_dataframe(result_df)
            elif result_df.columns:
                result_df.write.format("noop").mode("append").save()
    except (PySparkException, Py4JJavaError) as error:
        raise ScriptError(statement, error) from error
    finally:
        # The cache is shared across sessions, so drop the script's views to release cached data.
        for view in _list_temporary_views(session) - source_views:
            session.catalog.dropTempView(view)
    return _transfer_to_session(result_df, spark)


def _create_isolated_session(
    spark: SparkSession, data_dir: str, sql: str
) -> SparkSession:
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            # Spark rejects changes to static, application-wide configs.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    # Loading a table lists all its files, so register only the tables the SQL might reference.
    for name in list_tables(spark, data_dir):
        if re.search(
            rf"(?<!\w)({re.escape(name)}|{_DYNAMIC_TABLE_KEYWORDS})(?!\w)",
            sql,
            re.IGNORECASE,
        ):
            read_raw_table(session, data_dir, name).createOrReplaceTempView(
                quoted(name)
            )
    return session


def _list_temporary_views(session: SparkSession) -> set[str]:
    return {
        view.viewName
        for view in session.sql("SHOW VIEWS").collect()
        if view.isTemporary
    }


def _to_sql_args(parameters: Parameters | None) -> dict[str, object]:
    return {
        name: (
            timestamp_literal(value)
            if isinstance(value, datetime) and not value.tzinfo
            else value
        )
        for name, value in (parameters or {}).items()
    }


def _transfer_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind ``df`` to the ``spark`` session via a global temp view, which both sessions share."""
    view = f"result_{uuid.uuid4().hex}"
    df.toDF(*[f"c{index}" for index in range(len(df.columns))]).createGlobalTempView(
        view
    )
    try:
        database = spark.conf.get("spark.sql.globalTempDatabase")
        return spark.table(f"{database}.{view}").toDF(*df.columns)
    finally:
        spark.catalog.dropGlobalTempView(view)
