"""Append flat rows to a relational table, which is created on first use."""

from __future__ import annotations

import logging
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit, monotonically_increasing_id

from tenderlake.session import checkpoint_with_metrics, new_scratch_path

log = logging.getLogger(__name__)

_STAGING_ROW_NUMBER = "staged_row_number"


def _quote_identifier(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Prepend a unique ``id`` column. It is random because duplicate rows have no natural key."""
    return df.select(expr("uuid()").alias("id"), "*")


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a catalog database if it does not exist, by default in the session's warehouse."""
    statement = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(f"{statement} LOCATION :location", {"location": location})


def create_scratch_database(spark: SparkSession) -> str:
    """Create a database in the shared scratch directory, and return its name."""
    database = f"tenderlake_{uuid.uuid4().hex}"
    create_database(spark, database, new_scratch_path(spark, "database"))
    return database


def append_table(df: DataFrame, database: str, table: str) -> None:
    """Append to a table in a single commit. ``database`` is a catalog database or a JDBC URL.

    The table is created even if the input is empty.
    """
    if database.startswith("jdbc:"):
        append_jdbc(df, database, table)
    else:
        create_database(df.sparkSession, database)
        df.write.format("parquet").mode("append").saveAsTable(
            _quote_identifier(database, table)
        )


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(_quote_identifier(database, table))


def append_jdbc(
    df: DataFrame, url: str, table: str, connections: int = 8, **properties: str
) -> int:
    """Atomically append to a table in an external database, and return the number of rows added.

    Spark commits each of its ``connections`` independently, so rows are first written to a new
    staging table in the target's schema. A single INSERT then copies them to the target, and is
    committed only if it inserted each row exactly once. The target is created if it does not exist,
    even for an empty input.
    """
    numbered_df = df.withColumn(_STAGING_ROW_NUMBER, monotonically_increasing_id())
    staging_df, metrics = checkpoint_with_metrics(numbered_df, n=count(lit(1)))
    schema, dot, _ = table.rpartition(".")
    staging_table = f"{schema}{dot}staging_{uuid.uuid4().hex[:20]}"
    dialect = _get_jdbc_dialect(df.sparkSession, url)
    columns = ", ".join(map(dialect.quoteIdentifier, df.columns))

    with closing(_connect(df.sparkSession, url, table, properties)) as connection:
        connection.setAutoCommit(False)
        try:
            staging_df.write.option("numPartitions", connections).jdbc(
                url, staging_table, "error", properties
            )
            df.limit(0).write.jdbc(url, table, "append", properties)
            _commit_staged_rows(connection, staging_table, table, columns, metrics["n"])
        finally:
            _drop_staging(connection, staging_table)
    return metrics["n"]


def _get_jdbc_dialect(spark: SparkSession, url: str) -> JavaObject:
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)


def _connect(
    spark: SparkSession, url: str, table: str, properties: dict[str, str]
) -> JavaObject:
    """Open a JDBC connection with the same drivers and credentials that Spark uses."""
    scala_properties = spark._jvm.PythonUtils.toScalaMap(properties)
    jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
    options = jdbc.JDBCOptions(url, table, scala_properties)
    return _get_jdbc_dialect(spark, url).createConnectionFactory(options).apply(-1)


def _commit_staged_rows(
    connection: JavaObject, staging_table: str, table: str, columns: str, n: int
) -> None:
    with closing(connection.createStatement()) as statement:
        result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {staging_table}")
        result_set.next()
        # A task retried after committing stages its rows twice. Row numbers match, so deduplicate.
        source = (
            staging_table
            if result_set.getLong(1) == n
            else f"(SELECT DISTINCT * FROM {staging_table}) once"
        )
        n_inserted = statement.executeLargeUpdate(
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {source}"
        )
    if n_inserted != n:
        raise RuntimeError(
            f"{n_inserted} rows were staged for {table} instead of {n}; none was added"
        )
    connection.commit()


def _drop_staging(connection: JavaObject, staging_table: str) -> None:
    """Roll back uncommitted work and drop the staging table. Errors here do not fail the load."""
    try:
        connection.rollback()
        with closing(connection.createStatement()) as statement:
            statement.executeUpdate(f"DROP TABLE {staging_table}")
        connection.commit()
    except Py4JError as error:
        log.warning("could not drop the staging table %s: %s", staging_table, error)
