"""JDBC-backed table storage."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType

from tokentrail.schemas import MAX_IDENTIFIER_LENGTH, TABLE_SCHEMAS, id_column
from tokentrail.session import apply_required_settings
from tokentrail.sources.tables import conform_to_schema

SETTINGS_PREFIX = "spark.tokentrail.jdbc"
URL_SETTING = f"{SETTINGS_PREFIX}.url"
JDBC_BATCH_SIZE = "10000"
# Some databases measure length in UTF-16 code units, and a character can take two.
TEXT_TYPE = f"varchar({2 * MAX_IDENTIFIER_LENGTH})"


def get_jdbc_url(spark: SparkSession) -> str:
    """Return the JDBC URL configured in `spark.tokentrail.jdbc.url`.

    If unset, local mode falls back to a new in-memory database using Spark's bundled Derby. That
    database is not visible to other processes, so the URL must be configured on a cluster.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return url
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def get_jdbc_credentials(spark: SparkSession) -> dict[str, str]:
    """Read `spark.tokentrail.jdbc.user` and `.password`, which keep credentials out of URLs."""
    credentials = {
        key: spark.conf.get(f"{SETTINGS_PREFIX}.{key}", None)
        for key in ("user", "password")
    }
    return {key: value for key, value in credentials.items() if value is not None}


class JdbcStore:
    """A JDBC-backed `Store` that reads and writes over at most `connections` connections."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        connections: int = 8,
    ) -> None:
        self.spark = apply_required_settings(spark)
        self.connections = connections
        self.url = url
        self.properties = get_jdbc_credentials(spark) | (properties or {})
        batch_options = {"fetchsize": JDBC_BATCH_SIZE, "batchsize": JDBC_BATCH_SIZE}
        self.options = batch_options | self.properties | {"url": url}

    def create(self, names: list[str]) -> None:
        """Create the given tables if they do not exist."""
        for name in names:
            self._write(
                name, self.spark.createDataFrame([], TABLE_SCHEMAS[name]).limit(0)
            )

    def read(self, name: str) -> DataFrame:
        """Read the table in parallel, range-partitioned on its ID column."""
        reader = self._reader(name)
        lower_bound, upper_bound = self._bounds(name, id_column(name)).first()
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=id_column(name),
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        return conform_to_schema(reader.load(), name)

    def is_empty(self, name: str) -> bool:
        return self.highest(name, id_column(name)).first()[0] is None

    def highest(self, name: str, column: str) -> DataFrame:
        return self._bounds(name, column).toDF("lowest", column).drop("lowest")

    def append(self, name: str, df: DataFrame, clustered: bool = False) -> None:
        """Atomically append the distinct rows of `df`.

        Tasks commit independently, and a retried task can commit twice. Tasks therefore write to a
        dedicated staging table, and a single statement deduplicates and inserts its rows.
        """
        staging = f"staging_{uuid.uuid4().hex[:16]}"
        self._write(staging, df.limit(0))
        try:
            self._write(staging, df)
            fields = ", ".join(map(self._quoted, df.columns))
            self._execute(
                f"INSERT INTO {name} ({fields}) SELECT DISTINCT {fields} FROM {staging}"
            )
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _reader(self, table: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self.options, dbtable=table)

    def _bounds(self, name: str, column: str) -> DataFrame:
        """Return one row with the column's min and max, pushed down to the database."""
        column = self._quoted(column)
        query = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {name}"
        return self._reader(f"({query}) bounds").load()

    def _write(self, name: str, df: DataFrame) -> None:
        string_columns = (
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        )
        options = self.options | {
            "dbtable": name,
            "numPartitions": str(self.connections),
        }
        if column_types := ", ".join(
            f"{column} {TEXT_TYPE}" for column in string_columns
        ):
            options["createTableColumnTypes"] = column_types
        df.write.format("jdbc").options(**options).mode("append").save()

    def _quoted(self, column: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    def _execute(self, statement: str) -> None:
        """Execute SQL that Spark's writer does not support, using a dedicated connection."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)
