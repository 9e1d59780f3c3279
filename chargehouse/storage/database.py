"""Load tables into a database over JDBC, for dashboards that cannot read Parquet."""

import datetime
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, octet_length

from chargehouse.storage.scratch import checkpoint
from chargehouse.storage.store import collect_partition_values
from chargehouse.storage.table import Table

JDBC_URL_CONF_KEY = "spark.chargehouse.jdbc.url"

_SQL_TYPES = {
    "string": "VARCHAR({width})",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
}


@dataclass(frozen=True)
class Database:
    """A database that supports standard SQL. Its JDBC driver must be on Spark's classpath.

    `properties` are connection properties such as `user` and `password`. `connections` limits the
    number of tasks connected concurrently. String columns in a new table are sized to `text_width`,
    or wider if the initial load requires it.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    text_width: int = 255

    def replace_dates(self, table: Table, df: DataFrame) -> None:
        """Create the table if it does not exist, and overwrite the dates present in `df`.

        Executors write to a staging table unique to this load, where task retries may insert
        duplicates. The deduplicated rows are then copied in one transaction per date, so each date
        is replaced atomically. Any error, such as a primary key violation, is raised and rolls back
        that date. Strings too long for an existing table are rejected before anything is written.
        """
        df = checkpoint(table.conform(df))
        string_cols = [name for name, dtype in table.types.items() if dtype == "string"]
        stats = df.agg(
            count("*"), *(F.max(octet_length(name)) for name in string_cols)
        ).first()
        width = max(size or 0 for size in (self.text_width, *stats[1:]))
        # Some databases ignore trailing spaces when comparing strings. An extra length column
        # keeps such values distinct.
        length_cols = {
            f"{name}_length": length(name) for name in table.key if name in string_cols
        }
        staging_df = df.withColumns(length_cols)

        if not self._widths(table.name):
            primary_key = [
                *table.key,
                *(length_cols if self._ignores_trailing_blanks() else ()),
            ]
            target_df = staging_df.drop(
                *(name for name in length_cols if name not in primary_key)
            )
            definitions = f"{_build_column_definitions(target_df, width)}, PRIMARY KEY ({_quote_identifiers(*primary_key)})"
            self._execute(
                f"CREATE TABLE {_quote_identifiers(table.name)} ({definitions})"
            )
        widths = self._widths(table.name)
        for name in string_cols:
            if not df.filter(length(name) > widths[name]).isEmpty():
                raise ValueError(
                    f"{table.name}.{name} holds only {widths[name]} characters."
                )

        target_table = _quote_identifiers(table.name)
        staging_cols = _quote_identifiers(*staging_df.columns)
        target_cols = _quote_identifiers(
            *table.columns, *(name for name in length_cols if name in widths)
        )
        with self._staged(staging_df, width) as staging_table:
            for date in sorted(collect_partition_values(df, "date"), key=str):
                date_filter = f"\"date\" = {{d '{date}'}}"
                self._execute(
                    f"DELETE FROM {target_table} WHERE {date_filter}",
                    f"INSERT INTO {target_table} ({target_cols}) SELECT {target_cols} "
                    f"FROM (SELECT DISTINCT {staging_cols} FROM {staging_table} WHERE {date_filter}) delivered",
                )

    def read(self, table: Table) -> DataFrame:
        """Read the full table in parallel, partitioned by `date` range."""

        def read_jdbc(**options: object) -> DataFrame:
            reader = self.spark.read.format("jdbc")
            return reader.options(url=self.url, **self.properties, **options).load()

        table_name = _quote_identifiers(table.name)
        bounds_query = (
            f'SELECT MIN("date") AS "first", MAX("date") AS "last" FROM {table_name}'
        )
        min_date, max_date = read_jdbc(query=bounds_query).first()
        if min_date is None:
            return table.of(self.spark)
        df = read_jdbc(
            dbtable=table_name,
            partitionColumn="date",
            lowerBound=min_date,
            upperBound=max_date + datetime.timedelta(days=1),
            numPartitions=self.connections,
            fetchsize=10_000,
        )
        return table.conform(df)

    @contextmanager
    def _staged(self, df: DataFrame, width: int) -> Iterator[str]:
        with self._scratch_table(_build_column_definitions(df, width)) as staging_table:
            writer = df.repartition(self.connections).write.option("batchsize", 10_000)
            writer.jdbc(self.url, staging_table, "append", dict(self.properties))
            self._execute(
                f'CREATE INDEX "dates_{uuid.uuid4().hex}" ON {staging_table} ("date")'
            )
            yield staging_table

    @contextmanager
    def _scratch_table(self, definitions: str) -> Iterator[str]:
        """Create a uniquely named table, yield its name and drop it on exit."""
        name = _quote_identifiers(f"staging_{uuid.uuid4().hex}")
        self._execute(f"CREATE TABLE {name} ({definitions})")
        try:
            yield name
        finally:
            self._execute(f"DROP TABLE {name}")

    def _ignores_trailing_blanks(self) -> bool:
        with self._scratch_table(
            '"text" VARCHAR(2)'
        ) as probe_table, self._connection() as connection:
            statement = connection.createStatement()
            statement.execute(f"INSERT INTO {probe_table} VALUES ('a ')")
            return (
                statement.executeUpdate(
                    f"DELETE FROM {probe_table} WHERE \"text\" = 'a'"
                )
                > 0
            )

    def _widths(self, table_name: str) -> dict[str, int]:
        """Return the size of each column, or an empty dict if the table does not exist."""
        widths = {}
        with self._connection() as connection:
            result_set = connection.getMetaData().getColumns(
                None, connection.getSchema(), table_name, None
            )
            while result_set.next():
                if result_set.getString("TABLE_NAME") == table_name:
                    widths[result_set.getString("COLUMN_NAME")] = result_set.getInt(
                        "COLUMN_SIZE"
                    )
        return widths

    def _execute(self, *statements: str) -> None:
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    @contextmanager
    def _connection(self) -> Iterator:
        """Yield a connection that runs its statements in a single transaction."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


@contextmanager
def default_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by `spark.chargehouse.jdbc.url`.

    If the key is unset, local mode falls back to an embedded in-memory Derby database, which is
    dropped on exit. No server is started.
    """
    if url := spark.conf.get(JDBC_URL_CONF_KEY, None):
        yield Database(spark, url)
        return
    if not spark.sparkContext._jsc.isLocal():
        raise RuntimeError(
            f"Executors cannot reach an embedded database; set {JDBC_URL_CONF_KEY}."
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby reports a successful drop as an error.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


def _build_column_definitions(df: DataFrame, width: int) -> str:
    column_types = (
        (name, _SQL_TYPES[dtype].format(width=width)) for name, dtype in df.dtypes
    )
    return ", ".join(f'"{name}" {sql_type}' for name, sql_type in column_types)


def _quote_identifiers(*names: str) -> str:
    return ", ".join(f'"{name}"' for name in names)
