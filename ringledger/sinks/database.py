"""JDBC database access: connections, table management and SQL dialect differences.

JDBC converts timestamps through the JVM time zone, which shifts values that fall in a daylight
saving time gap. To avoid this, timestamps are always written as strings and read as numbers.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

URL_SETTING = "spark.ringledger.jdbc.url"

_JDBC_OPTIONS = {
    "preferTimestampNTZ": "true",
    "batchsize": "10000",
    "fetchsize": "10000",
}

# Tuned for bulk loads: write the transaction log in large chunks and sync it only on commit.
_EMBEDDED_SETTINGS = {
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    "derby.storage.pageCacheSize": 4000,
    "derby.storage.fileSyncTransactionLog": "true",
    "derby.storage.logBufferSize": 1 << 20,
    "derby.storage.logSwitchInterval": 1 << 27,
    "derby.storage.checkpointInterval": 1 << 27,
}

# File name columns must support comparison, which Spark's default JDBC string type may not.
_NAME_COLUMNS = ("ingest_file", "file_name")
_NAME_TYPE = "VARCHAR(2000)"


@dataclass(frozen=True)
class SqlDialect:
    """Database-specific SQL templates, and whether bulk inserts can run concurrently."""

    timestamp: str = "CAST({text} AS TIMESTAMP)"
    extract: str = "EXTRACT({part} FROM {column})"
    unique_name: str = "UNIQUE (file_name)"
    inserts_in_parallel: bool = True


# Derby's casts use the JVM time zone, and its string comparisons ignore trailing spaces.
# Concurrent bulk inserts into the same table cause contention.
_DERBY = SqlDialect(
    timestamp="TIMESTAMP({text})",
    extract="{part}({column})",
    unique_name=(
        "name_length GENERATED ALWAYS AS (LENGTH(file_name)), UNIQUE (file_name, name_length)"
    ),
    inserts_in_parallel=False,
)


class Database:
    """A client for a JDBC URL and its connection properties, such as ``user`` and ``password``.

    Each job opens at most ``max_connections`` concurrent connections, regardless of cluster size.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 32,
    ):
        self.spark = spark
        self.flavour = _DERBY if url.startswith("jdbc:derby:") else SqlDialect()
        self.connections = min(max_connections, spark.sparkContext.defaultParallelism)
        self._url = url
        self._properties = dict(properties or {})
        self._options = {**_JDBC_OPTIONS, **self._properties}

    def has_table(self, table: str) -> bool:
        with self._connection() as connection:
            try:
                connection.createStatement().execute(
                    f"SELECT 1 FROM {validate_identifier(table)} WHERE 1 = 0"
                )
            except Py4JJavaError:
                return False
        return True

    def columns(self, table: str) -> dict[str, str]:
        """Map a table's lowercase column names to their quoted SQL identifiers."""
        return {
            name.lower(): self.quoted(name)
            for name in self.read(validate_identifier(table)).columns
        }

    def create_table(
        self, table: str, template_df: DataFrame, types: Mapping[str, str] | None = None
    ) -> None:
        """Create a table like ``template_df`` if it is missing; ``types`` overrides SQL types."""
        name_types = {
            name: _NAME_TYPE for name in template_df.columns if name in _NAME_COLUMNS
        }
        types = {**name_types, **(types or {})}
        ddl = ", ".join(
            f"{self._fold(name)} {sql_type}" for name, sql_type in types.items()
        )
        options = {"createTableColumnTypes": ddl} if types else {}
        self.write(template_df.limit(0), table, "ignore", options)

    def create_ledger(self, table: str, first_id: int = 1) -> None:
        """Create the ledger table if it is missing: unique file names with an id and timestamp."""
        if not self.has_table(table):
            self.execute(
                f"CREATE TABLE {table} ("
                f"import_id BIGINT GENERATED BY DEFAULT AS IDENTITY (START WITH {first_id:d}),"
                f" file_name {_NAME_TYPE} NOT NULL,"
                " imported_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP,"
                f" {self.flavour.unique_name}, PRIMARY KEY (import_id))"
            )

    def create_index(self, table: str, column: str) -> None:
        self.execute(
            f"CREATE INDEX {new_table_name()} ON {validate_identifier(table)} ({validate_identifier(column)})"
        )

    @contextmanager
    def scratch_table(self, template_df: DataFrame) -> Iterator[str]:
        """Create an empty staging table like ``template_df`` and drop it on exit."""
        table = new_table_name()
        self.create_table(table, template_df)
        try:
            yield table
        finally:
            self.execute(f"DROP TABLE {table}")

    @contextmanager
    def scratch_view(self, view: str, table: str) -> Iterator[None]:
        """Create a view over an entire table and drop it on exit."""
        self.execute(
            f"CREATE VIEW {validate_identifier(view)} AS SELECT * FROM {validate_identifier(table)}"
        )
        try:
            yield
        finally:
            self.execute(f"DROP VIEW {view}")

    def execute(self, *statements: str, only_if: str | None = None) -> None:
        """Run statements in a single transaction.

        If given, ``only_if`` runs first, and the statements are skipped if it affects no rows.
        """
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                if only_if is None or connection.createStatement().executeUpdate(
                    only_if
                ):
                    for statement in statements:
                        connection.createStatement().execute(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def query(self, sql: str) -> list[tuple]:
        """Run a query and collect its rows to the driver. Intended for small results."""
        return [tuple(row) for row in self.read(f"({sql}) answer").collect()]

    def read(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a table or subquery over JDBC, with one partition per predicate."""
        reader = self.spark.read
        return reader.jdbc(
            self._url, source, predicates=predicates, properties=self._options
        )

    def write(
        self,
        df: DataFrame,
        table: str,
        mode: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Write with Spark's JDBC writer. Not idempotent: a rerun task inserts duplicates."""
        writer = df.toDF(*map(self._fold, df.columns)).write
        writer.options(numPartitions=self.connections, **(options or {})).jdbc(
            self._url, validate_identifier(table), mode, self._options
        )

    def quoted(self, name: str) -> str:
        quote, _ = self._spelling
        return quote + name.replace(quote, quote * 2) + quote

    def _fold(self, name: str) -> str:
        """Convert a column name to the database's default identifier case.

        Spark quotes column names, so unquoted SQL can only resolve them if they use that case.
        """
        return name.upper() if self._spelling[1] else name.lower()

    @cached_property
    def _spelling(self) -> tuple[str, bool]:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            return (
                metadata.getIdentifierQuoteString(),
                metadata.storesUpperCaseIdentifiers(),
            )

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            yield connection
        finally:
            connection.close()


@contextmanager
def open_database(spark: SparkSession, url: str | None = None) -> Iterator[Database]:
    """Open the database at ``url``, defaulting to the session's ``spark.ringledger.jdbc.url``.

    If neither is set, local mode falls back to a temporary Derby database embedded in the Spark
    JVM. Remote executors cannot reach an embedded database, so a cluster requires a URL.
    """
    url = url or spark.conf.get(URL_SETTING, None)
    if url:
        yield Database(spark, url)
        return
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    with tempfile.TemporaryDirectory(prefix="ringledger-derby-") as folder:
        system_properties = spark._jvm.java.lang.System.getProperties()
        for name, value in _EMBEDDED_SETTINGS.items():
            system_properties.putIfAbsent(name, str(value))
        try:
            yield Database(spark, f"jdbc:derby:{folder}/calls;create=true")
        finally:
            # Derby reports a successful shutdown as an exception.
            with suppress(Py4JJavaError):
                Database(spark, f"jdbc:derby:{folder}/calls;shutdown=true").execute()


def new_table_name() -> str:
    return f"ringledger_{uuid.uuid4().hex[:16]}"


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is a safe unquoted SQL identifier; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", name):
        raise ValueError(f"not a plain SQL name: {name!r}")
    return name
