"""Export the operational and star schema tables to a relational database.

Spark's JDBC writer commits once per partition, so a failure would leave a table partially loaded.
Rows are therefore written to a staging table in parallel, then copied in a single transaction.
The target table is never dropped, so it keeps its grants, indexes and views. Foreign keys between
target tables must use ON DELETE CASCADE, since each table is replaced in its own transaction.
"""

import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from martwright.jobs import operational, warehouse
from martwright.sources.store import Snapshot, flatten_table_name

log = logging.getLogger(__name__)

SETTINGS = "spark.martwright.database"
EXPORTED_TABLES = (*operational.TABLES.values(), *warehouse.KEYS)
PUBLISHED = "PUBLISHED"
UNREACHABLE = "UNREACHABLE"
NOT_CONFIGURED = "NOT_CONFIGURED"

_MAX_LOAD_ATTEMPTS = 3
_ROWS_PER_BATCH = 10_000

# The SQLSTATE class for connection errors, and the code for a connection rejected by the server.
_CONNECTION_FAILURES = "08"
_CONNECTION_REJECTED = "08004"


class DatabaseConfigError(RuntimeError):
    """Raised when the database is misconfigured, so retrying would not help."""


@dataclass(frozen=True)
class Database:
    """A JDBC database whose driver is on Spark's classpath. ``writers`` caps open connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    writers: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database | None":
        """Build from the session's ``url``, ``user`` and ``password`` settings; None if no URL."""
        url = spark.conf.get(f"{SETTINGS}.url", None)
        login = {
            key: spark.conf.get(f"{SETTINGS}.{key}", None)
            for key in ("user", "password")
        }
        return (
            cls(spark, url, {key: login[key] for key in login if login[key]})
            if url
            else None
        )

    def is_reachable(self) -> bool:
        """False if there is no connection. A wrong login or a missing jar is an error instead."""
        has_driver = False
        try:
            has_driver = (
                self.spark._jvm.java.sql.DriverManager.getDriver(self.url) is not None
            )
            with self._transaction():
                return True
        except Py4JJavaError as error:
            cause = error.java_exception
            gateway = self.spark.sparkContext._gateway
            is_sql_error = is_instance_of(gateway, cause, "java.sql.SQLException")
            sql_state = (cause.getSQLState() if is_sql_error else None) or "unknown"
            # Omit the exception message, since it may contain a URL with a password.
            error_summary = f"{cause.getClass().getName()}, SQL state {sql_state}"
        if not has_driver:
            raise DatabaseConfigError(
                "No JDBC jar on the class path accepts the database URL"
            )
        if (
            not sql_state.startswith(_CONNECTION_FAILURES)
            or sql_state == _CONNECTION_REJECTED
        ):
            raise DatabaseConfigError(
                f"The database refused the connection: {error_summary}"
            )
        log.warning("The database is unreachable: %s", error_summary)
        return False

    def replace(self, table: str, rows: DataFrame) -> None:
        """Atomically replace a table's contents with ``rows``, creating the table if needed.

        If an executor is lost after a task commits but before it reports success, the retried
        task writes duplicate rows. A row count check detects this and restarts the load.
        """
        self._write(rows.limit(0), table, "ignore")
        expected_count = rows.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            with self._temporary_table(table, like=rows) as staging_table:
                self._write(rows, staging_table, "append")
                if self.count(staging_table) == expected_count:
                    self._swap(table, staging_table, rows.columns)
                    return
        raise OSError(f"Could not load exactly {expected_count} rows for {table}")

    def count(self, table: str) -> int:
        with self._transaction() as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result.next()
            return result.getLong(1)

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        options = {
            "numPartitions": str(self.writers),
            "batchsize": str(_ROWS_PER_BATCH),
        }
        rows.write.jdbc(self.url, table, mode, {**self.properties, **options})

    def _swap(self, table: str, staging_table: str, columns: Iterable[str]) -> None:
        """Replace the table's rows with those of the staging table in one transaction.

        Columns are listed explicitly, since a manually created table may order them differently.
        """
        with self._transaction() as statement:
            quote = statement.getConnection().getMetaData().getIdentifierQuoteString()
            cols = ", ".join(f"{quote}{column}{quote}" for column in columns)
            statement.executeUpdate(f"DELETE FROM {table}")
            statement.executeUpdate(
                f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging_table}"
            )

    @contextmanager
    def _temporary_table(self, prefix: str, like: DataFrame) -> Iterator[str]:
        table = f"{prefix}_{uuid.uuid4().hex[:8]}"
        self._write(like.limit(0), table, "error")
        try:
            yield table
        finally:
            with self._transaction() as statement:
                statement.executeUpdate(f"DROP TABLE {table}")

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def export(snapshot: Snapshot, database: Database | None) -> str:
    """Replace the database tables, parent tables first, and return the export status.

    If no database is available, the export is skipped and the published files remain usable.
    """
    if database is None:
        return NOT_CONFIGURED
    if not database.is_reachable():
        return UNREACHABLE
    for table in EXPORTED_TABLES:
        database.replace(flatten_table_name(table), snapshot.read(table))
    return PUBLISHED
