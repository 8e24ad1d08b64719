"""Tests for database publishing. Derby ships with Spark and runs in memory in the test JVM."""

import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit, raise_error, when

from martwright.jobs import database
from martwright.jobs.database import Database
from martwright.queries import loads
from martwright.sources.store import Store, flatten_table_name
from tests.samples import values


@pytest.fixture
def derby(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", writers=2
    )


def read_table_rows(derby: Database, table: str) -> list:
    return values(derby.spark.read.jdbc(derby.url, table))


def list_table_names(derby: Database) -> list[str]:
    return read_table_rows(
        derby, "(SELECT lower(tablename) n FROM sys.systables WHERE tabletype = 'T') t"
    )


def test_database_tables_match_published_files(
    spark, derby, shop_tables, tmp_path, configure
):
    configure(f"{database.SETTINGS}.url", derby.url)
    report_df = loads.database_publish(
        spark, shop_tables, target=str(tmp_path / "mart")
    )
    assert set(values(report_df, "database_status")) == {"PUBLISHED"}
    assert values(report_df, "table_name") == list_table_names(derby)

    file_store = Store(spark, str(tmp_path / "mart"))
    reader = spark.read.option("preferTimestampNTZ", True)
    for table in database.EXPORTED_TABLES:
        jdbc_rows = reader.jdbc(derby.url, flatten_table_name(table)).collect()
        assert sorted(jdbc_rows, key=repr) == sorted(
            file_store.read(table).collect(), key=repr
        )


def test_failed_load_or_swap_leaves_table_unchanged(spark, derby):
    derby.replace("numbers", spark.range(9))
    derby.replace("numbers", spark.range(2))
    failing_col = when(col("id") < 5, col("id")).otherwise(raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        derby.replace("numbers", spark.range(9).withColumn("id", failing_col))
    with pytest.raises(Exception, match="'extra' is not a column"):
        derby.replace("numbers", spark.range(9).withColumn("extra", lit(1)))
    assert read_table_rows(derby, "numbers") == [0, 1]
    assert list_table_names(derby) == ["numbers"]


def test_columns_are_matched_by_name(spark, derby):
    derby.replace("pairs", spark.sql("SELECT 1 AS a, 2 AS b"))
    derby.replace("pairs", spark.sql("SELECT 20 AS b, 10 AS a"))
    assert read_table_rows(derby, "pairs") == [(10, 20)]


def test_duplicates_from_task_retry_are_not_published(spark, derby, monkeypatch):
    original_write = Database._write
    pending_duplicates = [spark.range(1)]

    def write_with_duplicate_once(self, df, table, mode):
        if mode == "append" and pending_duplicates:
            df = df.union(pending_duplicates.pop())
        original_write(self, df, table, mode)

    monkeypatch.setattr(Database, "_write", write_with_duplicate_once)
    derby.replace("numbers", spark.range(3))
    assert read_table_rows(derby, "numbers") == [0, 1, 2]


def inject_sql_error(spark, monkeypatch, sql_state: str) -> None:
    def connect(_):
        raise Py4JJavaError(
            "no connection", spark._jvm.java.sql.SQLException("made up", sql_state)
        )

    monkeypatch.setattr(Database, "_transaction", connect)


def test_export_skips_unreachable_or_unconfigured_database(
    spark, store, derby, monkeypatch
):
    inject_sql_error(spark, monkeypatch, "08001")
    assert database.export(store.snapshot(), derby) == "UNREACHABLE"
    assert (
        database.export(store.snapshot(), Database.configured(spark))
        == "NOT_CONFIGURED"
    )


@pytest.mark.parametrize("state", ["28P01", "08004", "3D000"])
def test_invalid_credentials_or_database_name_raise(
    spark, store, derby, monkeypatch, state
):
    inject_sql_error(spark, monkeypatch, state)
    with pytest.raises(database.DatabaseConfigError, match=state):
        database.export(store.snapshot(), derby)


def test_missing_jdbc_jar_raises_without_leaking_url(spark, store):
    # The password is a dummy value for this test.
    with pytest.raises(database.DatabaseConfigError, match="No JDBC jar") as exc_info:
        database.export(
            store.snapshot(), Database(spark, "jdbc:nothing://host?password=madeup")
        )
    assert "madeup" not in str(exc_info.value) and exc_info.value.__context__ is None
