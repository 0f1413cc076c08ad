"""Tests for the JDBC source and sink. Tables are mocked with Parquet folders, so no database is started."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from ordermill.plans.load import load_warehouse
from ordermill.sources.database import Database
from ordermill.warehouse.maintenance import recompute_order_totals
from ordermill.warehouse.store import DatabaseWarehouse
from tests.samples import make_decoded_email, order_docs
from tests.support import collect_sorted_rows, table


@pytest.fixture
def requests(warehouse, monkeypatch) -> list[dict]:
    """Redirect JDBC reads and writes to the test warehouse and record each call's arguments."""
    calls = []

    def fake_read(_reader, url, table, **kwargs):
        calls.append({"table": table, **kwargs})
        return warehouse.read(table.removeprefix("sales."))

    def fake_write(writer, url, table, **kwargs):
        calls.append({"table": table, **kwargs})
        warehouse.append(table.removeprefix("sales."), writer._df)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_read)
    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_write)
    return calls


@pytest.fixture
def database(spark) -> Database:
    # The URL and password are dummy values.
    table_names = {"order_line": "sales.order_line"}
    options = {"password": "made-up"}
    return Database(
        spark, "jdbc:none://db.example", table_names, options, max_connections=3
    )


def test_large_table_reads_are_partitioned_by_key_range(database, requests):
    assert database.read("order_line").count() == 2
    partition_args = [
        requests[-1][key]
        for key in ("table", "column", "lowerBound", "upperBound", "numPartitions")
    ]
    assert partition_args == ["sales.order_line", "line_id", 10, 20, 3]
    assert requests[-1]["properties"]["password"] == "made-up"
    assert "made-up" not in repr(database)


def test_load_appends_to_database_and_stores_facts_separately(
    database, requests, warehouse, tmp_path
):
    db_warehouse = DatabaseWarehouse(database, str(tmp_path / "beside"))
    load_warehouse(db_warehouse, order_docs(database.spark, make_decoded_email("a")))
    written_tables = {
        request["table"] for request in requests if request.get("mode") == "append"
    }
    assert written_tables == {"sales_order", "sales.order_line", "email_log"}
    assert collect_sorted_rows(db_warehouse.read("fact_sales"), "line_id") == [
        (20,),
        (21,),
    ]
    assert warehouse.read("fact_sales").isEmpty()
    with pytest.raises(ValueError, match="can't replace sales_order"):
        recompute_order_totals(db_warehouse)


def test_missing_group_name_column_is_joined_from_product_group(
    spark, database, monkeypatch
):
    lines_df = table(
        spark, "product_line", "line_id group_code", (1, "G"), (2, "gone")
    ).drop("group_name")
    groups_df = table(spark, "product_group", "group_code group_name", ("G", "Xe"))
    tables = {"product_line": lines_df, "product_group": groups_df}
    monkeypatch.setattr(
        DataFrameReader, "jdbc", lambda _reader, _url, name, **_: tables[name]
    )
    assert collect_sorted_rows(database.read("product_line")) == [
        (1, None, "G", "Xe"),
        (2, None, "gone", None),
    ]
