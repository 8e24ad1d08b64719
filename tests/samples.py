"""Small sample tables and test helpers. All shop, product and customer data is synthetic."""

import re
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from martwright.session import literal_frame
from martwright.sources.inputs import SCHEMAS
from martwright.sources.layouts import Layout

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "array<string>": pa.list_(pa.string()),
}


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Build a list of dicts from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table. Omitted columns are null, but ``line_no`` counts from 1."""
    columns = re.findall(r"`?(\w+)`? (\S+?)(?:, |$)", SCHEMAS[table])
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [{"line_no": n, **row} for n, row in enumerate(rows, 1)], schema
    )


def make_input_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    row_values = (
        list(row.values()) for row in make_arrow_table(table, rows).to_pylist()
    )
    return literal_frame(spark, row_values, SCHEMAS[table])


def make_shop_df(spark: SparkSession, table: str) -> DataFrame:
    return make_input_df(spark, table, SHOP[table])


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each given table in the input folder."""
    for table, rows in tables.items():
        table_dir = folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def make_export_line(layout: Layout, **fields: object) -> str:
    """Build a tab-separated source line, leaving omitted fields empty."""
    return "\t".join(
        "" if value is None else str(value) for value in map(fields.get, layout.fields)
    )


def requests(*forms: Mapping) -> list[dict]:
    """Convert forms to requests with IDs starting at 1, submitted one minute apart."""
    return [
        {
            "request_id": n,
            "submitted_at": datetime(2025, 7, 1) + timedelta(minutes=n),
            **form,
        }
        for n, form in enumerate(forms, 1)
    ]


def make_product_form(
    action: str, product_id: int | None, **overrides: str | None
) -> dict:
    """Build a valid product form with only the required fields, then apply ``overrides``."""
    return {
        "action": action,
        "product_id": product_id,
        "name": "Lamp",
        "product_number": "LA-1",
        "make_flag": "1",
        "finished_goods_flag": "1",
        "safety_stock_level": "10",
        "reorder_point": "5",
        "standard_cost": "4",
        "list_price": "9",
        **overrides,
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if there is only one column."""
    selected_df = df.select(*columns) if columns else df
    rows = selected_df.orderBy(selected_df.columns).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


# Five of the eleven order lines are loaded into the fact table; their line totals sum to 1,100.
SHOP = {
    "src_product": make_records(
        "product_id name color standard_cost list_price",
        (30, " Tent ", "black", "6", "10"),
        (10, 'Stove, "XL"', "SILVER", "12", "20"),
        (20, "Rope", None, "1", "-5"),
        (10, "Stove again", "red", "1", "2"),
        (None, "No id", "red", "1", "2"),
    ),
    "src_customer": make_records(
        "customer_id account_number", (2, " ac-2 "), (1, "AC-1")
    ),
    "src_order_header": make_records(
        "sales_order_id customer_id order_date online_order_flag total_due",
        (100, 1, "2023-03-09", 1, "55"),
        (101, 2, "2024-07-01 10:00:00", 0, "1100"),
        (102, 99, "2024-07-02", 1, "10"),
        (103, 1, "soon", 1, "10"),
    ),
    "src_order_detail": make_records(
        "sales_order_id sales_order_detail_id product_id order_qty line_total",
        (101, 1, 30, 3, "30"),
        (100, 1, 30, 1, "10"),
        (100, 2, 10, 2, "40"),
        (101, 2, 10, 1, "20"),
        (101, 3, 10, 50, "1000"),
        (100, 1, 30, 9, "90"),
        (100, None, 30, 1, "10"),
        (100, 3, 77, 1, "10"),
        (102, 1, 30, 1, "10"),
        (103, 1, 30, 1, "10"),
        (999, 1, 30, 1, "10"),
    ),
}
