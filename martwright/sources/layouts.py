"""Layouts of the four source exports: fields in file order, keys and columns to validate."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

# Logical field types. Amounts and timestamps remain strings until they are cleaned.
ID = "bigint"
INT = "int"
TEXT = "text"
AMOUNT = "amount"
TIME = "time"

POSITION_COLUMN = "line_no"
LINEAGE_COLUMNS = ("_source_file", "_ingested_at")


@dataclass(frozen=True, eq=False)
class Layout:
    """A source's schema and key. ``required`` and ``outlier_columns`` configure its validation."""

    name: str
    fields: dict[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...]
    outlier_columns: tuple[str, ...] = ()

    def fields_of(self, *field_types: str) -> list[str]:
        return [
            field
            for field, field_type in self.fields.items()
            if field_type in field_types
        ]

    def stored_type(self, field: str) -> str:
        field_type = self.fields[field]
        return field_type if field_type in (ID, INT) else "string"

    @property
    def schema(self) -> str:
        """DDL schema of the raw rows: the line number, followed by the fields as delivered."""
        fields_ddl = ", ".join(
            f"`{field}` {self.stored_type(field)}" for field in self.fields
        )
        return f"{POSITION_COLUMN} bigint, {fields_ddl}"


PRODUCT = Layout(
    name="product",
    fields={
        "product_id": ID,
        "name": TEXT,
        "product_number": TEXT,
        "make_flag": INT,
        "finished_goods_flag": INT,
        "color": TEXT,
        "safety_stock_level": INT,
        "reorder_point": INT,
        "standard_cost": AMOUNT,
        "list_price": AMOUNT,
        "size": TEXT,
        "size_unit_measure_code": TEXT,
        "weight_unit_measure_code": TEXT,
        "weight": AMOUNT,
        "days_to_manufacture": INT,
        "product_line": TEXT,
        "class": TEXT,
        "style": TEXT,
        "product_subcategory_id": ID,
        "product_model_id": ID,
        "sell_start_date": TIME,
        "sell_end_date": TIME,
        "discontinued_date": TIME,
        "rowguid": TEXT,
        "modified_date": TIME,
    },
    key=("product_id",),
    required=(
        "product_id",
        "name",
        "product_number",
        "standard_cost",
        "list_price",
        "sell_start_date",
        "modified_date",
    ),
    outlier_columns=("standard_cost", "list_price", "weight"),
)

CUSTOMER = Layout(
    name="customer",
    fields={
        "customer_id": ID,
        "person_id": ID,
        "store_id": ID,
        "territory_id": ID,
        "account_number": TEXT,
        "rowguid": TEXT,
        "modified_date": TIME,
    },
    key=("customer_id",),
    required=("customer_id", "territory_id", "account_number", "modified_date"),
)

ORDER_HEADER = Layout(
    name="order_header",
    fields={
        "sales_order_id": ID,
        "revision_number": INT,
        "order_date": TIME,
        "due_date": TIME,
        "ship_date": TIME,
        "status": INT,
        "online_order_flag": INT,
        "sales_order_number": TEXT,
        "purchase_order_number": TEXT,
        "account_number": TEXT,
        "customer_id": ID,
        "sales_person_id": ID,
        "territory_id": ID,
        "bill_to_address_id": ID,
        "ship_to_address_id": ID,
        "ship_method_id": ID,
        "credit_card_id": ID,
        "credit_card_approval_code": TEXT,
        "currency_rate_id": ID,
        "sub_total": AMOUNT,
        "tax_amt": AMOUNT,
        "freight": AMOUNT,
        "total_due": AMOUNT,
        "comment": TEXT,
        "rowguid": TEXT,
        "modified_date": TIME,
    },
    key=("sales_order_id",),
    required=(
        "sales_order_id",
        "order_date",
        "customer_id",
        "sub_total",
        "tax_amt",
        "freight",
        "total_due",
    ),
)

ORDER_DETAIL = Layout(
    name="order_detail",
    fields={
        "sales_order_id": ID,
        "sales_order_detail_id": ID,
        "carrier_tracking_number": TEXT,
        "order_qty": INT,
        "product_id": ID,
        "special_offer_id": ID,
        "unit_price": AMOUNT,
        "unit_price_discount": AMOUNT,
        "line_total": AMOUNT,
        "rowguid": TEXT,
        "modified_date": TIME,
    },
    key=("sales_order_id", "sales_order_detail_id"),
    required=(
        "sales_order_id",
        "sales_order_detail_id",
        "product_id",
        "order_qty",
        "unit_price",
        "unit_price_discount",
        "line_total",
    ),
    outlier_columns=("unit_price", "line_total"),
)

LAYOUTS = {
    layout.name: layout for layout in (PRODUCT, CUSTOMER, ORDER_HEADER, ORDER_DETAIL)
}


def source_label(layout: Layout) -> Column:
    """Return a literal ``source_name`` column that identifies the source in reports."""
    return lit(layout.name).alias("source_name")


def source_fields(raw_df: DataFrame) -> list[str]:
    """Return the source's column names, excluding the line number and lineage columns."""
    return [
        column
        for column in raw_df.columns
        if column not in (POSITION_COLUMN, *LINEAGE_COLUMNS)
    ]


def conform_to_layout(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Cast to the layout's schema, dropping extra columns and filling missing ones with nulls.

    Any lineage columns are preserved.
    """
    actual_types = dict(raw_df.dtypes)
    casts = {
        field: (col(field) if field in actual_types else lit(None)).try_cast(
            layout.stored_type(field)
        )
        for field in layout.fields
        if actual_types.get(field) != layout.stored_type(field)
    }
    lineage_columns = (name for name in LINEAGE_COLUMNS if name in actual_types)
    return raw_df.withColumns(casts).selectExpr(
        POSITION_COLUMN, *layout.fields, *lineage_columns
    )
