"""Product and customer maintenance forms, and validation of individual requests."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit, when, zeroifnull

from martwright.functions.columns import concat_matching_names
from martwright.functions.parsing import amount, integer
from martwright.functions.text import trimmed, trimmed_or_null
from martwright.operators.joins import flag_matches, join_dimension
from martwright.sources.layouts import (
    CUSTOMER,
    ORDER_DETAIL,
    ORDER_HEADER,
    PRODUCT,
    Layout,
)

ADD, EDIT, DELETE = "ADD", "EDIT", "DELETE"


@dataclass(frozen=True, eq=False)
class Entity:
    """A source table that is maintained through forms.

    An edit always overwrites ``form_fields``, and updates ``optional_fields`` only when provided.
    ``rules`` returns a validation predicate per field. A record cannot be deleted while any row in
    ``used_by`` references it.
    """

    name: str
    layout: Layout
    used_by: Layout
    form_fields: tuple[str, ...]
    optional_fields: tuple[str, ...] = ()
    rules: Callable[[], dict[str, Column]] = dict

    @property
    def id(self) -> str:
        return self.layout.key[0]

    @property
    def requests_table(self) -> str:
        return f"{self.layout.name}_requests"


def _product_rules() -> dict[str, Column]:
    def is_blank(field: str) -> Column:
        return trimmed_or_null(field).isNull()

    return {
        "product_id": ~is_action(ADD) | (col("product_id") > 0),
        "name": ~is_blank("name"),
        "product_number": ~is_blank("product_number"),
        "make_flag": trimmed("make_flag").isin("0", "1"),
        "finished_goods_flag": trimmed("finished_goods_flag").isin("0", "1"),
        "safety_stock_level": integer("safety_stock_level") > 0,
        "reorder_point": integer("reorder_point") > 0,
        "standard_cost": amount("standard_cost") >= 0,
        "list_price": amount("list_price") >= 0,
        "weight": is_blank("weight") | (amount("weight") >= 0),
        "days_to_manufacture": is_blank("days_to_manufacture")
        | (integer("days_to_manufacture") >= 0),
    }


PRODUCTS = Entity(
    name="Product",
    layout=PRODUCT,
    used_by=ORDER_DETAIL,
    form_fields=(
        "name",
        "product_number",
        "make_flag",
        "finished_goods_flag",
        "safety_stock_level",
        "reorder_point",
        "standard_cost",
        "list_price",
    ),
    optional_fields=("color", "size", "weight", "days_to_manufacture"),
    rules=_product_rules,
)
CUSTOMERS = Entity(
    name="Customer",
    layout=CUSTOMER,
    used_by=ORDER_HEADER,
    form_fields=("person_id", "store_id", "territory_id", "account_number"),
)
ENTITIES = (PRODUCTS, CUSTOMERS)


def is_action(*actions: str) -> Column:
    return col("action").isin(*actions)


def failed_fields(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of fields that fail validation, or null if all pass."""
    return concat_matching_names(
        {field: ~rule.eqNullSafe(True) for field, rule in rules.items()}
    )


def check_product_forms(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Validate each add and edit request independently against the raw product catalog."""
    rules = PRODUCTS.rules()
    rules["product_id"] &= ~is_action(ADD) | ~col("is_taken")
    request_cols = ("request_id", "action", "product_id")
    return (
        flag_matches(
            requests.filter(is_action(ADD, EDIT)), products, "product_id", "is_taken"
        )
        .select(*request_cols, failed_fields(rules).alias("failed_fields"))
        .distinct()
        .select(
            *request_cols, isnull("failed_fields").alias("is_valid"), "failed_fields"
        )
    )


def validate_deletes(
    entity: Entity, requests: DataFrame, records: DataFrame, referencing_df: DataFrame
) -> DataFrame:
    """Validate each delete request independently: its record must exist and be unreferenced."""
    record_id = col(entity.id).alias("record_id")
    all_ids = records.select(record_id, lit(True).alias("is_record")).union(
        referencing_df.select(record_id, lit(False))
    )
    id_stats = all_ids.groupBy("record_id").agg(
        bool_or("is_record").alias("is_known"),
        count_if(~col("is_record")).alias("uses"),
    )
    decision_if_exists = when(col("uses") > 0, "BLOCKED").otherwise("ALLOWED")
    deletes = (
        requests.filter(is_action(DELETE)).select("request_id", record_id).distinct()
    )
    return join_dimension(deletes, id_stats, "record_id", "left").select(
        lit(entity.name).alias("entity"),
        "request_id",
        "record_id",
        zeroifnull("uses").alias("reference_count"),
        when(col("is_known"), decision_if_exists)
        .otherwise("NOT_FOUND")
        .alias("decision"),
    )
