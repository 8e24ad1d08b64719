"""Views of the cleaned product catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, zeroifnull

from martwright.functions.columns import all_not_null
from martwright.operators.changes import capture_changes
from martwright.plans.cleaning import PUBLISHED_PRODUCT_COLUMNS
from martwright.sources.layouts import PRODUCT

# A product counts as updated only if one of these fields changes.
COMPARED_FIELDS = ("name", "list_price", "standard_cost", "color")


def count_by_color(products: DataFrame) -> DataFrame:
    """Count products by color, including products with no sales."""
    return products.groupBy("color").agg(count("*").alias("product_count"))


def compute_margins(products: DataFrame) -> DataFrame:
    """Return each product's price, cost and margin, with flags for chart eligibility.

    Only ``is_priced`` products are charted; plotting against cost also requires ``is_comparable``.
    """
    is_priced = zeroifnull("list_price") > 0
    return products.select(
        "product_id",
        "name",
        "color",
        "list_price",
        "standard_cost",
        (col("list_price") - col("standard_cost")).alias("margin"),
        is_priced.alias("is_priced"),
        (is_priced & all_not_null(("name", "standard_cost"))).alias("is_comparable"),
    )


def price_distribution(products: DataFrame) -> DataFrame:
    """Return products with a positive list price."""
    return (
        compute_margins(products)
        .filter("is_priced")
        .select("product_id", "name", "list_price", "color")
    )


def cost_vs_price(products: DataFrame) -> DataFrame:
    """Return products with a positive list price and a non-null name and cost."""
    comparable_df = compute_margins(products).filter("is_comparable")
    return comparable_df.select(
        "product_id", "name", "standard_cost", "list_price", "color", "margin"
    )


def capture_product_changes(
    products: DataFrame,
    published_df: DataFrame,
    compare_cols: Sequence[str] = COMPARED_FIELDS,
) -> DataFrame:
    """Diff cleaned products against the published product table; see ``capture_changes``."""
    return capture_changes(
        products,
        published_df.select(*PUBLISHED_PRODUCT_COLUMNS),
        PRODUCT.key,
        compare_cols,
    )
