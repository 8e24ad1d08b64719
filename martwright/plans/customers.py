"""Account linking and RFM (recency, frequency, monetary) customer segmentation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    datediff,
    greatest,
    lit,
    log1p,
)

from martwright.functions.columns import literal_array
from martwright.functions.numbers import mean
from martwright.operators.clustering import k_means, standardize_features
from martwright.operators.components import connected_components
from martwright.operators.joins import join_dimension, union_by_name
from martwright.plans import sales
from martwright.plans.cleaning import MISSING_ID
from martwright.scratch import materialize

_RFM_COLUMNS = ("recency_days", "order_count", "total_sales")


def find_linked_accounts(customers: DataFrame) -> DataFrame:
    """Group cleaned customers that are transitively linked by a shared person or store ID.

    Each person and store is first mapped to its minimum customer ID. Only accounts with both IDs
    then contribute edges, which keeps the graph for connected components small.
    """
    accounts = materialize(customers.select("customer_id", "person_id", "store_id"))
    mapped_df = accounts
    for join_key, min_id_col in (("person_id", "by_person"), ("store_id", "by_store")):
        is_linked = col(join_key) != MISSING_ID
        min_ids = (
            accounts.filter(is_linked)
            .groupBy(join_key)
            .agg(F.min("customer_id").alias(min_id_col))
        )
        # Most accounts have no store. They bypass the join to avoid skew on the MISSING_ID key.
        joined_df = join_dimension(mapped_df.filter(is_linked), min_ids, join_key)
        mapped_df = materialize(
            union_by_name([joined_df, mapped_df.filter(~is_linked)]).drop(join_key)
        )

    components = connected_components(mapped_df, "by_person", "by_store")
    nodes = mapped_df.withColumn(
        "node", coalesce("by_person", "by_store", "customer_id")
    )
    members = join_dimension(nodes, components, "node", "left").select(
        "customer_id", coalesce("component", "node").alias("group_id")
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_dimension(members, group_sizes, "group_id").select(
        "customer_id", "group_id", "group_size"
    )


def compute_rfm(orders: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute RFM metrics per customer. Recency is measured as of the day after ``last_day``."""
    period_orders = sales.filter_dated_rows(orders).filter(
        col("order_day").between(first_day, last_day)
    )
    recency = datediff(lit(last_day), F.max("order_day")) + 1
    totals = sales.aggregate_totals(period_orders, "customer_id", recency_days=recency)
    return totals.select("customer_id", *_RFM_COLUMNS)


def segment_customers(rfm_df: DataFrame, count: int) -> DataFrame:
    """Segment customers with k-means, numbering segments from 1 by ascending mean sales.

    The RFM metrics are heavily skewed, so they are log-transformed before clustering.
    """
    features = {f"_{name}": log1p(greatest(name, lit(0))) for name in _RFM_COLUMNS}
    clustered_df = k_means(
        standardize_features(materialize(rfm_df), features), list(features), count
    )
    cluster_means = (
        clustered_df.groupBy("cluster")
        .agg(mean("total_sales").alias("sales"))
        .collect()
    )
    ranked_clusters = [
        row.cluster
        for row in sorted(cluster_means, key=lambda row: (row.sales, row.cluster))
    ]
    segment = array_position(
        literal_array(ranked_clusters, "int"), col("cluster")
    ).cast("int")
    return sales.format_report(
        clustered_df.select(*rfm_df.columns, segment.alias("segment"))
    )
