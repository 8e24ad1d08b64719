"""Manual product and customer maintenance: search, change requests and their audit trail.

The audit reports also accept a mart as ``folder``, in which case they read its audit trail.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.text import contains_term, trimmed_or_null
from martwright.jobs import edits
from martwright.operators.joins import union_by_name
from martwright.operators.ordering import paginate
from martwright.plans import audit, forms
from martwright.plans.forms import CUSTOMERS, PRODUCTS, Entity
from martwright.queries._shared import load_audit_entries, open_mart, table
from martwright.sources.inputs import InputFolder
from martwright.sources.layouts import POSITION_COLUMN
from martwright.sources.store import Publication


def product_search_page(
    spark: SparkSession,
    folder: str,
    term: str = " Black ",
    page: int = 2,
    page_size: int = 25,
) -> DataFrame:
    """Return a page of raw products whose name, color or id contains ``term``, ignoring case."""
    products = table(spark, folder, "src_product")
    matches = products.filter(contains_term(("name", "color", "product_id"), term))
    results = matches.select(
        POSITION_COLUMN, "product_id", "name", "color", "list_price"
    )
    return paginate(results, [POSITION_COLUMN], page, page_size)


def customer_search_page(
    spark: SparkSession,
    folder: str,
    term: str = "17",
    page: int = 3,
    page_size: int = 25,
) -> DataFrame:
    """Return a page of raw customers whose id or account number contains ``term``."""
    customers = table(spark, folder, "src_customer")
    matches = customers.filter(contains_term(("customer_id", "account_number"), term))
    results = matches.select(
        POSITION_COLUMN, "customer_id", "account_number", "territory_id"
    )
    return paginate(results, [POSITION_COLUMN], page, page_size)


def product_request_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each submitted product form independently, and list all invalid fields."""
    inputs = InputFolder(spark, folder)
    return forms.check_product_forms(
        inputs.read("product_requests"), inputs.read("src_product")
    )


def delete_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Check which delete requests would orphan historical orders. Nothing is deleted."""
    inputs = InputFolder(spark, folder)
    return union_by_name(
        forms.validate_deletes(
            entity,
            inputs.read(entity.requests_table),
            inputs.source(entity.layout),
            inputs.source(entity.used_by),
        )
        for entity in forms.ENTITIES
    )


def product_edits_apply(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Apply product adds, edits and deletes in order of submission, and return the catalog."""
    products = edits.get_current_records(
        _apply_entity_requests(spark, folder, target, PRODUCTS), PRODUCTS
    )
    fields = ("name", "color", "standard_cost", "list_price", "weight")
    return products.select("product_id", *fields, "modified_date", "applied_requests")


def customer_edits_apply(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Apply customer adds, edits and deletes in order of submission, and return the customers."""
    customers = edits.get_current_records(
        _apply_entity_requests(spark, folder, target, CUSTOMERS), CUSTOMERS
    )
    fields = CUSTOMERS.form_fields
    return customers.select("customer_id", *fields, "modified_date", "applied_requests")


def customer_edit_audit(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Apply the customer requests, and return each outcome with its old and new values.

    Requests previously ingested into the target are included, with their current outcomes.
    """
    outcomes = _apply_entity_requests(spark, folder, target, CUSTOMERS).read(
        edits.outcomes_table(CUSTOMERS)
    )
    return outcomes.select(
        "request_id",
        "action",
        "customer_id",
        "outcome",
        trimmed_or_null("old_record.account_number").alias("old_account_number"),
        col("new_record.account_number").alias("new_account_number"),
        col("old_record.territory_id").alias("old_territory_id"),
        col("new_record.territory_id").alias("new_territory_id"),
    )


def recent_audit_entries(
    spark: SparkSession, folder: str, count: int = 100
) -> DataFrame:
    """Return the latest ``count`` audit trail entries, unmodified."""
    return audit.get_latest_entries(load_audit_entries(spark, folder), count)


def audit_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fields changed by each successful manual edit, with old and new values as text."""
    return audit.extract_field_changes(load_audit_entries(spark, folder))


def product_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each manually maintained product, with its validity period."""
    return audit.build_product_versions(load_audit_entries(spark, folder))


def products_as_of(
    spark: SparkSession, folder: str, moment: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Return a point-in-time view of the manually maintained products as of ``moment``."""
    return audit.get_versions_as_of(product_version_history(spark, folder), moment)


def _apply_entity_requests(
    spark: SparkSession, folder: str, target: str | None, entity: Entity
) -> Publication:
    mart = open_mart(spark, target)
    inputs = InputFolder(spark, folder)
    raw_df = inputs.source(entity.layout)
    referencing_df = inputs.source(entity.used_by)
    edits.seed_records(mart, {entity: raw_df})
    return edits.apply_requests(
        mart, entity, inputs.read(entity.requests_table), raw_df, referencing_df
    )
