"""Configurable data quality rules over the raw sources.

Each source's rules are evaluated with one aggregation, plus one for each column checked for
duplicates. A rule that references an unknown source, rule type or column fails individually
and does not prevent the other rules from being evaluated.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, xxhash64

from martwright.functions.columns import quoted
from martwright.functions.numbers import total
from martwright.functions.parsing import amount
from martwright.operators.sieve import split_by_bloom_filter
from martwright.plans.validation import check_source
from martwright.session import map_concurrently, literal_frame, run_concurrently
from martwright.sources.inputs import InputFolder
from martwright.sources.layouts import LAYOUTS, conform_to_layout, source_fields

ERROR, WARNING = "ERROR", "WARNING"

# Rule types that require a column, mapped to the value reported when the column is missing.
_MISSING_COLUMN_VALUES = {
    "NULL_RATIO_MAX": -1.0,
    "DUPE_RATIO_MAX": -1.0,
    "COLUMN_EXISTS": 0.0,
    "TOTAL_SALES_MIN": 0.0,
}
_OUTLIER_TYPE = "OUTLIER_RATIO_MAX"
RULE_TYPES = ("ROW_COUNT_MIN", "ROW_COUNT_MAX", _OUTLIER_TYPE, *_MISSING_COLUMN_VALUES)

_RESULT_SCHEMA = (
    "rule_id string, source_name string, rule_type string, threshold double, severity string, "
    "actual_value double, passed boolean, status string, message string"
)


class RuleResult(NamedTuple):
    rule_id: str
    source_name: str
    rule_type: str
    threshold: float
    severity: str
    actual_value: float
    passed: bool
    status: str
    message: str


@dataclass(frozen=True)
class Rule:
    """A data quality rule. ``ERROR`` failures block a load; ``WARNING`` failures do not."""

    rule_id: str
    source_name: str
    rule_type: str
    threshold: float
    severity: str = ERROR
    column_name: str | None = None

    @property
    def column(self) -> str | None:
        """The column to check. Defaults to ``line_total`` for ``TOTAL_SALES_MIN`` rules."""
        return self.column_name or (
            "line_total" if self.rule_type == "TOTAL_SALES_MIN" else None
        )

    def result(
        self, value: float, passed: bool, message: str, severity: str = ""
    ) -> RuleResult:
        severity = severity or self.severity
        status = "PASS" if passed else f"FAIL-{severity}"
        rule_fields = self.rule_id, self.source_name, self.rule_type, self.threshold
        return RuleResult(*rule_fields, severity, value, passed, status, message)


# Rules applied to every load unless the caller provides its own.
DEFAULT_RULES = (
    Rule("enough_products", "product", "ROW_COUNT_MIN", 100),
    Rule("plausible_product_count", "product", "ROW_COUNT_MAX", 10_000, WARNING),
    Rule("product_ids_filled", "product", "NULL_RATIO_MAX", 0.01, ERROR, "product_id"),
    Rule(
        "product_ids_unique", "product", "DUPE_RATIO_MAX", 0.005, WARNING, "product_id"
    ),
    Rule("few_product_outliers", "product", "OUTLIER_RATIO_MAX", 0.25, WARNING),
    Rule("products_have_names", "product", "COLUMN_EXISTS", 1, ERROR, "name"),
    Rule("enough_customers", "customer", "ROW_COUNT_MIN", 1000),
    Rule(
        "customer_ids_filled", "customer", "NULL_RATIO_MAX", 0.001, ERROR, "customer_id"
    ),
    Rule(
        "customer_ids_unique", "customer", "DUPE_RATIO_MAX", 0.001, ERROR, "customer_id"
    ),
    Rule("enough_orders", "order_header", "ROW_COUNT_MIN", 1000),
    Rule(
        "order_ids_filled",
        "order_header",
        "NULL_RATIO_MAX",
        0.001,
        ERROR,
        "sales_order_id",
    ),
    Rule(
        "order_ids_unique",
        "order_header",
        "DUPE_RATIO_MAX",
        0.001,
        ERROR,
        "sales_order_id",
    ),
    Rule("enough_lines", "order_detail", "ROW_COUNT_MIN", 10_000),
    Rule(
        "line_ids_set",
        "order_detail",
        "NULL_RATIO_MAX",
        0.001,
        ERROR,
        "sales_order_detail_id",
    ),
    Rule("few_line_outliers", "order_detail", "OUTLIER_RATIO_MAX", 0.2, WARNING),
    Rule(
        "enough_sales",
        "order_detail",
        "TOTAL_SALES_MIN",
        1_000_000,
        ERROR,
        "line_total",
    ),
)


def load_rules(inputs: InputFolder, rule_sets: Collection[str] = ()) -> list[Rule]:
    """Load rules from the ``quality_rules`` table, optionally filtered by rule set.

    Falls back to ``DEFAULT_RULES`` if the input folder has no such table.
    """
    if inputs.locate("quality_rules") is None:
        return list(DEFAULT_RULES)
    rules_df = inputs.read("quality_rules")
    if rule_sets:
        rules_df = rules_df.filter(col("rule_set").isin(*rule_sets))
    rules = [Rule(**row.asDict()) for row in rules_df.drop("rule_set").collect()]
    return sorted(rules, key=lambda rule: rule.rule_id)


def evaluate_rules(
    rules: Sequence[Rule],
    raw: Mapping[str, DataFrame],
    outlier_counts: Mapping[str, int] | None = None,
) -> list[RuleResult]:
    """Return one result per rule, reusing validation's per-source ``outlier_counts`` if given."""
    spark = next(iter(raw.values())).sparkSession
    results = {
        rule: failure for rule in rules if (failure := _check_preconditions(rule, raw))
    }
    rules_by_source: dict[str, list[Rule]] = {}
    for rule in rules:
        if rule not in results:
            rules_by_source.setdefault(rule.source_name, []).append(rule)

    def count_outliers(source: str) -> int:
        if outlier_counts is not None:
            return outlier_counts[source]
        return _count_outliers(raw[source], source, rules_by_source[source])

    def evaluate_source(source: str) -> dict[Rule, RuleResult]:
        source_df = raw[source]
        source_rules = rules_by_source[source]
        (row_count, *metrics), outlier_count, duplicate_counts = run_concurrently(
            spark,
            source_df.agg(count("*"), *map(_aggregate, source_rules)).first,
            partial(count_outliers, source),
            partial(_count_duplicates, source_df, source_rules),
        )
        metrics_by_rule = dict(zip(source_rules, metrics)) | duplicate_counts
        return {
            rule: _evaluate_rule(
                rule,
                outlier_count if rule.rule_type == _OUTLIER_TYPE else metric,
                row_count,
            )
            for rule, metric in metrics_by_rule.items()
        }

    for source_results in map_concurrently(
        spark, evaluate_source, rules_by_source
    ).values():
        results |= source_results
    return [results[rule] for rule in rules]


def summarize(results: Sequence[RuleResult]) -> dict:
    """Count passes, warnings and errors. ``dq_status`` is FAIL if a strict load must halt."""
    failures = [result.severity for result in results if not result.passed]
    error_count = failures.count(ERROR)
    return {
        "dq_status": "FAIL" if error_count else "PASS",
        "dq_passed": len(results) - len(failures),
        "dq_warnings": len(failures) - error_count,
        "dq_errors": error_count,
    }


def results_to_dataframe(
    spark: SparkSession, results: Iterable[RuleResult]
) -> DataFrame:
    return literal_frame(spark, results, _RESULT_SCHEMA)


def build_scorecard(results: DataFrame) -> DataFrame:
    """Aggregate rule results by source."""
    failed = ~col("passed")
    blocking = col("severity") == ERROR
    return results.groupBy("source_name").agg(
        count("*").alias("rule_count"),
        count_if("passed").alias("passed_rules"),
        count_if(failed & ~blocking).alias("warnings"),
        count_if(failed & blocking).alias("errors"),
        bool_or(failed & blocking).alias("halts_load"),
    )


def _check_preconditions(rule: Rule, raw: Mapping[str, DataFrame]) -> RuleResult | None:
    """Return a failed result if the rule cannot be evaluated, otherwise None."""
    if rule.source_name not in raw:
        return rule.result(-1.0, False, f"Unknown source {rule.source_name}", ERROR)
    if rule.rule_type not in RULE_TYPES:
        return rule.result(-1.0, False, f"Unknown rule type {rule.rule_type}", ERROR)
    if rule.threshold is None and rule.rule_type != "COLUMN_EXISTS":
        return rule.result(-1.0, False, "The rule has no threshold", ERROR)
    fields = source_fields(raw[rule.source_name])
    if rule.rule_type in _MISSING_COLUMN_VALUES and rule.column not in fields:
        message = f"The source has no column '{rule.column or ''}'"
        return rule.result(_MISSING_COLUMN_VALUES[rule.rule_type], False, message)
    return None


def _count_duplicates(rows: DataFrame, rules: Iterable[Rule]) -> dict[Rule, int]:
    """For each duplicate rule, count the rows after each value's first occurrence, including nulls.

    Strings can be long, so their hashes are shuffled first to find candidate duplicates. The
    exact count then uses the original values of those candidates.
    """

    def count_column_duplicates(column: str) -> int:
        values = rows.select(col(quoted(column)).alias("value"))
        if dict(values.dtypes)["value"] == "string":
            hashed = values.withColumn("digest", xxhash64("value"))
            values, _ = split_by_bloom_filter(
                hashed, hashed.groupBy("digest").count().filter("count > 1"), "digest"
            )
        return values.groupBy("value").count().agg(total(col("count") - 1)).first()[0]

    columns = {
        rule: rule.column for rule in rules if rule.rule_type == "DUPE_RATIO_MAX"
    }
    counts = map_concurrently(
        rows.sparkSession, count_column_duplicates, columns.values()
    )
    return {rule: counts[column] for rule, column in columns.items()}


def _count_outliers(rows: DataFrame, source: str, rules: Iterable[Rule]) -> int:
    """Count outliers only if a rule needs them, since computing IQR fences takes extra passes."""
    layout = LAYOUTS[source]
    if layout.outlier_columns and any(
        rule.rule_type == _OUTLIER_TYPE for rule in rules
    ):
        return (
            check_source(conform_to_layout(rows, layout), layout).outlier_rows().count()
        )
    return 0


def _aggregate(rule: Rule) -> Column:
    """Return the rule's aggregate expression: a null count, a sum or, by default, the row count."""
    column = col(quoted(rule.column or ""))
    match rule.rule_type:
        case "NULL_RATIO_MAX":
            return count_if(column.isNull())
        case "TOTAL_SALES_MIN":
            return total(amount(column.cast("string")))
    return count("*")


def _evaluate_rule(rule: Rule, metric: int | Decimal, row_count: int) -> RuleResult:
    """Compare the unrounded value to the threshold; report ratios to 6 decimals and sums to 2."""
    if rule.rule_type == "COLUMN_EXISTS":
        return rule.result(1.0, True, f"The source has column '{rule.column}'")
    value = Decimal(metric)
    precision = Decimal("0.01")
    if rule.rule_type.endswith("RATIO_MAX"):
        value = value / max(row_count, 1)
        precision = Decimal("0.000001")
    if rule.rule_type.endswith("MIN"):
        passed = float(value) >= rule.threshold
        comparison = "at least"
    else:
        passed = float(value) <= rule.threshold
        comparison = "at most"
    rounded = float(value.quantize(precision, ROUND_HALF_UP))
    return rule.result(
        rounded,
        passed,
        f"Found {rounded:.15g}, expected {comparison} {rule.threshold:.15g}",
    )
