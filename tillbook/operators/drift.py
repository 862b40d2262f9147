"""Distribution drift of each delivery's valid sales from stored sales, which drop counters miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.cluster.joins import Lookup, lookup_join
from tillbook.cluster.ordering import OrderedGroups
from tillbook.cluster.scratch import stage, stage_with_count

CATEGORICAL_FIELDS = ("product_category", "gender", "age_group")
NUMERIC_FIELDS = ("quantity", "price_per_unit")

_SERIES_KEY = ["received_on", "field_name"]
_VALUE_KEY = ["field_name", "value"]


def delivery_drift(clean_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Compute the exact ``distance`` (0 to 1) from stored sales per ``received_on`` and field.

    Uses total variation distance for categorical fields and Kolmogorov-Smirnov distance for numeric
    ones. Both only need evaluating at the values present in a delivery, which avoids a cross join
    with all stored values. The distance is null if ``stored_df`` is empty.
    """
    delivery_counts, num_values = stage_with_count(
        _count_values(clean_df, "received_on")
    )
    delivery_sizes = Lookup.staged(
        delivery_counts.groupBy(*_SERIES_KEY).agg(F.expr("sum(rows) AS delivery_rows"))
    )
    delivery_groups = OrderedGroups(delivery_counts, _SERIES_KEY, ["value"], num_values)

    stored_counts = _count_values(stored_df).union(
        delivery_counts.select(*_VALUE_KEY, F.lit(0))
    )
    stored_counts = stage(
        stored_counts.groupBy(*_VALUE_KEY).agg(F.expr("sum(rows) AS stored_rows"))
    )
    stored_groups = OrderedGroups(stored_counts, ["field_name"], ["value"])

    def proportion_diff(delivered_rows: str, stored_rows: str) -> str:
        return f"({delivered_rows}) / delivery_rows - try_divide({stored_rows}, {stored_total})"

    stored_total = stored_df.count()
    cdf_diff = proportion_diff("through", "stored_through")
    left_cdf_diff = proportion_diff("through - rows", "stored_through - stored_rows")
    pmf_diff = proportion_diff("rows", "stored_rows")
    distance = f"""IF(field_name IN {NUMERIC_FIELDS},
                      max(greatest(abs({cdf_diff}), abs({left_cdf_diff}))),
                      sum(IF({pmf_diff} < 0, 0, {pmf_diff})))"""
    return (
        lookup_join(
            delivery_groups.calculate({"through": F.col("rows")}),
            delivery_sizes,
            _SERIES_KEY,
        )
        .join(
            stored_groups.calculate({"stored_through": F.col("stored_rows")}),
            _VALUE_KEY,
        )
        .groupBy(*_SERIES_KEY, "delivery_rows")
        .agg(F.expr(f"{distance} AS distance"))
    )


def _count_values(sales: DataFrame, *keys: str) -> DataFrame:
    """Count ``rows`` per ``keys``, field and value. Each value struct holds a label or a number."""
    value_exprs = {
        field: f"({field} AS label, 0D AS number)" for field in CATEGORICAL_FIELDS
    }
    value_exprs |= {
        field: f"('' AS label, {field} AS number)" for field in NUMERIC_FIELDS
    }
    structs = ", ".join(
        f"('{field}' AS field_name, {value_exprs[field]} AS value)"
        for field in value_exprs
    )
    grouped = sales.selectExpr(*keys, f"inline(array({structs}))").groupBy(
        *keys, *_VALUE_KEY
    )
    return grouped.agg(F.expr("count(*) AS rows"))
