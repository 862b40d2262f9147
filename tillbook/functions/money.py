"""Monetary arithmetic whose results must not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(column: str) -> Column:
    """Round each amount to four decimal places and return the exact sum as a decimal.

    Floating-point sums depend on the order of addition, which could change ranks and rounded
    figures between runs. Instead, whole units and ten-thousandths are summed as integers. Only
    amounts close to a rounding tie fall back to the slower decimal cast.
    """
    integer_part = f"floor({column})"
    scaled_fraction = f"({column} - {integer_part}) * 10000"
    ten_thousandths = f"""IF(abs({scaled_fraction} - rint({scaled_fraction})) < 0.4,
                             BIGINT(rint({scaled_fraction})),
                             BIGINT((CAST({column} AS DECIMAL(23, 4)) - {integer_part}) * 10000))"""
    return F.expr(
        f"CAST(sum({integer_part}) + sum({ten_thousandths}) * 0.0001 AS DECIMAL(38, 4))"
    )


def share_pct(amount: Column, total: Column) -> Column:
    """Return ``amount`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(amount.cast("double") * 100, total.cast("double"))
