"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.cluster.joins import Lookup, lookup_join
from tillbook.cluster.ordering import OrderedGroups
from tillbook.cluster.scratch import stage_with_count, stage_with_metrics

# Initial oversampling margin for candidate rows, in standard deviations.
SHORTLIST_MARGIN = 6


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], key: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` rows per stratum of size n and add ``sample_weight``.

    Rows are ranked by a hash of their unique ``key``, and those with the lowest hashes are
    selected. Only a candidate set slightly larger than the sample is shuffled and sorted. In the
    rare case that there are too few candidates, sampling is retried with a larger margin.
    """
    quotas, metrics = stage_with_metrics(
        rows.groupBy(*strata).agg(
            F.expr("count(*) AS _size"),
            F.expr(f"(count(*) + {one_in - 1}) DIV {one_in} AS _quota"),
        ),
        F.expr("coalesce(sum(_quota), 0) AS wanted"),
    )
    hashed_df = lookup_join(rows, Lookup.of(quotas), strata).withColumn(
        "_ticket",
        F.expr(f"shiftrightunsigned(xxhash64({seed}, {key}), 11) / pow(2, 53)"),
    )
    margin = SHORTLIST_MARGIN
    while True:
        candidates, candidate_count = stage_with_count(
            hashed_df.where(
                f"_ticket * _size < _quota + {margin} * (sqrt(_quota) + {margin})"
            )
        )
        sample, sample_count = stage_with_count(
            OrderedGroups(candidates, strata, ["_ticket", key], candidate_count)
            .numbered("_place")
            .where("_place <= _quota")
            .select(*rows.columns, F.expr("_size / _quota AS sample_weight"))
        )
        if sample_count == metrics["wanted"]:
            return sample
        margin = 2 * margin + 1
