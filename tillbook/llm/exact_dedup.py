"""Sort-based exact deduplication.

Normalised texts are range-partitioned on sampled boundaries, sorted by Spark's external sorter,
and compared in full with the previous row. Equality never relies on a hash.

The partition key is compact: a text prefix, then a checksum that spreads out texts with the same
prefix, then the row's priority, which lets a large duplicate group span many partitions. Only the
first row of each run at a partition boundary is sorted again, to merge runs across partitions.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.cluster.joins import Lookup, lookup_join
from tillbook.cluster.scratch import stage
from tillbook.llm.documents import (
    WHITESPACE,
    document_key,
    filter_by_document_keys,
    text_or_empty,
)
from tillbook.llm.workers import Batches, map_batches

_SPLITTER_BYTES = 16
# The low bits of a run ID hold a per-partition counter; the high bits hold the partition ID.
_RUN_BITS = 36


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text


def find_exact_duplicates(
    docs_df: DataFrame, content: Column | None = None
) -> DataFrame:
    """Group documents by equal ``content`` and return each row's group and whether it is kept.

    ``content`` defaults to the text without whitespace; null is treated as empty. The row with the
    longest original text is kept, with ties broken by smallest ID, nulls last. The output columns
    are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (the content hash) and
    ``document`` (the document key). Exactly one row per group is kept, even among identical rows.
    Empty input gives an empty result.
    """
    content = remove_whitespace(F.col("text")) if content is None else content
    priority = F.struct(
        (-F.length(text_or_empty())).alias("brevity"), document_key().alias("document")
    )
    keyed_df = docs_df.select(
        priority.alias("priority"),
        F.coalesce(content, F.lit("")).cast("binary").alias("content"),
    ).withColumns(
        {
            "head": F.substring("content", 1, _SPLITTER_BYTES),
            "checksum": F.xxhash64("content"),
        }
    )
    partitioned_df = keyed_df.repartitionByRange("head", "checksum", "priority")
    runs_df = stage(
        _mark_duplicate_runs(
            partitioned_df.withColumn("text_sha256", F.sha2("content", 256))
        )
    )

    boundary_df = runs_df.where("content IS NOT NULL").selectExpr(
        *keyed_df.columns, "run AS part"
    )
    merged_runs_df = _mark_duplicate_runs(boundary_df.repartition("head", "checksum"))
    run_mapping = Lookup.staged(
        merged_runs_df.selectExpr("part AS run", "-run AS whole")
    )
    members_df = lookup_join(
        runs_df.drop("content"), run_mapping, ["run"], "left"
    ).selectExpr(
        "coalesce(whole, run) AS group_no",
        "struct(priority, NOT leads AS follows, run) AS claim",
        "text_sha256",
    )
    groups_df = stage(
        members_df.groupBy("group_no")
        .agg(F.expr("min(claim) AS best"), F.expr("count(*) AS group_size"))
        .where("group_size > 1")
    )
    return lookup_join(
        members_df, Lookup.large(groups_df), ["group_no"], "left", matches="group_size"
    ).selectExpr(
        "claim.priority.document.doc_id",
        "coalesce(best, claim).priority.document.doc_id AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(best, claim) = claim AS kept",
        "text_sha256",
        "claim.priority.document",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, content: Column | None = None
) -> DataFrame:
    """Return the rows of ``docs_df`` that :func:`find_exact_duplicates` keeps, unchanged."""
    return filter_by_document_keys(
        docs_df, find_exact_duplicates(docs_df, content).where("kept")
    )


def _mark_duplicate_runs(df: DataFrame) -> DataFrame:
    """Sort each partition, adding a ``run`` ID for equal content and first-row flag ``leads``."""
    sorted_df = df.sortWithinPartitions("head", "checksum", "content", "priority")
    fields = [f"{field.name} {field.dataType.simpleString()}" for field in df.schema]
    schema = ", ".join([*fields, "run long", "leads boolean"])
    return map_batches(sorted_df, _assign_run_ids, schema)


def _assign_run_ids(batches: Batches) -> Batches:
    """Assign run IDs, keeping content only on the first row of runs that may span partitions."""
    last_run_id = TaskContext.get().partitionId() << _RUN_BITS
    last_content = None
    for batch in filter(len, batches):
        content = batch["content"]
        checksums = batch["checksum"].to_numpy()
        content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.append(content[0].as_py() != last_content, content_changed)
        run_ids = last_run_id + np.cumsum(is_run_start)
        last_run_id = run_ids[-1]
        last_content = content[-1].as_py()

        at_boundary = is_run_start & (
            (checksums == checksums[0]) | (checksums == checksums[-1])
        )
        columns = dict(zip(batch.column_names, batch.columns, strict=True))
        columns["content"] = content.take(
            pa.array(np.arange(len(batch)), mask=~at_boundary)
        )
        yield pa.record_batch(columns | {"run": run_ids, "leads": is_run_start})
