"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of its documents in random order, repeated for several epochs. A document's
virtual finish time is its source's cumulative token count, including that document, divided by the
source's target. Sorting all queues by finish time interleaves them so that every prefix has the
target proportions (Demers, Keshav and Shenker, 1989). The mixture is the longest prefix that fits
the token budget.

All running totals use sampled range partitions, so a skewed source is distributed across many
tasks. Planning the mixture does not shuffle document text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.cluster.joins import Lookup, lookup_join
from tillbook.cluster.ordering import OrderedGroups
from tillbook.cluster.scratch import stage, stage_with_count, stage_with_metrics
from tillbook.llm.documents import nest_rows, document_key, unnest_rows, word_count


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights, token budget and sampling settings for a mixture.

    ``weight`` is a SQL expression over ``source``, ``source_size`` (its token count) and
    ``source_rank`` (zero-based, in code-point order with nulls last). The budget is
    ``budget_share`` times the total token count and is allocated by weight. Each source is capped
    at ``max_epochs`` times its size, and any excess is redistributed to the others by weight.

    A document longer than ``tolerance`` times its source's target could cause head-of-line blocking
    well below that target. If it no longer fits, shorter documents in its epoch are scheduled first.
    """

    weight: str = "1"
    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    tolerance: float = 0.005

    def __post_init__(self) -> None:
        if self.max_epochs < 1 or min(self.budget_share, self.tolerance) < 0:
            raise ValueError(
                "max_epochs must be positive, budget_share and tolerance not negative"
            )


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """Compute the positions in the mixture for each row of ``docs``.

    Returns ``doc_id``, ``source``, ``size`` (word count by default), ``source_size``, the source's
    ``target``, and ``positions``: the token offset of each copy of the document.

    Documents are never split. A source deviates from its target by at most roughly the tolerance,
    or by one document if it runs out of short ones. A null source is treated as its own source, and
    null text has size 0. A source with no tokens or no positive weight has target 0 and is not
    sampled. Duplicate rows are scheduled together and sampled equally often. Empty input returns no
    rows. The result is independent of input partitioning.
    """
    return (
        _build_schedule(docs, config, size)
        .withColumn("repeat", F.expr("explode(sequence(1, repeats))"))
        .select(
            "document.doc_id",
            "queue.source",
            "size",
            "source_size",
            "target",
            "positions",
        )
    )


def mix_documents(
    docs: DataFrame, config: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, once per copy scheduled by :func:`plan_mixture`."""
    return unnest_rows(_replicate_documents(docs, config, size))


def mix_in_order(
    docs: DataFrame, config: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """Return the rows of :func:`mix_documents` sorted by an added ``position`` column.

    Every prefix has the target proportions, so a training job reading in order can stop at any point.
    """
    return unnest_rows(
        stage(_replicate_documents(docs, config, size)).orderBy("position"), "position"
    )


def _replicate_documents(
    docs: DataFrame, config: MixtureConfig, size: Column | None
) -> DataFrame:
    """Replicate each ``row`` of ``docs`` once per scheduled ``position`` in the mixture."""
    schedule = _build_schedule(docs, config, size)
    doc_positions = stage(schedule.select("document", "queue", "repeats", "positions"))
    keyed_docs = nest_rows(docs, document=document_key(), queue=F.struct("source"))
    scheduled_docs = lookup_join(
        keyed_docs,
        Lookup.large(doc_positions),
        ["document", "queue"],
        matches="repeats",
    )
    return scheduled_docs.select("row", F.explode("positions").alias("position"))


def _build_schedule(
    docs: DataFrame, config: MixtureConfig, size: Column | None
) -> DataFrame:
    """Return each distinct document with its source's target and its ``positions`` in the mixture."""
    size = word_count() if size is None else F.greatest(size.cast("long"), F.lit(0))
    entries, entry_count = stage_with_count(
        nest_rows(docs, document=document_key(), queue=F.struct("source"), size=size)
        .groupBy("document", "queue")
        .agg(F.expr("max(size) AS size"), F.expr("count(*) AS repeats"))
        .withColumn("tokens", F.expr("size * repeats"))
        .withColumn("draw", F.xxhash64(F.lit(config.seed), "document"))
    )
    targets, budget = _compute_source_targets(entries, config)

    candidates, candidate_count = stage_with_count(
        _expand_epochs(entries, entry_count, targets, config)
    )
    finish_order = OrderedGroups(
        candidates, [], ["finish", "queue", "epoch", "document"], candidate_count
    )
    doc_positions = (
        finish_order.calculate({"spent": F.col("tokens")})
        .where(F.col("spent") <= budget)
        .groupBy("document", "queue")
        .agg(F.expr("sort_array(collect_list(spent - tokens)) AS positions"))
    )
    return (
        lookup_join(entries, targets, ["queue"])
        .join(doc_positions, ["document", "queue"], "left")
        .withColumn("positions", F.expr("coalesce(positions, array())"))
    )


def _expand_epochs(
    entries: DataFrame, entry_count: int, targets: Lookup, config: MixtureConfig
) -> DataFrame:
    """Return one row per document and ``epoch``, with its virtual ``finish`` time."""
    random_order = OrderedGroups(entries, ["queue"], ["draw", "document"], entry_count)
    blocks_queue_sql = (
        f"sent > target % source_size AND tokens > {config.tolerance}D * target"
    )
    queued = stage(
        lookup_join(
            random_order.calculate({"sent": F.col("tokens")}), targets, ["queue"]
        )
        .where("target > 0")
        .withColumn("setback", F.expr(f"IF({blocks_queue_sql}, tokens, 0)"))
        .drop("size", "repeats")
    )
    last_epoch_order = OrderedGroups(
        queued, ["queue"], ["setback", "draw", "document"], entry_count
    )
    cumulative_tokens_sql = (
        "IF((epoch + 1) * source_size <= target, sent, sent_at_last)"
    )
    return (
        last_epoch_order.calculate({"sent_at_last": F.col("tokens")})
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
        )
        .withColumn(
            "finish",
            F.expr(f"(epoch * source_size + {cumulative_tokens_sql}) / target"),
        )
        .select("finish", "queue", "epoch", "document", "tokens")
    )


def _compute_source_targets(
    entries: DataFrame, config: MixtureConfig
) -> tuple[Lookup, float]:
    """Return a lookup of ``source_size`` and ``target`` by ``queue``, and the total token budget.

    Sources reach their caps in order of cap-to-weight ratio. Capping any prefix of that order gives
    a rate per unit of weight for the remaining sources, and the actual rate is the maximum of these.
    """
    source_sizes, source_count = stage_with_count(
        entries.groupBy("queue")
        .agg(F.expr("sum(tokens) AS source_size"))
        .selectExpr("*", "queue.source", "queue.source IS NULL AS unnamed")
    )
    sources, totals = stage_with_metrics(
        OrderedGroups(source_sizes, [], ["unnamed", "source"], source_count)
        .numbered("source_rank")
        .withColumn("source_rank", F.expr("source_rank - 1"))
        .withColumn("weight", F.expr(f"greatest(DOUBLE({config.weight}), 0D)"))
        .withColumn(
            "cap", F.expr(f"if(weight > 0, {config.max_epochs} * source_size, 0)")
        )
        .withColumn("headroom", F.expr("try_divide(cap, weight)")),
        F.expr("coalesce(sum(source_size), 0) AS tokens"),
        F.expr("coalesce(sum(weight), 0) AS weight"),
    )
    budget = config.budget_share * totals["tokens"]
    running_totals = OrderedGroups(
        sources, [], ["headroom", "queue"], source_count
    ).calculate({"caps": F.col("cap"), "weights": F.col("weight")})
    remaining_budget = budget - F.expr("caps - cap")
    candidate_rate = F.try_divide(
        remaining_budget, totals["weight"] - F.expr("weights - weight")
    )
    rate = (
        running_totals.where("weight > 0").agg(F.max(candidate_rate)).first()[0] or 0.0
    )
    target = F.least(F.col("cap").cast("double"), F.col("weight") * rate)
    return (
        Lookup.of(sources.select("queue", "source_size", target.alias("target"))),
        budget,
    )
