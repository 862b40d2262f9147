"""Pack documents into training sequences that each follow a target mixture of sources.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In
each round a source is credited its share of one sequence (its quantum). It emits as many whole
blocks of ``grain`` tokens as its credit allows, and carries the remainder into the next round. The
resulting token stream is split into sequences.

Accrued credit is the number of rounds times the quantum, so the deficit at any queue offset can be
computed without replaying earlier rounds. Each partition therefore schedules its documents
independently and produces exactly the same result as a sequential scheduler.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.cluster.joins import Lookup, lookup_join
from tillbook.cluster.ordering import OrderedGroups
from tillbook.cluster.scratch import stage, stage_with_count, stage_with_metrics
from tillbook.llm.documents import document_key, text_or_empty
from tillbook.llm.tokens import Encoder, widen_token_ids
from tillbook.llm.workers import Batches, map_arrays, map_batches

# Credit uses integer units to avoid rounding differences between partitions.
CREDIT_PER_GRAIN = 2**18
# Offset between the initial credits of consecutive sources, modulo CREDIT_PER_GRAIN. The golden
# ratio spreads them evenly, so that small sources are not all scheduled in the same round.
CREDIT_STAGGER = round(0.618034 * CREDIT_PER_GRAIN)


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    ``weight`` is a SQL expression over ``source`` and its token count ``source_size``. By default
    every sequence follows the input's source distribution, and all queues are exhausted together.
    Sources emit multiples of ``grain`` tokens, so rare sources are not split into single tokens.
    """

    sequence_length: int = 4096
    end_id: int = 2
    pad_id: int = 0
    weight: str = "source_size"
    grain: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.grain <= self.sequence_length:
            raise ValueError("grain must be from 1 to sequence_length")


def pack_documents(
    docs_df: DataFrame, encoder: Encoder, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise documents, split them into segments and assign each a position in a sequence.

    A document is encoded as its token ids followed by ``end_id``. The output columns are
    ``doc_id``, ``source``, ``copy``, ``doc_tokens``, the segment's ``start`` in the document, its
    ``length``, ``sequence_id`` and ``offset``, and its ``ids`` as little-endian uint32 values.

    Every token belongs to exactly one segment, and all sequences but the last are full. The share
    of an exhausted source is redistributed to the others; a source without a positive weight gets
    the minimum quantum. Null text is treated as empty, and a null source as a separate source.
    Duplicate rows are each packed at their own queue position and numbered from 1 in ``copy``.
    Empty input returns no rows.
    """
    broadcast_encoder = docs_df.sparkSession.sparkContext.broadcast(encoder)
    end_id = config.end_id
    token_ids = map_arrays(
        text_or_empty(),
        lambda texts: broadcast_encoder.value.encode(texts, end_id),
        pa.binary(),
    )
    encoded_df, doc_count = stage_with_count(
        docs_df.select(document_key(), F.struct("source"), token_ids)
        .toDF("document", "queue", "ids")
        .withColumn("doc_tokens", F.expr(f"length(ids) DIV {encoder.id_bytes}"))
        .withColumn("row_no", F.monotonically_increasing_id())
    )
    sizes_df = encoded_df.drop("ids")
    queued_df = lookup_join(
        _assign_queue_offsets(sizes_df, doc_count, config),
        _compute_quanta(sizes_df, config),
        ["queue"],
    )
    segments_df = _split_into_sequences(
        _split_into_rounds(queued_df, config.grain), config.sequence_length
    )

    id_bytes = encoder.id_bytes
    packed_df = encoded_df.join(segments_df, "row_no").selectExpr(
        "document.doc_id",
        "queue.source",
        "copy",
        "doc_tokens",
        "start",
        "length",
        "sequence_id",
        "offset",
        f"substring(ids, INT({id_bytes} * start + 1), INT({id_bytes} * length)) AS ids",
    )
    # A scalar UDF would buffer each segment's entire document until its batch was returned.
    return (
        map_batches(packed_df, _widen_id_batches, packed_df.schema)
        if id_bytes == 2
        else packed_df
    )


def assemble_sequences(
    segments_df: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``ids`` and segment start ``offsets``.

    ``tokens`` is the length before padding. Short sequences are right-padded with ``pad_id``,
    unless their length is a power of two, which a trainer can consume without padding.
    """
    sequences_df = segments_df.groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        F.expr("sort_array(collect_list(offset)) AS offsets"),
        F.expr("sum(length) AS tokens"),
    )
    pad_bytes = config.pad_id.to_bytes(4, "little")
    padded_ids = F.rpad(
        "ids", len(pad_bytes) * config.sequence_length, F.lit(pad_bytes)
    )
    is_power_of_two = F.bit_count("tokens") == 1
    return sequences_df.withColumn(
        "ids", F.when(is_power_of_two, F.col("ids")).otherwise(padded_ids)
    )


def _widen_id_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield batch.drop_columns("ids").append_column(
            "ids", widen_token_ids(batch["ids"])
        )


def _assign_queue_offsets(
    sizes_df: DataFrame, doc_count: int, config: PackingConfig
) -> DataFrame:
    """Shuffle each source's documents and assign token offsets ``queue_from`` and ``queue_to``."""
    numbered_df = OrderedGroups(
        sizes_df, ["document", "queue"], ["row_no"], doc_count
    ).numbered("copy")
    hashed_df = stage(
        numbered_df.withColumn(
            "draw", F.xxhash64(F.lit(config.seed), "document", "copy")
        )
    )
    queues = OrderedGroups(
        hashed_df, ["queue"], ["draw", "document", "copy"], doc_count
    )
    return queues.calculate({"queue_to": F.col("doc_tokens")}).selectExpr(
        "row_no", "copy", "queue", "queue_to - doc_tokens AS queue_from", "queue_to"
    )


def _compute_quanta(sizes_df: DataFrame, config: PackingConfig) -> Lookup:
    """Compute each queue's rank (``seat``), initial credit (``outset``) and ``quantum``."""
    weights_df, totals = stage_with_metrics(
        sizes_df.groupBy("queue")
        .agg(F.expr("sum(doc_tokens) AS source_size"))
        .withColumn("source", F.col("queue.source"))
        .selectExpr("queue", f"greatest(DOUBLE({config.weight}), 0D) AS weight"),
        F.expr("coalesce(sum(weight), 0) AS weight"),
        F.expr("count(*) AS sources"),
    )
    credit_per_round = CREDIT_PER_GRAIN * config.sequence_length / config.grain
    quantum = F.ceil(F.try_divide("weight", F.lit(totals["weight"])) * credit_per_round)
    ranked_df = OrderedGroups(weights_df, [], ["queue"], totals["sources"]).numbered(
        "seat"
    )
    initial_credit = F.expr(f"seat * {CREDIT_STAGGER} % {CREDIT_PER_GRAIN} AS outset")
    return Lookup.staged(
        ranked_df.select(
            "queue",
            "seat",
            initial_credit,
            F.greatest(quantum, F.lit(1)).alias("quantum"),
        )
    )


def _split_into_rounds(queued_df: DataFrame, grain: int) -> DataFrame:
    """Split each document into the chunks that its source emits in each round."""

    def tokens_sent_sql(num_rounds_sql: str) -> str:
        return f"{grain} * ((outset + ({num_rounds_sql}) * quantum) DIV {CREDIT_PER_GRAIN})"

    grains_sql = f"sequence(queue_from DIV {grain}, (queue_to - 1) DIV {grain})"
    rounds_sql = f"transform({grains_sql}, n -> ((n + 1) * {CREDIT_PER_GRAIN} - 1 - outset) DIV quantum)"
    return (
        queued_df.withColumn("round", F.explode(F.array_distinct(F.expr(rounds_sql))))
        .withColumn("sent", F.expr(f"greatest(queue_from, {tokens_sent_sql('round')})"))
        .selectExpr(
            "round",
            "seat",
            "sent",
            "row_no",
            "copy",
            "sent - queue_from AS start",
            f"least(queue_to, {tokens_sent_sql('round + 1')}) - sent AS length",
        )
    )


def _split_into_sequences(chunks_df: DataFrame, sequence_length: int) -> DataFrame:
    """Concatenate chunks in schedule order and split them every ``sequence_length`` tokens."""
    chunks_df, chunk_count = stage_with_count(chunks_df)
    ordered_chunks = OrderedGroups(
        chunks_df, [], ["round", "seat", "sent"], chunk_count
    )
    sequence_ids_sql = f"sequence(turn_from DIV {sequence_length}, (turn_to - 1) DIV {sequence_length})"
    return (
        ordered_chunks.calculate({"turn_to": F.col("length")})
        .withColumn("turn_from", F.expr("turn_to - length"))
        .withColumn("sequence_id", F.explode(F.expr(sequence_ids_sql)))
        .withColumn(
            "piece_from",
            F.expr(f"greatest(turn_from, sequence_id * {sequence_length})"),
        )
        .selectExpr(
            "row_no",
            "copy",
            "start + piece_from - turn_from AS start",
            f"least(turn_to, (sequence_id + 1) * {sequence_length}) - piece_from AS length",
            "sequence_id",
            f"piece_from % {sequence_length} AS offset",
        )
    )
