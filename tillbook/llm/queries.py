"""Queries that run each corpus operator on a full table with its production settings.

The data directory contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<name>.parquet``. Queries return digests instead of large outputs, so that runs are easy to audit
and compare.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.cluster.scratch import new_scratch_path
from tillbook.llm.archive import read_archive, write_archive
from tillbook.llm.documents import text_or_empty
from tillbook.llm.exact_dedup import find_exact_duplicates
from tillbook.llm.gray_index import GrayIndex
from tillbook.llm.html_extraction import extract_main_text
from tillbook.llm.mixing import MixtureConfig, plan_mixture
from tillbook.llm.packing import PackingConfig, pack_documents
from tillbook.llm.pii import ENTITY_KINDS, sanitise
from tillbook.llm.quality import QualityModel, score_quality, train_quality_model
from tillbook.llm.sharding import assign_shards
from tillbook.llm.simhash import find_near_duplicates
from tillbook.llm.tokens import Encoder
from tillbook.llm.top_k import ThresholdSearch, quantise
from tillbook.llm.warc import http_field, parse_page_id, build_page_records, warc_field

NUM_SHARDS = 8
MIN_QUALITY_SCORE = 0.7
MIXTURE_CONFIG = MixtureConfig(
    weight="source_rank % 3 + 1", budget_share=1.0, max_epochs=3
)
SHINGLE_WORDS = 4
NEAR_DUPLICATE_INDEX = GrayIndex(max_distance=4)
TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_CONFIG = PackingConfig(sequence_length=4096, end_id=2)
MIN_REVISIT_BYTES = 1000
EMBEDDING_SCALE = 256
QUERY_ID_STEP = 50
SEARCH = ThresholdSearch(k=5)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, adverts and comments."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "BIGINT(length(text)) AS n_chars"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shard row counts differ by at most one."""
    text_bytes = text_or_empty().cast("binary")
    digests_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(digests_df, NUM_SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the ``labels`` table, excluding the 25% holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return train_quality_model(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs_df = read_table(spark, data_dir, "documents")
    return score_quality(docs_df, quality_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights 1, 2, 3, 1, ..."""
    return plan_mixture(
        read_table(spark, data_dir, "documents"), MIXTURE_CONFIG
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "source",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    docs_df = read_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs_df, SHINGLE_WORDS, NEAR_DUPLICATE_INDEX
    ).selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII entity counts and the spans of its entities and unsafe terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_KINDS
        ],
        F.sha2(format_spans(filter_spans(*ENTITY_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group (ignoring whitespace) and its canonical document."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "document"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in sequences that follow the corpus source mix."""
    docs_df = read_table(spark, data_dir, "documents")
    return with_checksums(
        pack_documents(docs_df, Encoder(TOKENIZER_FILE), PACKING_CONFIG)
    ).drop("ids")


def with_checksums(segments_df: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed segment."""
    metadata_cols = ["doc_tokens", "sequence_id", "offset", "source", "copy"]
    return segments_df.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", *metadata_cols, "ids"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to a content-addressed archive and read back a summary of each WARC record."""
    pages_df = read_table(spark, data_dir, "pages")
    path = new_scratch_path(spark, "archive")
    write_archive(
        build_page_records(pages_df, datetime.now(UTC), MIN_REVISIT_BYTES), path
    )

    is_revisit = F.col("record_type") == "revisit"
    content_length = http_field("Content-Length").cast("long")
    declared_digest = F.substring_index(warc_field("WARC-Payload-Digest"), ":", -1)
    return (
        read_archive(spark, path)
        .withColumn("record_type", warc_field("WARC-Type"))
        .select(
            parse_page_id(warc_field("WARC-Record-ID")).alias("page_id"),
            F.when(is_revisit, content_length)
            .otherwise(F.length("payload"))
            .alias("payload_bytes"),
            F.when(is_revisit, declared_digest)
            .otherwise(F.sha1("payload"))
            .alias("payload_digest"),
            "record_type",
            parse_page_id(warc_field("WARC-Refers-To")).alias("refers_to"),
        )
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by quantised inner product for every 50th vector."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(F.col("embedding"), EMBEDDING_SCALE).alias("vector")
    )
    return SEARCH.top_k(
        vectors_df.where(F.col("vec_id") % QUERY_ID_STEP == 0), vectors_df
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
