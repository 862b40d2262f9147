"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All but the
last return rows of ``docs`` with their columns unchanged. See each operator's docstring for how it
handles nulls, duplicate rows and empty input.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.cluster.files import HadoopFileSystem
from tillbook.cluster.scratch import new_scratch_path, scratch_scope
from tillbook.llm import queries
from tillbook.llm.exact_dedup import drop_exact_duplicates
from tillbook.llm.mixing import mix_documents
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality import drop_low_quality
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.tokens import Encoder

# Marker file in each stage's directory that records which attempt completed successfully.
_COMPLETION_MARKER = "finished.txt"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus labels."""
    return drop_low_quality(
        docs, queries.quality_model(spark, sf_dir), queries.MIN_QUALITY_SCORE
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.NEAR_DUPLICATE_INDEX
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mix_documents(docs, queries.MIXTURE_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split tokenized documents into chunks that fill sequences, preserving the source mixture."""
    chunks_df = pack_documents(
        docs, Encoder(queries.TOKENIZER_FILE), queries.PACKING_CONFIG
    )
    return queries.with_checksums(chunks_df)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is checkpointed to Parquet for the next stage to read, and its scratch data
    is then released. Checkpoints last for the lifetime of the application unless ``work_dir`` is
    set. Rerunning with the same ``work_dir`` resumes after the last completed stage, so each corpus
    needs its own ``work_dir``.
    """
    work_dir = work_dir or new_scratch_path(spark, "pipeline")
    fs = HadoopFileSystem(spark, work_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        stage_dir = f"{work_dir}/{name}"
        if not fs.exists(marker_path := f"{stage_dir}/{_COMPLETION_MARKER}"):
            attempt = f"attempt-{uuid4().hex}"
            with scratch_scope(spark):
                apply_stage(spark, docs, sf_dir).write.parquet(f"{stage_dir}/{attempt}")
            fs.create_text(marker_path, attempt)
        docs = spark.read.parquet(f"{stage_dir}/{fs.read_text(marker_path)}")
    return docs
