"""Near-duplicate detection by SimHash (Charikar, 2002).

Documents whose 64-bit fingerprints are within a small Hamming distance are linked, and each
connected component forms a group. Fingerprints are deduplicated before the search.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillbook.cluster.graph import connected_components
from tillbook.cluster.joins import Lookup, lookup_join
from tillbook.cluster.scratch import stage
from tillbook.llm.documents import (
    document_key,
    filter_by_document_keys,
    text_or_empty,
    word_stretches,
)
from tillbook.llm.gray_index import GrayIndex
from tillbook.llm.workers import map_texts

_HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A bit is set if it
    is set in the XXH64 of more than half of the shingles, including duplicates. Text with fewer
    than ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for shingles in _iter_shingles(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    return int(np.packbits(2 * bit_counts > shingle_count).view(np.int64)[0])


def find_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 4, index: GrayIndex = GrayIndex()
) -> DataFrame:
    """Assign each row of ``docs_df`` to a near-duplicate group.

    The output columns are ``doc_id``, ``fingerprint``, the smallest id in the group
    (``component_id``), and the document keys of the row (``document``) and of the canonical row
    with that id (``keeper``). Null text is treated as empty; text with no words has fingerprint 0
    and is matched as usual. Null ids sort last. Duplicate rows share a group. Empty input returns
    no rows.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    simhash = map_texts(
        text_or_empty(), partial(fingerprint, shingle_words=shingle_words), pa.int64()
    )
    fingerprints_df = stage(
        docs_df.select(document_key().alias("document"), simhash.alias("fingerprint"))
    )
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(
            F.expr("min(document) AS earliest"), F.expr("count(*) AS copies")
        )
    )
    components_df = connected_components(index.spanning_links(distinct_df))
    linked_df = stage(distinct_df.join(components_df, F.expr("node = fingerprint")))
    canonical_df = stage(
        linked_df.groupBy("component").agg(
            F.expr("min(earliest) AS keeper"), F.expr("count(*) AS members")
        )
    )
    resolved_df = lookup_join(
        linked_df, Lookup.large(canonical_df), ["component"], matches="members"
    )
    duplicates_df = stage(
        distinct_df.join(
            resolved_df.select("fingerprint", "keeper"), "fingerprint", "left"
        )
        .where("copies > 1 OR keeper IS NOT NULL")
        .selectExpr("fingerprint", "copies", "coalesce(keeper, earliest) AS keeper")
    )
    return (
        lookup_join(
            fingerprints_df,
            Lookup.large(duplicates_df),
            ["fingerprint"],
            "left",
            matches="copies",
        )
        .withColumn("keeper", F.coalesce("keeper", "document"))
        .selectExpr(
            "document.doc_id",
            "fingerprint",
            "keeper.doc_id AS component_id",
            "document",
            "keeper",
        )
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 4, index: GrayIndex = GrayIndex()
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` group, unchanged."""
    groups_df = find_near_duplicates(docs_df, shingle_words, index)
    return filter_by_document_keys(docs_df, groups_df.where("document = keeper"))


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield word shingles in chunks, carrying trailing words across chunk boundaries."""
    words, is_short = [], True
    for chunk in word_stretches(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk
        is_short &= len(words) < shingle_words
        shifted = (islice(words, start, None) for start in range(shingle_words))
        yield map(b" ".join, zip(*shifted, strict=False))
    if words and is_short:
        yield [b" ".join(words)]
