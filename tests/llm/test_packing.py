"""Tests for packing against the reference tokenizer and a deficit round-robin simulation."""

import math
import os
from collections import Counter, defaultdict
from functools import cache
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, prose, read_rows
from tillbook.llm import queries
from tillbook.llm.packing import (
    CREDIT_PER_GRAIN,
    CREDIT_STAGGER,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from tillbook.llm.tokens import Encoder

get_encoder = cache(Encoder)
TOKENIZER_FILE = queries.TOKENIZER_FILE
EDGE_CASE_FRAGMENTS = [
    *"aZéßÀÿ×İΣ.,!'<|7 \n\x1c\x85\xa0́茶",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


@cache
def tokenizer_for(file: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))


def encode_reference(text: str | None, file: str = TOKENIZER_FILE) -> list[int]:
    return tokenizer_for(file).encode(text or "", add_special_tokens=False).ids


def encode_texts(texts: list[str], file: str = TOKENIZER_FILE) -> list[list[int]]:
    encoded = get_encoder(file).encode(pa.array(["cut off", *texts])[1:], end_id=2)
    return [np.frombuffer(ids, "<u2").tolist() for ids in encoded.to_pylist()]


def sort_and_validate_pieces(chunks: list, sequence_length: int) -> list:
    """Sort chunks by position and assert that they fill sequences without gaps or overlaps."""
    chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    position = 0
    for chunk in chunks:
        assert (chunk.sequence_id, chunk.offset) == divmod(position, sequence_length)
        assert 0 < chunk.length <= sequence_length - chunk.offset
        position += chunk.length
    return chunks


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TEXT_STRATEGY))
def test_encoder_matches_reference_tokenizer(file, texts):
    assert encode_texts(texts, file) == [
        [*encode_reference(text, file), 2] for text in texts
    ]


def test_encodes_words_of_varying_lengths_and_alphabets():
    random = Random(0)
    vocabulary = [
        token.removesuffix("</w>")
        for token in tokenizer_for(TOKENIZER_FILE).get_vocab()
    ]
    alphabets = ["ae", "ornate", [*map(chr, range(65, 256))], sorted(vocabulary)]
    words = [
        "".join(random.choices(a, k=n % 50)) for a in alphabets for n in range(1_000)
    ]
    assert encode_texts(words + vocabulary) == [
        [*encode_reference(word), 2] for word in words + vocabulary
    ]


@pytest.mark.usefixtures("as_if_large", "small_tasks")
def test_source_order_matches_deficit_round_robin(spark):
    random = Random(0)
    weights = {"a": 5, "b": 2, "c": 0.2}
    rows = [
        (n, prose(random, random.randint(0, 40)), random.choice("aaabbc"))
        for n in range(60)
    ]
    weight_expr = f"map({', '.join(f'{name!r}, {value}' for name, value in weights.items())})[source]"
    config = PackingConfig(sequence_length=64, weight=weight_expr, grain=4)
    chunks_df = pack_documents(
        create_documents_df(spark, rows), get_encoder(TOKENIZER_FILE), config
    )

    backlog, expected = Counter(), ""
    deficits = {
        name: n * CREDIT_STAGGER % CREDIT_PER_GRAIN for n, name in enumerate("abc", 1)
    }
    for _, text, source in rows:
        backlog[source] += len(encode_reference(text)) + 1
    while backlog.total():
        for source, weight in weights.items():
            deficits[source] += math.ceil(
                weight / sum(weights.values()) * CREDIT_PER_GRAIN * 64 / 4
            )
            num_grains, deficits[source] = divmod(deficits[source], CREDIT_PER_GRAIN)
            expected += source * (num_tokens := min(4 * num_grains, backlog[source]))
            backlog[source] -= num_tokens
    chunks = sort_and_validate_pieces(chunks_df.collect(), 64)
    assert "".join(chunk.source * chunk.length for chunk in chunks) == expected


def test_packing_preserves_tokens_and_source_mixture(spark, corpus_dir):
    token_ids = {
        doc["doc_id"]: [*encode_reference(doc["text"]), 2]
        for doc in read_rows(corpus_dir, "documents")
    }
    chunks = sort_and_validate_pieces(
        queries.packed_pieces(spark, corpus_dir).collect(), 4096
    )
    offsets = Counter()
    source_totals = Counter()
    counts_by_sequence = defaultdict(Counter)
    for chunk in chunks:
        assert (chunk.start, chunk.doc_tokens) == (
            offsets[chunk.doc_id],
            len(token_ids[chunk.doc_id]),
        )
        offsets[chunk.doc_id] += chunk.length
        expected_ids = token_ids[chunk.doc_id][chunk.start : offsets[chunk.doc_id]]
        assert chunk.ids_crc32 == crc32(np.array(expected_ids, "<u4"))
        source_totals[chunk.source] += chunk.length
        counts_by_sequence[chunk.sequence_id][chunk.source] += chunk.length
    assert offsets == {doc_id: len(ids) for doc_id, ids in token_ids.items()}

    mixture = {
        source: 4096 * count / source_totals.total()
        for source, count in source_totals.items()
    }
    for sequence_id in range(len(counts_by_sequence) - 1):
        assert counts_by_sequence[sequence_id] == pytest.approx(
            mixture, abs=0.03 * 4096
        )


def test_assembles_edge_case_rows_into_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "long " * 50_000),
    ]
    chunks_df = pack_documents(
        create_documents_df(spark, rows), get_encoder(TOKENIZER_FILE)
    )
    sequences = sorted(assemble_sequences(chunks_df).collect())
    assert {len(sequence.ids) for sequence in sequences} == {4 * 4096}
    stream = np.concatenate(
        [np.frombuffer(row.ids, "<u4", row.tokens) for row in sequences]
    )
    unpacked = np.split(stream, np.flatnonzero(stream == 2)[:-1] + 1)
    assert sorted(map(list, unpacked)) == sorted(
        [*encode_reference(text), 2] for _, text in rows
    )


@pytest.mark.parametrize(("words", "padding"), [(2, 13), (3, 0)])
def test_pads_short_sequence_unless_length_is_power_of_two(spark, words, padding):
    config = PackingConfig(sequence_length=16, pad_id=258)
    text = "a " * words
    chunks_df = pack_documents(
        create_documents_df(spark, [(1, text)]), get_encoder(TOKENIZER_FILE), config
    )
    [sequence] = assemble_sequences(chunks_df, config).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *encode_reference(text),
        2,
        *[258] * padding,
    ]


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), get_encoder(TOKENIZER_FILE)
        ).collect()
        == []
    )
