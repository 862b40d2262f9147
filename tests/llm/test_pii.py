"""Tests for PII sanitisation against reference regexes and counts. All PII here is synthetic."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, read_rows
from tillbook.llm import queries
from tillbook.llm.pii import find_entity_spans, sanitise


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = (d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(text))))
    return (
        16 <= len(extract_digits(text)) <= 19
        and sum(d // 10 + d % 10 for d in luhn_terms) % 10 == 0
    )


EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
REFERENCE_ENTITY_KINDS = {
    "email": (EMAIL_PATTERN, bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_expected_entities(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_ENTITY_KINDS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def words(text: str) -> list[re.Match]:
    return [
        word
        for word in re.finditer(rf"{EMAIL_PATTERN}|[^\W\d_]+", text)
        if "@" not in word[0]
    ]


def test_entity_spans_match_reference_on_fuzzed_text(spark):
    fragments = [
        "a",
        "_",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "1",
        "0255",
        "256",
        "\N{TEDDY BEAR}",
        "é",
    ]
    fragments += ["b@c.d", "1.2.3", "4111 1111-1111 1111", "+1 (555) 010-", "\n"]
    random = Random(0)
    texts = [
        "".join(random.choices(fragments, k=random.choice([3, 20, 900])))
        for _ in range(300)
    ]
    docs = create_documents_df(spark, list(enumerate(texts)))
    for text, spans in docs.select("text", find_entity_spans(F.col("text"))).collect():
        assert [span[:3] for span in spans] == find_expected_entities(text)


def test_detected_pii_matches_reference_on_generated_corpus(spark, corpus_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(corpus_dir, "documents")}
    doc_freq, cooccurrences = Counter(), Counter()
    for text in texts.values():
        terms = {word[0].lower() for word in words(text)}
        entities = {
            text[start:end].lower() for _, start, end in find_expected_entities(text)
        }
        doc_freq.update(terms | entities)
        cooccurrences.update((entity, term) for entity in entities for term in terms)
    sensitive_terms = {
        term
        for (entity, term), count in cooccurrences.items()
        if count >= 2
        and count / doc_freq[term] >= (doc_freq[entity] / len(texts)) ** 0.01
    }
    assert sensitive_terms

    def format_spans(spans) -> str:
        return ",".join("{}:{}:{}".format(*span) for span in spans)

    for doc_id, *counts, digest, spans in queries.personal_data(
        spark, corpus_dir
    ).collect():
        entity_spans = find_expected_entities(text := texts.pop(doc_id))
        term_spans = [
            ("term", *word.span())
            for word in words(text)
            if word[0].lower() in sensitive_terms
        ]
        assert counts == [
            sum(span[0] == kind for span in entity_spans)
            for kind in REFERENCE_ENTITY_KINDS
        ]
        assert (digest, spans) == (
            sha256(format_spans(entity_spans).encode()).hexdigest(),
            format_spans(entity_spans + term_spans),
        )
    assert not texts


@pytest.mark.usefixtures("as_if_large")
def test_generalises_or_redacts_terms_in_edge_case_rows(spark):
    expected = {
        "\N{TEDDY BEAR} Marlow of Qux: m@example.org": "\N{TEDDY BEAR} mar* of [REMOVED]: [EMAIL]",
        "M@example.org is MARLOW, of qux once": "[EMAIL] is mar*, of [REMOVED] once",
        "is 10.0.0.1@example.org of +1 555 0100.2.3.4": "is [EMAIL] of [PHONE]",
        "a" * 300_000 + " 1" * 100_000 + " @": None,
        "a@example.org " * 3_000: "[EMAIL] " * 3_000,
        "the market is of stone": None,
        "": None,
    }
    rows = [*enumerate(expected), (None, None), *[(20, "Zed 10.1.1.1")] * 2]
    docs = create_documents_df(spark, rows).selectExpr("*", "'old' AS spans")
    actual = sanitise(docs).collect()
    assert len(actual) == len(rows)
    expected |= {None: "", "Zed 10.1.1.1": "[REMOVED] [IP]"}
    for row in actual:
        expected_text = expected[row.text]
        assert row.sanitised_text == (
            row.text if expected_text is None else expected_text
        )


def test_handles_empty_input(spark):
    assert sanitise(create_documents_df(spark, [])).collect() == []
