"""Information-theoretic PII sanitisation (based on Sánchez and Batet, 2016).

Regular expressions detect the protected entities: email addresses, IP addresses, card and phone
numbers. Redacting an entity is not enough if a co-occurring term, such as a name, identifies it.
An entity that occurs in a fraction p of the documents has information content -log p, and the
amount a term discloses is their pointwise mutual information (PMI) over the corpus. A term that
reaches the disclosure threshold for any entity is generalised, or removed if its generalisation
also reaches it.

Everything runs as DataFrame expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.cluster.joins import Lookup, lookup_join, prefilter_by_keys
from tillbook.cluster.scratch import stage
from tillbook.llm.documents import nest_rows, document_key, text_or_empty, unnest_rows
from tillbook.llm.spans import bind, find_matches, replace_spans

# Lookbehinds and possessive quantifiers keep matching time linear and stack depth constant, even
# on a megabyte of letters or digits. They do not change what is matched.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Match an email address as a single word, so that its parts are not treated as terms.
_WORD_PATTERN = rf"{_EMAIL_PATTERN}|\p{{L}}[\p{{L}}\p{{M}}]*+"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    passes_luhn = F.call_function("luhn_check", _extract_digits(value))
    return F.length(_extract_digits(value)).between(16, 19) & passes_luhn


# Maps each entity kind to its regex pattern and match validator.
ENTITY_KINDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (_EMAIL_PATTERN, F.isnotnull),
    "ip": (
        _IP_PATTERN,
        lambda value: value.rlike(rf"^(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$"),
    ),
    "card": (_CARD_PATTERN, _is_valid_card_number),
    "phone": (
        _PHONE_PATTERN,
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
}


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for flagging a term as unsafe.

    A term is unsafe if it discloses at least ``max_disclosure`` of an entity's information content.
    A disclosure of 1 means it never occurs without the entity. The two must co-occur in at least
    ``min_support`` documents, since any rare word can co-occur with an entity once by chance. A
    term is generalised to a prefix of ``kept_letters`` characters.
    """

    max_disclosure: float = 0.99
    min_support: int = 2
    kept_letters: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.max_disclosure <= 1 or self.min_support < 1:
            raise ValueError(
                "max_disclosure must be above 0 and at most 1, min_support positive"
            )

    def generalised(self, term: Column) -> Column:
        return F.concat(F.substring(term, 1, self.kept_letters), F.lit("*"))


def sanitise(
    docs_df: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add the ``spans`` to redact and the resulting ``sanitised_text`` to each document.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``replacement``.
    Entity spans come first, ordered by ``ENTITY_KINDS`` and then by position. Spans of kind
    ``term`` follow; an unsafe term is redacted in every document, even where its entity is absent.

    Null text is treated as empty. Duplicate rows count as separate documents and get the same
    spans. Null ids are allowed. Empty input returns no rows.
    """
    unsafe_terms = Lookup.staged(find_unsafe_terms(docs_df, policy))
    words_df = docs_df.select(document_key().alias("document"), "text").select(
        "document", F.posexplode(_words(text_or_empty())).alias("word_no", "word")
    )
    words_df = words_df.select("document", "word_no", F.lower("word").alias("term"))
    if not unsafe_terms.small:
        words_df = prefilter_by_keys(words_df, unsafe_terms.rows, ["term"])
    hits_lookup = Lookup.staged(
        lookup_join(words_df, unsafe_terms, ["term"], matches="documents")
        .groupBy("document")
        .agg(
            F.expr("sort_array(collect_set(struct(word_no, replacement))) AS hits"),
            F.expr("count(*) AS hit_count"),
        )
        .selectExpr("document", "hits", "hit_count DIV size(hits) AS repeats")
    )
    text = text_or_empty("row.text")
    joined_df = lookup_join(
        nest_rows(docs_df, document=document_key()),
        hits_lookup,
        ["document"],
        "left",
        "repeats",
    )
    entity_spans = F.transform(
        find_entity_spans(text), lambda span: span.dropFields("value")
    )
    return unnest_rows(
        joined_df.withColumn(
            "spans", F.concat(entity_spans, _find_term_spans(text, F.col("hits")))
        ).withColumn("sanitised_text", replace_spans(text, F.col("spans"))),
        "spans",
        "sanitised_text",
    )


def find_entity_spans(text: Column) -> Column:
    """Return the spans of the protected entities in ``text``, each with its matched ``value``."""

    def find_spans_by_kind(kind: str) -> Column:
        pattern, is_valid = ENTITY_KINDS[kind]
        valid_matches = F.filter(
            find_matches(text, pattern), lambda match: is_valid(match["value"])
        )
        placeholder = F.lit(f"[{kind.upper()}]")
        return F.transform(
            valid_matches,
            lambda match: _build_span(kind, match, placeholder).withField(
                "value", match["value"]
            ),
        )

    return F.when(
        text.rlike("[0-9@]"), F.concat(*map(find_spans_by_kind, ENTITY_KINDS))
    ).otherwise(F.array())


def find_unsafe_terms(
    docs_df: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return unsafe terms with their document frequency, maximum disclosure and replacement."""
    disclosing_df = stage(_find_disclosing_terms(docs_df, policy))
    flagged_df = disclosing_df.selectExpr("term AS general", "TRUE AS still_tells")
    should_remove = (F.length("term") <= policy.kept_letters) | F.col("still_tells")
    replacement = F.when(should_remove, "[REMOVED]").otherwise(F.col("general"))
    return (
        disclosing_df.where("NOT endswith(term, '*')")
        .withColumn("general", policy.generalised(F.col("term")))
        .join(flagged_df.where("endswith(general, '*')"), "general", "left")
        .select("term", "documents", "disclosure", replacement.alias("replacement"))
    )


def _find_disclosing_terms(docs_df: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Find the terms and generalisations that violate the policy, using corpus-wide counts."""
    doc_count = max(docs_df.count(), 1)
    terms = _extract_terms(text_or_empty(), policy)
    pii_docs_df = stage(
        docs_df.select("text", find_entity_spans(text_or_empty()).alias("spans"))
        .where("size(spans) > 0")
        .select(
            F.monotonically_increasing_id().alias("row_no"),
            F.array_distinct(F.transform("spans", _normalise_entity)).alias("entities"),
            terms.alias("terms"),
        )
    )
    context_terms_df = pii_docs_df.select("row_no", F.explode("terms").alias("term"))
    corpus_terms_df = docs_df.select(F.explode(terms).alias("term"))

    # A term can only be unsafe if at least this fraction of its documents contains an entity.
    # Filtering on that bound prunes ordinary words before the term-entity join.
    min_pii_fraction = (policy.min_support / doc_count) ** (1 - policy.max_disclosure)
    candidate_terms = Lookup.staged(
        context_terms_df.groupBy("term")
        .agg(F.expr("count(*) AS exposures"))
        .where(F.col("exposures") >= policy.min_support)
        .join(
            corpus_terms_df.groupBy("term").agg(F.expr("count(*) AS documents")), "term"
        )
        .where(F.col("exposures") >= min_pii_fraction * F.col("documents"))
    )
    information_content = F.log(doc_count / F.col("entity_documents"))
    pmi = information_content + F.log(F.col("together") / F.col("documents"))
    return (
        lookup_join(context_terms_df, candidate_terms, ["term"], matches="exposures")
        .join(_find_entity_mentions(pii_docs_df, policy.min_support), "row_no")
        .groupBy("term", "documents", "entity", "entity_documents")
        .agg(F.expr("count(*) AS together"))
        .where(F.col("together") >= policy.min_support)
        .groupBy("term", "documents")
        .agg(F.max(F.try_divide(pmi, information_content)).alias("disclosure"))
        .where(F.col("disclosure") >= policy.max_disclosure)
    )


def _find_entity_mentions(pii_docs_df: DataFrame, min_support: int) -> DataFrame:
    """Return each ``entity`` mention's ``row_no`` and document frequency (``entity_documents``).

    Entities that occur in exactly the same documents have identical disclosure scores, so they are
    deduplicated. A duplicated address list therefore counts as one entity rather than thousands.
    """
    mentions_df = pii_docs_df.select("row_no", F.explode("entities").alias("entity"))
    entity_lookup = Lookup.staged(
        mentions_df.groupBy("entity")
        .agg(
            F.expr("count(*) AS entity_documents"),
            F.expr("bit_xor(xxhash64(row_no)) AS places"),
        )
        .where(F.col("entity_documents") >= min_support)
        .groupBy("entity_documents", "places")
        .agg(F.expr("min(entity) AS entity"))
        .drop("places")
    )
    return lookup_join(
        mentions_df, entity_lookup, ["entity"], matches="entity_documents"
    )


def _normalise_entity(span: Column) -> Column:
    """Return an entity's canonical form: digits only for cards and phones, otherwise lowercase."""
    is_number = span["kind"].isin("card", "phone")
    return F.when(is_number, _extract_digits(span["value"])).otherwise(
        F.lower(span["value"])
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _extract_terms(text: Column, policy: DisclosurePolicy) -> Column:
    """Return the distinct lowercase words in ``text`` and their distinct generalisations."""
    words = F.filter(F.array_distinct(_words(text)), lambda word: ~word.contains("@"))
    return bind(
        F.transform(words, lambda word: F.lower(word)),
        lambda terms: F.array_union(terms, F.transform(terms, policy.generalised)),
    )


def _find_term_spans(text: Column, hits: Column) -> Column:
    """Return the spans of the words at the indices listed in ``hits``."""

    def build_term_spans(words: Column) -> Column:
        return F.transform(
            hits,
            lambda hit: _build_span("term", words[hit["word_no"]], hit["replacement"]),
        )

    return F.when(
        hits.isNotNull(), bind(find_matches(text, _WORD_PATTERN), build_term_spans)
    ).otherwise(F.array())


def _build_span(kind: str, match: Column, replacement: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        replacement.alias("replacement"),
    )
