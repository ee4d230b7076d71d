"""Detect and redact personally identifiable information (PII) using only built-in Spark functions.

Regular expressions detect the protected entities: email addresses, IP addresses, card numbers and phone numbers.
Redacting these is not enough if another term, such as a rare surname, occurs only with one of them. Following
Sánchez and Batet (2016), an entity c has information content IC(c) = -log p(c), of which a term t discloses
PMI(c; t) = log p(c | t) - log p(c). Both are estimated from document frequencies over the whole corpus. A term that
discloses too large a fraction of any entity's information is generalised or redacted wherever it occurs.

Texts are keyed by digest, so duplicates are collapsed before any shuffle and get the same result.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    arrays_zip,
    bit_or,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    desc,
    encode,
    explode,
    expr,
    forall,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from tabrisk.llm.corpus import repartition_small_input, text_or_empty
from tabrisk.llm.hot_keys import lookup_join, salted_join
from tabrisk.runtime import Workspace

TERM_KIND = "term"
REDACTION_TEXT = "[REDACTED]"

_WORD_CHAR = r"[a-z\p{L}\p{M}\p{N}]"
_SPAN_COLUMNS = ["digest", "copies", "start", "end", "kind"]
_BITMAP_WORDS = 1 << 20
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint, kind: string, replacement: string, hidden_to: bigint>>"


@dataclass(frozen=True)
class Identifier:
    """Detection rule for one type of protected entity.

    Matches that fail ``is_valid`` are dropped. ``clue`` is a substring that every match contains, used as a prefilter.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    canonical: Callable[[Column], Column] = lower
    clue: str = ""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*(?:1?[0-9]{1,2}|2[0-4][0-9]|25[0-5])$"),
    )


def _is_card_number(value: Column) -> Column:
    digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    luhn_digits = transform(
        digits,
        lambda digit, index: when(index % 2 == 1, doubled[digit]).otherwise(digit),
    )
    passes_luhn = (
        aggregate(luhn_digits, lit(0), lambda acc, digit: acc + digit) % 10 == 0
    )
    return length(_extract_digits(value)).between(16, 19) & passes_luhn


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


# Possessive quantifiers and lookbehinds keep matching time linear and stack depth constant on any input.
IDENTIFIERS = (
    Identifier(
        "email",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Identifier("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Identifier(
        "card", r"[0-9](?:[\x20-]?[0-9]){15,}+", _is_card_number, _extract_digits
    ),
    Identifier(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone_number,
        _extract_digits,
        clue="+",
    ),
)


def sanitise(
    docs: DataFrame,
    *,
    identifiers: Sequence[Identifier] = IDENTIFIERS,
    max_disclosure: float = 0.95,
    min_support: int = 3,
    broader_terms: DataFrame | None = None,
) -> DataFrame:
    """Add ``spans``, the PII detected in each text, and ``clean_text``, the text with that PII replaced.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``replacement``. Spans of
    different identifiers may overlap. A term co-occurs with an entity if both appear anywhere in the same text. The
    term gets spans of kind ``term`` if they co-occur in at least ``min_support`` distinct texts and it discloses at
    least the fraction ``max_disclosure`` of the entity's information. It is replaced by its entry in ``broader_terms``
    (``term``, ``broader``), or by ``REDACTION_TEXT`` if there is no entry or the broader term also discloses too much.

    All rows are preserved and only ``text`` is read. A null text has no spans and stays null. Duplicate rows each count
    towards document frequencies and get identical results. Other columns pass through, and existing ``spans`` and
    ``clean_text`` columns are overwritten.
    """
    texts = repartition_small_input(docs).select(text_or_empty().alias("text"))
    with Workspace(docs.sparkSession, "personal-data") as workspace:
        mentions = workspace.stage(find_mentions(texts, identifiers))
        entity_texts = workspace.stage(
            _texts_by_entity(mentions, docs.count(), max_disclosure, min_support)
        )
        candidates = workspace.stage(
            _find_candidate_terms(texts, entity_texts, min_support)
        )
        risky_terms = workspace.stage(
            _find_risky_terms(texts, entity_texts, candidates, min_support)
        )
        usages = workspace.stage(_find_term_usages(texts, risky_terms))
        placeholder = concat(lit("["), upper("kind"), lit("]")).alias("replacement")
        spans = mentions.select(*_SPAN_COLUMNS, placeholder)
        spans_by_text = workspace.keep(
            _collect_spans(
                spans.unionByName(
                    _find_term_spans(texts, usages, risky_terms, broader_terms)
                )
            )
        )

    n_spans = spans_by_text.agg(F.sum(size("spans"))).first()[0] or 0
    keyed_docs = docs.select(
        struct("*").alias("doc"),
        _digest(text_or_empty()),
        text_or_empty().alias("text"),
    )
    joined = lookup_join(
        keyed_docs,
        spans_by_text.drop("copies"),
        n_spans,
        spans_by_text.select("digest", "copies"),
        "left",
    )
    # UTF-32 is fixed-width, so a code point index maps directly to a byte offset and slicing needs no prefix scan.
    joined = joined.withColumn(
        "wide", when(col("spans").isNotNull(), encode("text", "UTF-32"))
    )
    clean_text = when(col("spans").isNull(), col("doc.text")).otherwise(
        _replace_spans(col("wide"), col("spans"))
    )
    doc = col("doc").withField("spans", coalesce("spans", array().cast(_SPANS_SCHEMA)))
    return joined.select(doc.withField("clean_text", clean_text).alias("doc")).select(
        "doc.*"
    )


def find_mentions(texts: DataFrame, identifiers: Sequence[Identifier]) -> DataFrame:
    """Return the position and canonical ``entity`` of each valid identifier match in each distinct text."""
    text = col("text")
    match_structs = [
        struct(
            lit(identifier.kind).alias("kind"),
            when(
                text.contains(identifier.clue) & text.rlike(identifier.pattern),
                _extract_matches(lit(identifier.pattern)),
            ).alias("matches"),
        )
        for identifier in identifiers
    ]
    matches = _locate_matches(
        texts.select(_digest(text), "text").select(
            "digest", inline(array(*match_structs))
        )
    )
    value, entity = col("value"), lit(None)
    for identifier in identifiers:
        canonical_value = when(identifier.is_valid(value), identifier.canonical(value))
        entity = when(col("kind") == identifier.kind, canonical_value).otherwise(entity)
    return (
        matches.withColumn("entity", concat("kind", lit(":"), entity))
        .filter("entity IS NOT NULL")
        .drop("value")
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256)).alias("digest")


def _distinct_terms(text: Column) -> Column:
    return explode(array_distinct(regexp_extract_all(text, lit(f"{_WORD_CHAR}++"), 0)))


def _extract_matches(pattern: Column) -> Column:
    """Extract all matches in ``text``, each with the unmatched text before it. The final entry has a null match."""
    zipped = arrays_zip(regexp_extract_all("text", pattern, 0), split("text", pattern))
    return zipped.cast("array<struct<value: string, before: string>>")


def _locate_matches(match_arrays: DataFrame) -> DataFrame:
    """Return one row per match, with offsets computed from a running sum of gap and match lengths.

    ``copies`` is the number of input rows with the same text.
    """
    exploded = match_arrays.select(
        "digest", "kind", posexplode("matches").alias("match_no", "match")
    )
    columns = [
        "digest",
        "kind",
        "match_no",
        "match.value",
        length("match.before").alias("gap"),
    ]
    matches = exploded.filter("match.value IS NOT NULL").select(*columns)
    deduplicated = matches.groupBy(*matches.columns).agg(count("*").alias("copies"))
    end = F.sum(col("gap") + length("value")).over(
        Window.partitionBy("digest", "kind").orderBy("match_no")
    )
    return (
        deduplicated.withColumn("end", end)
        .withColumn("start", col("end") - length("value"))
        .drop("match_no", "gap")
    )


def _texts_by_entity(
    mentions: DataFrame, n_docs: int, max_disclosure: float, min_support: int
) -> DataFrame:
    """Return the distinct (entity, text) pairs for entities that appear in at least ``min_support`` distinct texts.

    Entities that appear in every document have zero information content and are excluded.

    PMI / IC reaches ``max_disclosure`` if and only if p(c | t) >= p(c) ** (1 - max_disclosure). A risky term's document
    frequency is therefore at most ``leeway`` times its co-occurrence count with the entity, and hence at most
    ``max_n_term``. Entities that appear in the same set of texts, as in a mailing list, are disclosed by the same
    terms, so only one representative is kept.
    """
    entity_texts = mentions.select("entity", "digest", "copies").distinct()
    text_set_hash = struct(
        *[bit_xor(xxhash64(lit(seed), "digest")) for seed in range(2)]
    ).alias("text_set")
    entities = entity_texts.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"), count("*").alias("support"), text_set_hash
    )
    entities = entities.filter(
        (col("support") >= min_support) & (col("n_entity") < n_docs)
    )
    entities = entities.groupBy("n_entity", "support", "text_set").agg(
        F.min("entity").alias("entity")
    )
    max_ratio = F.pow(n_docs / col("n_entity"), 1 - max_disclosure + 1e-12)
    bounds = entities.select(
        "entity",
        max_ratio.alias("leeway"),
        (max_ratio * col("n_entity")).alias("max_n_term"),
    )
    return salted_join(entity_texts, bounds, entities.select("entity", "support"))


def _find_candidate_terms(
    texts: DataFrame, entity_texts: DataFrame, min_support: int
) -> DataFrame:
    """Return the terms whose document frequency, ``n_term``, is in the range where they could disclose an entity."""
    max_n_term = entity_texts.agg(F.max("max_n_term")).first()[0]
    terms = texts.select(_distinct_terms(lower("text")).alias("term"))
    doc_frequencies = terms.groupBy("term").agg(count("*").alias("n_term"))
    return doc_frequencies.filter(col("n_term").between(min_support, lit(max_n_term)))


def _find_risky_terms(
    texts: DataFrame, entity_texts: DataFrame, candidates: DataFrame, min_support: int
) -> DataFrame:
    """Return the terms that reach the disclosure threshold for any entity, based on co-occurrence counts."""
    key_counts = entity_texts.select("digest", "copies").distinct()
    matched_texts = lookup_join(
        texts.select(_digest(col("text")), "text"),
        key_counts.select("digest"),
        entity_texts.count(),
        key_counts,
    )
    terms = matched_texts.select("digest", _distinct_terms(lower("text")).alias("term"))
    terms = lookup_join(terms, candidates, candidates.count(), candidates).distinct()
    pairs = terms.join(entity_texts, "digest").filter(
        col("n_term") <= col("max_n_term")
    )
    cooccurrences = pairs.groupBy("entity", "leeway", "term", "n_term")
    cooccurrences = cooccurrences.agg(
        F.sum("copies").alias("n_both"), count("*").alias("support")
    )
    is_risky = col("n_term") <= col("leeway") * col("n_both")
    return (
        cooccurrences.filter(is_risky & (col("support") >= min_support))
        .select("term")
        .distinct()
    )


def _find_term_usages(texts: DataFrame, risky_terms: DataFrame) -> DataFrame:
    """Return each text's ``digest`` and number of ``copies`` for every ``spelling`` of a risky term that it contains.

    The set of risky terms grows with the corpus, so only a bitmap of their hashes (at most ``_BITMAP_WORDS`` 64-bit
    words) is broadcast. It acts as a Bloom filter, dropping nearly all other terms before the join.
    """
    word_index = pmod(xxhash64("term"), lit(_BITMAP_WORDS)).alias("word_no")
    bit_mask = expr("shiftleft(1L, hash(term) & 63)")
    bitmap = broadcast(
        risky_terms.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    )
    spellings = texts.select(_digest(col("text")), "text").select(
        "digest", _distinct_terms(col("text"))
    )
    spellings = spellings.toDF("digest", "spelling").withColumn(
        "term", lower("spelling")
    )
    prefiltered = (
        spellings.select("*", word_index)
        .join(bitmap, "word_no")
        .filter(col("bits").bitwiseAND(bit_mask) != 0)
    )
    return (
        prefiltered.groupBy(*spellings.columns)
        .agg(count("*").alias("copies"))
        .join(risky_terms, "term")
        .drop("term")
    )


def _find_term_spans(
    texts: DataFrame,
    usages: DataFrame,
    risky_terms: DataFrame,
    broader_terms: DataFrame | None,
) -> DataFrame:
    """Return risky term spans and their replacements, searching each text only for spellings it is known to contain."""
    alternation = array_join(collect_list("spelling"), "|")
    pattern = concat(
        lit(f"(?<!{_WORD_CHAR})(?:"), alternation, lit(f")(?!{_WORD_CHAR})")
    ).alias("pattern")
    patterns = usages.groupBy("digest").agg(pattern)
    key_counts = usages.select("digest", "copies").distinct()
    matched_texts = lookup_join(
        texts.select(_digest(col("text")), "text"), patterns, usages.count(), key_counts
    )
    match_arrays = matched_texts.select(
        "digest",
        lit(TERM_KIND).alias("kind"),
        _extract_matches(col("pattern")).alias("matches"),
    )
    spans = _locate_matches(match_arrays).select(
        *_SPAN_COLUMNS, lower("value").alias("term")
    )
    if broader_terms is None:
        return spans.drop("term").withColumn("replacement", lit(REDACTION_TEXT))
    generalisations = broader_terms.select(
        lower("term").alias("narrow"), "broader", lower("broader").alias("term")
    )
    safe_generalisations = generalisations.join(
        risky_terms, "term", "left_anti"
    ).groupBy(col("narrow").alias("term"))
    replacements = safe_generalisations.agg(F.min("broader").alias("replacement"))
    return (
        spans.join(replacements, "term", "left")
        .drop("term")
        .fillna(REDACTION_TEXT, "replacement")
    )


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Collect each text's spans into a sorted array, dropping term spans contained in an earlier span.

    ``hidden_to`` is the maximum end offset of the preceding spans.
    """
    is_term = col("kind") == TERM_KIND
    span_window = Window.partitionBy("digest").orderBy(
        "start", desc("end"), is_term, "kind"
    )
    max_prev_end = coalesce(
        F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    filtered_spans = spans.withColumn("hidden_to", max_prev_end).filter(
        ~is_term | (col("end") > col("hidden_to"))
    )
    sorted_spans = sort_array(
        collect_list(struct("start", "end", "kind", "replacement", "hidden_to"))
    )
    return filtered_spans.groupBy("digest").agg(
        sorted_spans.alias("spans"), F.max("copies").alias("copies")
    )


def _replace_spans(utf32_text: Column, spans: Column) -> Column:
    """Decode ``utf32_text``, substituting the replacement for each span that is not nested inside another."""

    def decode_slice(start: Column, end: Column) -> Column:
        slice_bytes = substring(
            utf32_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        # The decoder strips one leading byte order mark, so prepend one to preserve any BOM in the text itself.
        return decode(concat(lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

    outer_spans = F.filter(spans, lambda span: span["end"] > span["hidden_to"])
    fragments = transform(
        outer_spans,
        lambda span: concat(
            decode_slice(span["hidden_to"], span["start"]), span["replacement"]
        ),
    )
    return concat(
        array_join(fragments, ""),
        decode_slice(array_max(spans["end"]), length(utf32_text) / 4),
    )
