"""Licence detection by hashing normalised text, using only built-in Spark functions.

Copies of a licence differ in case, punctuation, line breaks, list numbers, copyright lines and British or American
spelling. Normalisation removes these differences, so detection is a hash join on the digest of the normalised text.
There is no fuzzy matching: a licence with one word changed is treated as a different licence and is not reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_sort,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    trim,
    when,
)

from tabrisk.llm.corpus import repartition_small_input, text_or_empty
from tabrisk.llm.license_texts import EQUIVALENT_SPELLINGS, iter_license_texts
from tabrisk.runtime import with_join_hint, create_small_df, staged

_LINE_PREFIX = r"\n[^\p{L}\p{N}\n©(]*+"
# A wrapped line may start with "copyright notice" or a list item "(c)", so require a year or a second marker.
_COPYRIGHT = r"(?:copyright[\h:]*+(?:\(c\)|©|[\[<{]|\d{4})|©|\(c\)\h*+(?:\d{4}|copyright))[^\n]*+"
_RIGHTS_RESERVED = rf"{_LINE_PREFIX}all rights reserved[^\p{{L}}\p{{N}}\n]*+(?=\n)"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\h)"
_NOISE = rf"{_LINE_PREFIX}(?:{_COPYRIGHT}(?:{_RIGHTS_RESERVED})?|{_LIST_NUMBER})"
# Matches any run of punctuation and spaces, except a single space, where the replacement would be a no-op.
_PUNCTUATION = r"[^a-z \n\p{L}\p{N}][^\p{L}\p{N}\n]*+| [^\p{L}\p{N}\n]++"


def license_digests(licenses: DataFrame) -> DataFrame:
    """Compute the ``digest`` of each reference text (``license_id``, ``text``), keeping the smallest id per digest."""
    normalised_df = _normalise_lines(
        licenses.filter("license_id IS NOT NULL"), "license_id"
    ).withColumn("text", _join_lines("text"))
    return (
        normalised_df.filter("text != ''")
        .groupBy(sha2("text", 256).alias("digest"))
        .agg(F.min("license_id").alias("id"))
    )


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Match documents against ``licenses`` (``license_id``, ``text``), or the built-in licence texts by default.

    Returns ``doc_id``, the ``digest`` of the normalised text, and the ``license_id`` if the whole document is a
    known licence. Whole paragraphs and lines are also matched, to detect notices such as an article's footer;
    the ``licenses`` column is a sorted array of all matches.

    Null text is treated as empty and matches nothing. The output has one row per id and normalised text, so rows
    are deduplicated; null ids are kept. Other columns are ignored, and empty input returns no rows.
    """
    if licenses is None:
        licenses = create_small_df(
            docs.sparkSession, iter_license_texts(), "license_id string, text string"
        )
    reference_df = staged(license_digests(licenses))

    normalised_df = _normalise_lines(
        repartition_small_input(docs), "doc_id"
    ).withColumn("digest", sha2(_join_lines("text"), 256))
    paragraphs = split(btrim("text", lit(" \n")), r"\n ?\n")
    paragraph_segments = when(
        col("text").rlike(r"[^\n ] ?\n ?\n[\n ]*+[^\n ]"),
        transform(paragraphs, _join_lines),
    )
    segments = concat(split("text", "\n"), coalesce(paragraph_segments, array()))
    digests = array_prepend(
        transform(segments, lambda segment: sha2(trim(segment), 256)), col("digest")
    )
    digests_df = normalised_df.select(
        "doc_id",
        col("digest").alias("whole"),
        posexplode(digests).alias("part_no", "digest"),
    )
    matches_df = digests_df.join(
        with_join_hint(reference_df, reference_df.count()), "digest", "left"
    ).filter("part_no = 0 OR id IS NOT NULL")
    return matches_df.groupBy("doc_id", col("whole").alias("digest")).agg(
        F.max(when(col("part_no") == 0, col("id"))).alias("license_id"),
        array_sort(collect_set("id")).alias("licenses"),
    )


def _normalise_lines(df: DataFrame, key_col: str) -> DataFrame:
    """Normalise ``text`` to lower-case, single-spaced words in canonical spelling, preserving line breaks."""
    lines = concat(lit("\n"), lower(text_or_empty()), lit("\n"))
    lines = replace(regexp_replace(lines, _NOISE, "\n"), lit("&"), lit(" and "))
    cleaned_df = df.select(
        key_col, regexp_replace(lines, _PUNCTUATION, " ").alias("text")
    )

    patterns = {
        variant.replace(" ", r"[ \n]++"): spelling
        for variant, spelling in EQUIVALENT_SPELLINGS.items()
    }
    canonical_text = col("text")
    for pattern, spelling in patterns.items():
        canonical_text = regexp_replace(
            canonical_text, rf"([ \n]){pattern}(?=[ \n])", f"$1{spelling}"
        )
    has_variant = col("text").rlike(rf"[ \n](?:{'|'.join(patterns)})[ \n]")
    return cleaned_df.withColumn(
        "text", when(has_variant, canonical_text).otherwise(col("text"))
    )


def _join_lines(lines: Column | str) -> Column:
    return trim(regexp_replace(lines, r" ?\n[\n ]*+", " "))
