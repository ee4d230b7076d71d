"""Tests for PII redaction. All addresses, numbers and names are fictional."""

import math
import random
import re

from tabrisk.llm.pii import sanitise
from tabrisk.runtime import create_small_df
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}


def reference_spans(text):
    candidates = [
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span())
        for kind, match in candidates
        if REFERENCE_RULES[kind][1](match[0])
    ]


def get_spans(row):
    return sorted((span.kind, span.start, span.end) for span in row.spans)


def test_identifiers_match_reference_regexes_and_are_fully_redacted(spark):
    fragments = [
        "a@b.c",
        "_x@y.z.w",
        "1.2.3.4",
        "256.",
        "0007.",
        "4111 1111-1111 1111",
        "+1 (555) 010-9999",
    ]
    fragments += list("😀é\N{BOM}@+-. 1\n")
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1500)),
    ]
    for doc_id, row in collect_by_id(
        sanitise(make_documents(spark, texts), min_support=10_000)
    ).items():
        text, expected = texts[doc_id], reference_spans(texts[doc_id])
        assert get_spans(row) == sorted(expected), text
        non_pii_text = text and "".join(
            c
            for i, c in enumerate(text)
            if not any(start <= i < end for _, start, end in expected)
        )
        assert (
            row.clean_text and re.sub(r"\[[A-Z]+]", "", row.clean_text)
        ) == non_pii_text


def test_very_long_texts_neither_overflow_nor_take_quadratic_time(spark):
    suffix = " last@example.org"
    texts = [
        "1" * 300_000 + suffix,
        "a" * 300_000 + suffix,
        "x@a" + ".b" * 100_000 + suffix,
        "é 10.0.0.1 " * 30_000 + suffix,
    ]
    result = collect_by_id(
        sanitise(make_documents(spark, texts)).selectExpr(
            "doc_id", "size(spans) AS n", "right(clean_text, 8)"
        )
    )
    assert [result[i][1:] for i in range(4)] == [
        (n, " [EMAIL]") for n in (1, 1, 2, 30_001)
    ]


def make_corpus_with_rare_name():
    pii_texts = [
        f"Write to Quillfeather of Eastmarsh at q@example.org about the {generate_text(seed, 3)}"
        for seed in range(12)
    ]
    clean_texts = [
        f"Write to all of us at once about the {generate_text(seed, 9)}"
        for seed in range(100)
    ]
    return [
        "😀 QUILLFEATHER's garden, not Quillfeathers",
        *pii_texts,
        *clean_texts,
        *["Rare oddity r@example.org"] * 5,
    ]


def test_redacts_disclosing_terms_even_in_documents_without_the_entity(spark):
    texts = make_corpus_with_rare_name()
    result = collect_by_id(sanitise(make_documents(spark, texts)))
    assert result[0].clean_text == "😀 [REDACTED]'s garden, not Quillfeathers"
    assert get_spans(result[0]) == [("term", 2, 14)]
    assert result[1].clean_text.startswith(
        "Write to [REDACTED] of [REDACTED] at [EMAIL] about the "
    )
    assert all(
        result[i].clean_text == texts[i] and not result[i].spans for i in range(13, 113)
    )
    assert (
        result[113].clean_text == "Rare oddity [EMAIL]"
    ), "copies of one text are no evidence"


def test_threshold_applies_to_ratio_of_pmi_to_information_content(spark):
    # The name appears in 13 of 118 texts and the email address in 12: 1 + log(12 / 13) / log(118 / 12) = 0.965.
    result = collect_by_id(
        sanitise(
            make_documents(spark, make_corpus_with_rare_name()), max_disclosure=0.97
        )
    )
    assert result[1].clean_text.startswith(
        "Write to Quillfeather of [REDACTED] at [EMAIL]"
    )


def test_links_name_in_heading_to_email_in_signature(spark):
    bodies = [generate_text(seed, 400) for seed in range(3)]
    messages = [
        f"Quillfeather\n{body} cc{i}@example.org q@example.org"
        for i, body in enumerate(bodies)
    ]
    result = collect_by_id(sanitise(make_documents(spark, messages + bodies)))
    assert [result[i].clean_text for i in range(6)] == [
        f"[REDACTED]\n{x} [EMAIL] [EMAIL]" for x in bodies
    ] + bodies


def test_redacted_terms_match_brute_force_over_entity_term_pairs(spark):
    rng, texts = random.Random(0), []
    for seed in range(200):
        person_ids = rng.sample(range(60), rng.randint(0, 3))
        addresses = [
            f"p{i}@example.org p{i}@example.net"
            for i in person_ids
            if rng.random() < 0.7
        ]
        texts += [
            " ".join(
                [*(f"name{i}" for i in person_ids), generate_text(seed, 60), *addresses]
            )
        ] * rng.randint(1, 3)
    inverted_index = {}
    for doc_id, text in enumerate(texts):
        for word in text.split():
            inverted_index.setdefault(word, set()).add(doc_id)
    entity_postings = [
        inverted_index.pop(word) for word in list(inverted_index) if "@" in word
    ]

    def discloses(term_docs, entity_docs):
        shared_docs = term_docs & entity_docs
        information_content = math.log(len(texts) / len(entity_docs))
        return (
            len({texts[i] for i in shared_docs}) >= 3
            and 1 + math.log(len(shared_docs) / len(term_docs)) / information_content
            >= 0.9
        )

    expected = {
        word
        for word, term_docs in inverted_index.items()
        if any(discloses(term_docs, entity_docs) for entity_docs in entity_postings)
    }
    assert 10 < len(expected) < 60
    for row in sanitise(make_documents(spark, texts), max_disclosure=0.9).collect():
        redacted_terms = [
            row.text[start:end] for kind, start, end in get_spans(row) if kind == "term"
        ]
        assert redacted_terms == [word for word in row.text.split() if word in expected]


def test_generalizes_only_to_safe_broader_terms(spark):
    rows = [("Eastmarsh", "a town"), ("quillfeather", "Eastmarsh")]
    broader_terms = create_small_df(spark, rows, "term string, broader string")
    result = sanitise(
        make_documents(spark, make_corpus_with_rare_name()),
        max_disclosure=0.9,
        broader_terms=broader_terms,
    )
    assert collect_by_id(result)[1].clean_text.startswith(
        "Write to [REDACTED] of a town at [EMAIL]"
    )


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    rows = [(None, "a@b.c"), (1, "a@b.c"), (1, "a@b.c"), (1, "x 1.1.1.1")]
    result = sanitise(
        with_conflicting_columns(
            create_small_df(spark, rows, "doc_id long, text string")
        )
    )
    assert sorted(row.clean_text for row in result.collect()) == ["[EMAIL]"] * 3 + [
        "x [IP]"
    ]
    assert_columns_preserved(result, ["spans", "clean_text"])


def test_handles_empty_input(spark):
    assert sanitise(make_documents(spark, [])).collect() == []
