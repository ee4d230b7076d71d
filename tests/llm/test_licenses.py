import textwrap

from tabrisk.llm.license_texts import FULL_TEXTS, MIT
from tabrisk.llm.licenses import scan_licenses
from tabrisk.runtime import create_small_df
from tests.checks import collect_tuples
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

# The copyright holders are fictional.
MIT_VARIANTS = [
    MIT,
    MIT.upper().replace('"', "“"),
    f"Copyright (c) 2031 Ada Example\r\n\r\n{MIT}\r\n",
    "© 1999 Example Ltd.\nAll rights reserved.\n"
    + textwrap.indent(textwrap.fill(MIT, 31), " * "),
    MIT.replace("sublicense", "sub-\nlicence")
    .replace("NONINFR", "NON-INFR")
    .replace("HOLDERS", "OWNERS"),
    MIT.replace(" and ", " & "),
]


def test_license_variants_have_same_digest(spark):
    docs = make_documents(spark, [f"The MIT Licence (MIT)\n{MIT}", *MIT_VARIANTS])
    titled_row, *variant_rows = scan_licenses(docs).sort("doc_id").collect()
    assert [row.license_id for row in [titled_row, *variant_rows]] == ["MIT"] * (
        1 + len(MIT_VARIANTS)
    )
    assert len({row.digest for row in variant_rows}) == 1


def test_identifies_all_builtin_licenses_regardless_of_list_markers(spark):
    texts = [
        text.replace("\n1. ", "\n  * ").replace("\n2. ", "\n(b) ")
        for text in FULL_TEXTS.values()
    ]
    result = collect_by_id(scan_licenses(make_documents(spark, texts)))
    assert [result[i].license_id for i in range(len(texts))] == list(FULL_TEXTS)


def test_matches_only_whole_texts_paragraphs_and_lines(spark):
    texts = [
        MIT.replace("without restriction", "with restriction"),
        MIT + " No commercial use.",
        "It is not released under the MIT License.",
        f"{generate_text(0, 100_000)}\nReleased under the MIT licence!\n\nLicensed under\nCC BY-NC 4.0\n\nAll rights reserved",
    ]
    result = collect_by_id(scan_licenses(make_documents(spark, texts)))
    assert [result[i].license_id for i in range(4)] == [None] * 4
    assert [result[i].licenses for i in range(3)] == [[]] * 3
    assert result[3].licenses == [
        "CC-BY-NC-4.0",
        "LicenseRef-All-Rights-Reserved",
        "MIT",
    ]


def test_custom_catalog_with_ties_and_blank_entries(spark):
    rows = [
        ("Z", "Use freely."),
        ("A", "USE FREELY"),
        ("Blank", "..."),
        ("Null", None),
        (None, "x"),
    ]
    catalog = create_small_df(spark, rows, "license_id string, text string")
    result = scan_licenses(
        make_documents(spark, [*EDGE_CASE_TEXTS, "use, freely"]), catalog
    )
    assert [row.licenses for row in result.orderBy("doc_id").collect()] == [[]] * len(
        EDGE_CASE_TEXTS
    ) + [["A"]]


def test_handles_null_ids_duplicate_rows_extra_columns_and_empty_input(spark):
    rows = [(None, MIT), (1, MIT), (1, MIT), (1, None)]
    docs = with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )
    assert collect_tuples(scan_licenses(docs).select("doc_id", "license_id")) == [
        (1, "MIT"),
        (1, None),
        (None, "MIT"),
    ]
    assert scan_licenses(docs.limit(0)).collect() == []
