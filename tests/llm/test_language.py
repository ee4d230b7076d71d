import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tabrisk.llm.batches import splitmix64
from tabrisk.llm.language import sum_profiles, identify_languages, fit_language_profiles
from tabrisk.runtime import create_small_df
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    make_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {
    "north": "sch ung ein ber keit ö",
    "south": "ción ado que ñ os ra",
    "east": "жи ст во на пр ый",
}


def examples(spark):
    rows = [
        (lang, generate_text(seed, 60, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    rows += [(None, "no language"), ("mute", "123"), ("mute", None)]
    return create_small_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_language_profiles(examples(spark))


def test_profile_is_weighted_sum_of_trigram_hypervectors():
    def letter_vector(letter):
        hashes = splitmix64((0 if letter == " " else ord(letter)) << 32 | np.arange(4))
        return 1 - 2 * np.unpackbits(hashes.view(np.uint8)).astype(int)

    texts = [
        "The cat, the HAT; the mat!",
        "",
        "é",
        generate_text(1, 3000, "a b c d e f g h i j k"),
    ]
    for text, profile in zip(
        texts, sum_profiles(pa.array(texts), np.arange(4), 4, 256)
    ):
        normalized = " " + "".join(
            word + " " for word in re.findall(r"\w+", text.lower())
        )
        expected = np.zeros(256)
        for (a, b, c), count in Counter(
            zip(normalized, normalized[1:], normalized[2:])
        ).items():
            expected += (
                math.ceil(count**0.5)
                * np.roll(letter_vector(a), 128)
                * np.roll(letter_vector(b), 64)
                * letter_vector(c)
            )
        np.testing.assert_array_equal(profile, expected)


def test_identifies_language_of_unseen_short_texts(spark, profiles):
    unseen = [
        (lang, generate_text(seed, 5, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(100, 130)
    ]
    predictions = identify_languages(
        create_small_df(spark, unseen, "truth string, text string"), profiles
    ).collect()
    assert all(
        row.lang_pred == row.truth and 0.1 < row.lang_score <= 1 for row in predictions
    )


def test_fit_ignores_unlabeled_or_letterless_examples_and_is_partition_independent(
    spark, profiles
):
    assert profiles.languages == ("east", "north", "south")
    np.testing.assert_array_equal(
        fit_language_profiles(examples(spark).orderBy("text")).prototypes,
        profiles.prototypes,
    )


def test_handles_edge_cases_and_reads_long_texts_to_the_end(spark, profiles):
    long_text = "1 " * 400_000 + generate_text(0, 30, SYLLABLES["south"])
    predictions = collect_by_id(
        identify_languages(
            make_documents(spark, [*EDGE_CASE_TEXTS, long_text, long_text]), profiles
        )
    )
    assert [predictions[i][2:] for i in (0, 1, 2, 4)] == [("und", 0.0)] * 4
    assert all(predictions[i].lang_pred in SYLLABLES for i in (3, 5, 6))
    assert (
        predictions[7][2:] == predictions[8][2:] and predictions[7].lang_pred == "south"
    )


def test_breaks_ties_alphabetically(spark):
    tied_profiles = fit_language_profiles(
        create_small_df(
            spark, [("zz", "same"), ("aa", "same")], "lang string, text string"
        )
    )
    assert identify_languages(make_documents(spark, ["same"]), tied_profiles).first()[
        2:
    ] == ("aa", 1.0)


def test_handles_empty_inputs(spark, profiles):
    assert identify_languages(make_documents(spark, []), profiles).collect() == []
    empty_profiles = fit_language_profiles(examples(spark).limit(0))
    assert identify_languages(make_documents(spark, ["words"]), empty_profiles).first()[
        2:
    ] == ("und", 0.0)


def test_preserves_extra_columns_and_evaluates_udf_once_when_filtered(spark, profiles):
    predictions = identify_languages(
        with_conflicting_columns(make_documents(spark, ["sch"])), profiles
    )
    assert_columns_preserved(predictions, ["lang_pred", "lang_score"])
    assert (
        get_physical_plan(predictions.filter("lang_score > 0.1")).count(
            "ArrowEvalPython"
        )
        == 1
    )
