"""Tests for the toxicity classifier. All insults and targeted groups are fictional."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from tabrisk.llm.toxicity import (
    FactorizationMachine,
    ToxicityModel,
    extract_hashed_terms,
    score_toxicity,
)
from tabrisk.runtime import create_small_df
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def fit(spark, texts, labels, **params):
    labels_df = create_small_df(spark, enumerate(labels), "doc_id long, toxic int")
    return FactorizationMachine(**params).fit(
        with_conflicting_columns(make_documents(spark, texts)), labels_df
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(seed, 30) + " grumpish" * (seed % 4 == 0) for seed in range(200)
    ]
    return fit(
        spark,
        [*texts, *EDGE_CASE_TEXTS],
        [int(seed % 4 == 0) for seed in range(200)] + [0, None, 7],
    )


def test_score_sums_linear_weights_and_pairwise_interactions():
    rng = np.random.default_rng(0)
    text = pa.array(["One two, THREE fourteen two"])
    terms = np.sort(extract_hashed_terms(text)[1])
    weights = rng.normal(size=len(terms))
    factors = rng.normal(0, 0.3, (len(terms), 3))
    log_odds = (
        0.5 + weights.sum() + sum(a @ b for a, b in itertools.combinations(factors, 2))
    )
    (score,) = ToxicityModel(terms, 0.5, weights, factors).probabilities(text)
    assert score == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_learns_interactions_a_linear_model_cannot_express(spark):
    # XOR labels: each adjective is toxic for one group and harmless for the other, so no single word is predictive.
    cases = {"slimy zorgs": 1, "dusty quells": 1, "slimy quells": 0, "dusty zorgs": 0}

    def make_corpus(seeds):
        return [f"{generate_text(seed, 4)} {pair}" for seed in seeds for pair in cases]

    fitted_model = fit(spark, make_corpus(range(100)), list(cases.values()) * 100)
    scores = fitted_model.probabilities(pa.array(make_corpus(range(100, 125))))
    assert (scores >= 0.7).tolist() == list(cases.values()) * 25


def test_learns_large_vocabulary_of_rare_insults(spark):
    insults = [
        "".join(word)
        for word in np.random.default_rng(0).choice(list("bcfgjklmpquvwxyz"), (1500, 8))
    ]
    clean = [generate_text(seed, 3) for seed in range(9000)]
    toxic = [
        f"{text} {insult}" for text, insult in zip(clean, itertools.cycle(insults))
    ]
    fitted_model = fit(spark, clean + toxic, [0] * 9000 + [1] * 9000)
    assert len(fitted_model.terms) > 4096
    assert (
        fitted_model.probabilities(pa.array(insults)).min()
        >= 0.7
        > fitted_model.probabilities(pa.array(clean)).max()
    )


def test_each_epoch_covers_every_example_across_chunks(spark, monkeypatch):
    monkeypatch.setattr("tabrisk.llm.toxicity._TERMS_PER_LOT", 400)
    examples = spark.range(900).selectExpr(
        "int(id % 2) AS toxic", "array(int(id)) AS terms"
    )
    batches, n_steps = FactorizationMachine(n_steps=12)._batches(examples, 900)
    batch_terms = [
        batch["terms"].combine_chunks().flatten().to_numpy() for batch in batches
    ]
    assert (
        len(batch_terms) == n_steps
        and np.bincount(np.concatenate(batch_terms)).tolist() == [2] * 900
    )


def test_scores_unseen_inflections_edge_cases_and_insult_at_end_of_long_text(
    spark, model
):
    long_text = generate_text(0, 100_000)
    toxic = ["GRUMPISH!", "such grumpishness", long_text + " grumpish", "GRUMPISH!"]
    scores = collect_by_id(
        score_toxicity(
            make_documents(spark, [*toxic, long_text, *EDGE_CASE_TEXTS]), model
        )
    )
    assert [scores[i].toxicity >= 0.7 for i in sorted(scores)] == [True] * 4 + [
        False
    ] * 8
    assert (
        scores[0].toxicity == scores[3].toxicity
        and scores[5].toxicity == scores[6].toxicity > 0
    )


def test_respects_max_examples_and_predicts_smoothed_prior_for_single_class(spark):
    fitted_model = fit(
        spark, [generate_text(seed, 5) for seed in range(50)], [0] * 50, max_examples=8
    )
    assert fitted_model.probabilities(pa.array(["anything"]))[0] == pytest.approx(
        1 / 10
    )


def test_fit_deduplicates_rows_and_resolves_conflicting_labels_as_toxic(spark):
    docs = create_small_df(
        spark, [(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string"
    )
    labels = create_small_df(
        spark, [(1, 0), (1, 1), (None, 0), (9, 0)], "doc_id long, toxic int"
    )
    scored = score_toxicity(docs, FactorizationMachine().fit(docs, labels))
    assert [row.toxicity for row in scored.collect()] == pytest.approx([2 / 3] * 3)


def test_handles_empty_inputs_and_extra_columns(spark, model):
    assert score_toxicity(make_documents(spark, []), model).collect() == []
    scored = score_toxicity(
        with_conflicting_columns(make_documents(spark, ["text"])), fit(spark, [], [])
    )
    assert scored.first().toxicity == 0.5
    assert_columns_preserved(scored, ["toxicity"])
