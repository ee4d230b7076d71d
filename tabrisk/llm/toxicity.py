"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Every term has a weight and a low-dimensional factor vector, and every pair of terms in a text adds the inner product
of their factors to the log-odds. An insult combined with the name of a group can therefore score higher than the two
do separately. The sum over all pairs is computed in time linear in the number of terms.

A text's terms are its words and their stems, so inflected forms share parameters. Terms are hashed into a fixed-size
table (the hashing trick), which bounds the model size regardless of the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    xxhash64,
)

from tabrisk.llm.batches import (
    HashedWords,
    chunks,
    extract_letter_codes,
    lengths_to_offsets,
    run_start_mask,
)
from tabrisk.llm.corpus import repartition_small_input, text_or_empty
from tabrisk.runtime import Workspace, with_join_hint, distribute_package

STEM_LENGTHS = (3, 4, 5, 6)
TABLE_BITS = 20

_CHUNK_BYTES = 1 << 18
_ROW_BITS = 8
_ROWS_PER_STEP = 1 << _ROW_BITS
_TERMS_PER_LOT = 1 << 23


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine.

    ``weights`` and ``factors`` have one row per hash in the sorted ``terms``; all other terms are implicitly zero.
    """

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        text_idx, term_idx = _lookup_known_terms(
            *extract_hashed_terms(texts), self.terms
        )
        factors = self.factors[term_idx]
        unary_scores = np.bincount(
            text_idx, self.weights[term_idx] - (factors**2).sum(axis=1) / 2, len(texts)
        )
        interaction_scores = (
            sum(np.bincount(text_idx, factor, len(texts)) ** 2 for factor in factors.T)
            / 2
        )
        return _sigmoid(self.bias + unary_scores + interaction_scores)


@dataclass(frozen=True)
class FactorizationMachine:
    """Hyperparameters and training procedure for a ``ToxicityModel``.

    Trains on the full text of at most ``max_examples`` labelled documents, sampled by a hash of their ids. Every term
    gets both a weight and a factor, since a term that is uninformative alone may matter in an interaction.
    Examples are stored as sparse rows and loaded one shard at a time.
    ``sparsity`` is the L1 penalty on weights and ``shrinkage`` the L2 penalty on factors, relative to the summed loss.
    ``pruning`` is an L1 penalty on each factor's norm, which prevents overfitting to the term pairs of long texts.
    Near zero, the L1 penalties grow with the square root of a term's document frequency, as does its spurious
    correlation with the label.
    In half of each batch, terms are dropped at the rate ``dropout``, so the model learns that one insult is enough
    even though most examples contain several.
    """

    max_examples: int = 50_000
    n_factors: int = 8
    sparsity: float = 0.3
    shrinkage: float = 2.0
    pruning: float = 1.5
    dropout: float = 0.75
    n_steps: int = 1_500
    learning_rate: float = 0.1
    seed: int = 0

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        Other labels and null ids are ignored; an id with conflicting labels counts as toxic. Examples are deduplicated
        by terms and label. If either class is missing, the model predicts the smoothed toxic rate for every text.
        """
        distribute_package(docs.sparkSession)
        with Workspace(docs.sparkSession, "toxicity") as workspace:
            examples = workspace.stage(self._examples(docs, labels))
            n_examples, n_toxic = examples.agg(
                count("*"), count_if(col("toxic") == 1)
            ).first()
            prior = float(np.log((n_toxic + 1) / (n_examples - n_toxic + 1)))
            if not 0 < n_toxic < n_examples:
                return ToxicityModel(
                    np.zeros(0), prior, np.zeros(0), np.zeros((0, self.n_factors))
                )
            counts = (
                examples.select(explode("terms").alias("term"))
                .groupBy("term")
                .count()
                .toArrow()
                .sort_by("term")
            )
            terms = counts["term"].to_numpy()
            doc_freqs = counts["count"].to_numpy()
            return self._descend(
                *self._batches(examples, int(doc_freqs.sum())), terms, doc_freqs, prior
            )

    def _examples(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
            "doc_id IS NOT NULL AND toxic IN (0, 1)"
        )
        valid_labels = (
            valid_labels.groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .join(docs, "doc_id", "left_semi")
        )
        sampled_labels = valid_labels.orderBy(
            xxhash64(lit(self.seed), "doc_id"), "doc_id"
        ).limit(self.max_examples)
        texts = repartition_small_input(docs).select(
            "doc_id", text_or_empty().alias("text")
        )

        def extract_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches, _CHUNK_BYTES, "text"):
                text_idx, terms = extract_hashed_terms(chunk["text"])
                offsets = lengths_to_offsets(
                    np.bincount(text_idx, minlength=chunk.num_rows)
                )
                yield pa.record_batch(
                    {
                        "toxic": chunk["toxic"],
                        "terms": pa.ListArray.from_arrays(offsets, terms),
                    }
                )

        labelled_df = texts.join(
            with_join_hint(sampled_labels, self.max_examples), "doc_id"
        ).drop("doc_id")
        return labelled_df.mapInArrow(
            extract_terms, "toxic int, terms array<int>"
        ).distinct()

    def _batches(
        self, examples: DataFrame, n_occurrences: int
    ) -> tuple[Iterator[pa.Table], int]:
        """Return shuffled mini-batches covering whole epochs, and their count, which is at least ``n_steps``."""
        rng = np.random.default_rng(self.seed)
        keyed_df = examples.withColumn(
            "key", xxhash64(lit(self.seed), "toxic", "terms")
        )
        shard_col = pmod("key", lit(n_occurrences // _TERMS_PER_LOT + 1))
        shard_steps = {
            shard: math.ceil(n / _ROWS_PER_STEP)
            for shard, n in keyed_df.groupBy(shard_col).count().collect()
        }
        n_epochs = math.ceil(self.n_steps / sum(shard_steps.values()))

        @lru_cache(1)
        def load_shard(shard: int) -> pa.Table:
            return keyed_df.filter(shard_col == shard).toArrow().sort_by("key")

        def iter_batches() -> Iterator[pa.Table]:
            for shard in sorted(shard_steps) * n_epochs:
                table = load_shard(shard)
                yield from map(
                    table.take,
                    np.array_split(rng.permutation(table.num_rows), shard_steps[shard]),
                )

        return iter_batches(), n_epochs * sum(shard_steps.values())

    def _descend(
        self,
        batches: Iterable[pa.Table],
        n_steps: int,
        terms: np.ndarray,
        doc_freqs: np.ndarray,
        prior: float,
    ) -> ToxicityModel:
        """Minimise the regularised log-loss with proximal RMSProp and a learning rate that decays linearly to zero.

        A step updates only the terms in its batch. Each term's penalties are scaled by the fraction of its examples
        that the batch contains.
        """
        rng = np.random.default_rng(self.seed)
        bias = _Parameters(np.full((1, 1), prior))
        weights = _Parameters(np.zeros((1, len(terms))))
        factors = _Parameters(
            0.01 * rng.standard_normal((self.n_factors, len(terms)), np.float32)
        )
        doc_freqs = doc_freqs.astype(np.float32)
        hash_to_index = np.searchsorted(terms, np.arange(1 << TABLE_BITS))
        for step, batch in enumerate(batches, 1):
            n_rows = batch.num_rows
            term_lists = batch["terms"].combine_chunks()
            entries = term_lists.flatten().to_numpy() << _ROW_BITS
            entries |= np.arange(n_rows, dtype=np.int32).repeat(
                term_lists.value_lengths()
            )
            entries.sort()
            term_starts = np.flatnonzero(run_start_mask(entries >> _ROW_BITS))
            batch_terms = hash_to_index[entries[term_starts] >> _ROW_BITS]
            batch_freqs = np.diff(term_starts, append=len(entries))
            penalty_scale = batch_freqs.astype(np.float32) / (
                doc_freqs[batch_terms] * n_rows
            )
            noise = np.sqrt(doc_freqs[batch_terms])
            entries &= _ROWS_PER_STEP - 1
            retained = np.flatnonzero(
                (entries >= n_rows // 2)
                | (rng.random(len(entries), np.float32) >= self.dropout)
            )
            term_idx = np.arange(len(batch_terms)).repeat(batch_freqs)[retained]
            text_idx = entries[retained].astype(np.intp)

            factor_norms = factors.lengths[batch_terms]
            interacting = np.flatnonzero((factor_norms > 0)[term_idx])
            factor_sums = _sum_by_group(
                text_idx[interacting],
                factors.values.take(batch_terms[term_idx[interacting]], axis=1),
                n_rows,
            )
            unary_scores = np.bincount(
                text_idx,
                (weights.values[0][batch_terms] - factor_norms**2 / 2)[term_idx],
                n_rows,
            )
            log_odds = bias.values[0] + unary_scores + (factor_sums**2).sum(axis=0) / 2
            errors = (_sigmoid(log_odds) - batch["toxic"].to_numpy()) / n_rows
            weight_grad = np.bincount(
                term_idx, errors[text_idx], len(batch_terms)
            ).astype(np.float32)

            lr = self.learning_rate * (1 - (step - 1) / n_steps)
            bias.move(np.zeros(1, int), errors.sum().reshape(1, 1), step, lr)
            # A zero weight stays zero unless its gradient exceeds its L1 penalty, so most terms can skip the update.
            l1 = self.sparsity * penalty_scale
            active = np.flatnonzero(
                (weights.lengths[batch_terms] > 0)
                | (np.abs(weight_grad) > l1 * (1 + noise))
            )
            weights.move(
                batch_terms[active],
                weight_grad[None, active],
                step,
                lr,
                l1[active],
                noise[active],
            )

            # Small factors produce weak gradients, so warm up their L1 penalty to give interactions time to emerge.
            l1 = self.pruning * min(2 * step / n_steps, 1) * penalty_scale
            text_grads = errors * factor_sums
            grad_norm_bound = np.bincount(
                term_idx, np.linalg.norm(text_grads, axis=0)[text_idx], len(batch_terms)
            )
            is_active = (factor_norms > 0) | (grad_norm_bound > l1 * (1 + noise))
            active = np.flatnonzero(is_active)
            active_entries = np.flatnonzero(is_active[term_idx])
            factor_grad = _sum_by_group(
                (np.cumsum(is_active) - 1)[term_idx[active_entries]],
                text_grads.take(text_idx[active_entries], axis=1),
                len(active),
            )
            factor_grad -= weight_grad[active] * factors.values.take(
                batch_terms[active], axis=1
            )
            # Factors contribute to every pair in a text, so they use a lower learning rate than weights.
            factors.move(
                batch_terms[active],
                factor_grad,
                step,
                lr / 10,
                l1[active],
                noise[active],
                self.shrinkage * penalty_scale[active],
            )
        nonzero = (weights.lengths > 0) | (factors.lengths > 0)
        fitted_params = weights.values[0, nonzero], factors.values.T[nonzero]
        return ToxicityModel(terms[nonzero], bias.values.item(), *fitted_params)


class _Parameters:
    """A parameter matrix with one column per term, tracking each column's norm and running mean squared gradient."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.float32)
        self.lengths = np.linalg.norm(self.values, axis=0)
        self._squares, self._last_step = np.zeros((2, values.shape[1]), np.float32)

    def move(
        self,
        indices: np.ndarray,
        gradient: np.ndarray,
        step: int,
        lr: float,
        l1: np.ndarray | float = 0.0,
        noise: np.ndarray | float = 0.0,
        l2: np.ndarray | float = 0.0,
    ) -> None:
        """Apply a proximal RMSProp step to the columns at ``indices``. Near zero, ``l1`` is scaled by ``1 + noise``."""
        mean_squares = np.exp(
            0.001 * (self._last_step[indices] - step)
        ) * self._squares[indices] + 0.001 * (gradient**2).mean(axis=0)
        self._squares[indices], self._last_step[indices] = mean_squares, step
        step_size = lr * (1 - 0.999**step) ** 0.5 / (np.sqrt(mean_squares) + 1e-4)
        values = self.values.take(indices, axis=1) - step_size * gradient
        norms = np.linalg.norm(values, axis=0)
        penalty = l1 * (1 + noise * np.exp(-self.lengths[indices]))
        self.lengths[indices] = shrunk_norms = np.maximum(
            norms - step_size * penalty, 0
        ) / (1 + step_size * l2)
        for row, updated in zip(
            self.values, values * (shrunk_norms / np.maximum(norms, 1e-20))
        ):
            row[indices] = updated


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column with the probability that the whole text is toxic.

    Rows are scored independently from ``text`` alone, so duplicates get the same score and scoring needs no shuffle.
    A null or empty text scores the same as a text with no known terms. Other columns pass through; an existing
    ``toxicity`` column is replaced.
    """
    distribute_package(docs.sparkSession)

    @arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        text_chunks = chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES, "text")
        return pa.array(
            np.concatenate(
                [model.probabilities(chunk["text"]) for chunk in text_chunks]
            )
        )

    # Mark the UDF nondeterministic so a downstream filter on the score cannot make the optimizer evaluate it twice.
    return repartition_small_input(docs).withColumn(
        "toxicity", probability.asNondeterministic()(text_or_empty())
    )


def extract_hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term hash) pairs as two arrays, sorted by text index."""
    words = HashedWords(*extract_letter_codes(texts))
    text_bits = words.text_no.astype(np.uint64) << np.uint64(32)
    hash_shift = np.uint64(64 - TABLE_BITS)
    keys = [text_bits | words.hashes() >> hash_shift]
    for length in STEM_LENGTHS:
        keys.append(
            (text_bits | ~words.hashes(length) >> hash_shift)[words.lengths >= length]
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_start_mask(keys)]
    return (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.int32)


def _lookup_known_terms(
    text_idx: np.ndarray, terms: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and vocabulary index of each term found in the sorted ``vocabulary``."""
    if not len(vocabulary):
        return text_idx[:0], text_idx[:0]
    term_idx = np.searchsorted(vocabulary, terms).clip(max=len(vocabulary) - 1)
    is_known = vocabulary[term_idx] == terms
    return text_idx[is_known], term_idx[is_known]


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the columns of ``values`` by group."""
    return np.array([np.bincount(groups, row, n_groups) for row in values], np.float32)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
