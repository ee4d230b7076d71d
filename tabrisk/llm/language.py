"""Language identification with hyperdimensional computing (Joshi, Halseth and Kanerva, 2016).

Each letter, in any script, maps to a random bipolar (+1/-1) vector derived from its code point. A trigram is
encoded by binding its letter vectors: each is rotated by its position, then they are multiplied element-wise. A
text's profile is the sum of its trigram vectors, and a language's prototype is the sum of its example profiles.
The model stores one vector per language, regardless of the number of trigrams in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from tabrisk.llm.batches import chunks, extract_letter_codes, splitmix64
from tabrisk.llm.corpus import repartition_small_input, text_or_empty
from tabrisk.runtime import distribute_package

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_CHUNK_BYTES = 1 << 19
_TRIGRAMS_PER_STEP = 512


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector per language, in the order of ``languages``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its cosine similarity to that prototype, clipped at 0."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        profiles = sum_profiles(
            texts, np.arange(len(texts)), len(texts), self.prototypes.shape[1]
        )
        similarities = _normalise_rows(profiles) @ _normalise_rows(self.prototypes).T
        labels = np.array(self.languages, object)[similarities.round(12).argmax(axis=1)]
        return np.where(profiles.any(axis=1), labels, UNDETERMINED), similarities.max(
            axis=1
        ).clip(0, 1).round(9)


def fit_language_profiles(
    examples: DataFrame, dimension: int = 2048
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` by summing the profiles of each example's full ``text``.

    Examples with a null language or no letters are ignored; duplicate rows each count. The sums are integers, so
    the prototypes do not depend on partitioning. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    if dimension < 192 or dimension % 64:
        raise ValueError("The dimension must be a multiple of 64, and at least 192.")
    distribute_package(examples.sparkSession)
    labelled_df = (
        repartition_small_input(examples)
        .select(col("lang").cast("string"), text_or_empty().alias("text"))
        .dropna()
    )
    languages_df = (
        examples.select(col("lang").cast("string"))
        .dropna()
        .distinct()
        .limit(MAX_LANGUAGES + 1)
    )
    languages = sorted(row.lang for row in languages_df.collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages.")

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(languages), dimension), np.int64)
        for chunk in chunks(batches, _CHUNK_BYTES, "text"):
            lang_idx, group_ids = np.unique(
                pc.index_in(chunk["lang"], pa.array(languages)).to_numpy(),
                return_inverse=True,
            )
            sums[lang_idx] += sum_profiles(
                chunk["text"], group_ids, len(lang_idx), dimension
            ).astype(np.int64)
        nonzero_idx = np.flatnonzero(sums)
        yield pa.record_batch({"cell": nonzero_idx, "total": sums.ravel()[nonzero_idx]})

    partial_sums_df = labelled_df.mapInArrow(
        compute_partial_sums, "cell long, total long"
    )
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    prototypes = np.zeros((len(languages), dimension))
    prototypes.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    fitted_idx = np.flatnonzero(prototypes.any(axis=1))
    return LanguageProfiles(
        tuple(languages[i] for i in fitted_idx), prototypes[fitted_idx]
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the full text's cosine similarity to the predicted language's prototype.

    Each row is classified independently from ``text`` alone, so duplicate rows get the same result and scoring
    needs no shuffle. A text that is null or has no letters gets ``und`` with score 0, as does every text if no
    language was fitted. Ties go to the language that sorts first. Other columns pass through; existing columns
    with either output name are overwritten.
    """
    distribute_package(docs.sparkSession)
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    @arrow_udf("lang_pred string, lang_score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        text_chunks = chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES, "text")
        labels, scores = zip(
            *(broadcast_profiles.value.nearest(chunk["text"]) for chunk in text_chunks)
        )
        columns = [
            pa.array(np.concatenate(labels), pa.string()),
            pa.array(np.concatenate(scores)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "lang_score"])

    # Mark the UDF nondeterministic so that a downstream filter cannot make the optimizer evaluate it twice per row.
    scored_df = repartition_small_input(docs).withColumn(
        "lang_pred", predict_language.asNondeterministic()(text_or_empty())
    )
    return scored_df.withColumns(
        {
            "lang_pred": col("lang_pred.lang_pred"),
            "lang_score": col("lang_pred.lang_score"),
        }
    )


def sum_profiles(
    texts: pa.Array, group_ids: np.ndarray, n_groups: int, dimension: int
) -> np.ndarray:
    """Return the sum of the text profiles in each group.

    Each trigram is weighted by the square root of its count in the text, rounded up, so that a few frequent words
    or a repeated line do not dominate the profile.
    """
    alphabet, text_idx, trigram_codes, counts = _count_trigrams(texts)
    trigrams, trigram_idx = np.unique(trigram_codes, return_inverse=True)
    letter_indices = np.unravel_index(trigrams, (len(alphabet),) * 3)
    # Signs are bit-packed: multiplication is XOR, and the permutation is a rotation by one 64-bit word.
    letter_vectors = splitmix64(alphabet[:, None] << 32 | np.arange(dimension // 64))
    rotated = [np.roll(letter_vectors, 2 - position, axis=1) for position in range(3)]

    step_idx = trigram_idx // _TRIGRAMS_PER_STEP
    order = np.argsort(
        step_idx.astype(np.min_scalar_type(step_idx.max(initial=0))), kind="stable"
    )
    profiles = np.zeros((n_groups, dimension))
    for step, entries in enumerate(
        np.split(order, np.cumsum(np.bincount(step_idx)))[:-1]
    ):
        start = step * _TRIGRAMS_PER_STEP
        first, second, third = (
            table[idx[start : start + _TRIGRAMS_PER_STEP]]
            for table, idx in zip(rotated, letter_indices)
        )
        is_negative = np.unpackbits(
            (first ^ second ^ third).view(np.uint8), axis=1
        ).astype(np.float32)
        flat_idx = (
            group_ids[text_idx[entries]] * len(first) + trigram_idx[entries] - start
        )
        weights = np.bincount(
            flat_idx, np.ceil(np.sqrt(counts[entries])), n_groups * len(first)
        )
        weights = weights.reshape(n_groups, -1).astype(np.float32)
        profiles += weights.sum(axis=1, keepdims=True) - (2 * weights) @ is_negative
    return profiles


def _count_trigrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count the character trigrams in each text, collapsing each run of word separators into one.

    Returns the distinct code points, then parallel arrays of text indices, trigram codes and counts.
    """
    code_points, offsets = extract_letter_codes(texts)
    keep_mask = code_points != 0
    keep_mask[1:] |= code_points[:-1] != 0
    keep_mask[offsets[:-1]] = True
    text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))[keep_mask]
    in_alphabet = np.bincount(code_points) > 0
    letter_idx = (np.cumsum(in_alphabet) - 1)[code_points[keep_mask]]
    base = int(in_alphabet.sum())
    keys = (
        (text_idx[2:] * base + letter_idx[:-2]) * base + letter_idx[1:-1]
    ) * base + letter_idx[2:]
    keys, counts = np.unique(keys[text_idx[2:] == text_idx[:-2]], return_counts=True)
    return np.flatnonzero(in_alphabet), *np.divmod(keys, base**3), counts


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
