"""Word shingling and one-permutation MinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tabrisk.llm.batches import (
    HashedWords,
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
)

# Byte normalisation table for word splitting: whitespace maps to 0 and ASCII letters are case-folded.
_BYTE_TO_SYMBOL = np.array(
    [
        0 if bytes([byte]).isspace() else bytes([byte]).lower()[0] + 1
        for byte in range(256)
    ],
    np.uint16,
)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
    """
    data, offsets = flatten_strings(texts)
    words = HashedWords(_BYTE_TO_SYMBOL[data], offsets)
    text_widths = np.minimum(words.per_text, shingle_words)
    shingle_counts = np.where(text_widths > 0, words.per_text - text_widths + 1, 0)
    starts = concat_ranges(lengths_to_offsets(words.per_text)[:-1], shingle_counts)
    widths = np.repeat(text_widths, shingle_counts)
    word_hashes = words.hashes()
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(shingle_words):
        hashes = np.where(
            position < widths,
            splitmix64(hashes ^ word_hashes.take(starts + position, mode="clip")),
            hashes,
        )
    sorted_shingles = map(np.sort, np.split(hashes, np.cumsum(shingle_counts))[:-1])
    return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]


def minhash_signatures(sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Compute a MinHash signature of ``n_bins`` 16-bit values for each set.

    Two signatures agree in a bin with probability equal to the Jaccard similarity of their sets. The shingle hash
    serves as the single permutation: its range is split into bins, and each bin keeps its minimum. Empty bins are
    filled by optimal densification (Shrivastava, 2017): each copies the first non-empty bin in its own pseudorandom
    probe sequence, which is the same for all sets. An empty set yields an all-zero signature.
    """
    hashes = np.concatenate(sets)
    sizes = np.array([len(shingles) for shingles in sets])
    flat_indices = np.repeat(np.arange(len(sets)) * n_bins, sizes) + _bin_index(
        hashes, n_bins
    )
    is_bin_min = run_start_mask(flat_indices)
    signatures = np.zeros((len(sets), n_bins), np.uint16)
    is_filled = np.zeros((len(sets), n_bins), bool)
    signatures.flat[flat_indices[is_bin_min]] = hashes[is_bin_min].astype(np.uint16)
    is_filled.flat[flat_indices[is_bin_min]] = True

    rows, bins = np.nonzero(~is_filled & (sizes > 0)[:, None])
    attempts = np.arange(4)
    while len(rows):
        probes = _bin_index(splitmix64(bins[:, None] << 32 | attempts), n_bins)
        hits = is_filled[rows[:, None], probes]
        has_hit = hits.any(axis=1)
        signatures[rows[has_hit], bins[has_hit]] = signatures[
            rows[has_hit], probes[has_hit, hits[has_hit].argmax(axis=1)]
        ]
        rows = rows[~has_hit]
        bins = bins[~has_hit]
        attempts = attempts[-1] + 1 + np.arange(min(2 * len(attempts), 32))
    return signatures


def _bin_index(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.int64) * n_bins >> 32
