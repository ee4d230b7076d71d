"""Seeded, exact-size random sampling without sorting or shuffling the rows.

Each row is assigned a hash of the seed and its id, and a sample of m rows consists of the m lowest hashes.
Samples are therefore independent of row order and partitioning, and deterministic across task retries. The
m-th hash is found by counting rows per hash prefix (radix selection); sampling is then a plain filter.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import col, lit, row_number, shiftright, when, xxhash64

from tabrisk.roles import DEFAULT_SEED

TRAIN_FRACTION = 0.7
SUBSAMPLE_FRACTION = 0.1

# Each counting pass extends a cutoff's hash prefix by this many bits, until few enough candidates remain to collect.
_BITS_PER_PASS = 10
MAX_LISTED = 4096

MAX_NUMBERED_SAMPLE = 1_000_000


def ticket(ids: Sequence[str], seed: int, purpose: str) -> Column:
    """Return a uniformly distributed 64-bit hash per id. Different ``purpose`` values give independent hashes."""
    salt = int.from_bytes(
        hashlib.sha256(f"{purpose}:{seed}".encode()).digest()[:8], signed=True
    )
    return xxhash64(lit(salt), *ids)


def bernoulli_sample_condition(
    row_hash: Column, target_size: int, total: int
) -> Column:
    """Return a filter matching about ``target_size`` of ``total`` rows, for one-pass sampling of inexact size."""
    return (
        lit(True)
        if target_size >= total
        else row_hash < (target_size << 64) // total - (1 << 63)
    )


def ceil_fraction(size: int, share: float) -> int:
    """Return ``ceil(size * share)`` using exact arithmetic, so that 7% of 100 is 7, not 8."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {share}")
    return math.ceil(size * Fraction(str(share)))


def lookup_by_label(values: Mapping[int, int]) -> Column:
    """Look up each row's label in ``values``."""
    return (
        when(col("label") == 1, values.get(1, 0))
        .otherwise(values.get(0, 0))
        .cast("bigint")
    )


def _lexicographic_le(columns: Sequence[Column], bounds: Sequence) -> Column:
    if len(bounds) == 1:
        return columns[0] <= bounds[0]
    return (columns[0] < bounds[0]) | (
        (columns[0] == bounds[0]) & _lexicographic_le(columns[1:], bounds[1:])
    )


class _RankSearchState(NamedTuple):
    """Search state for a cutoff hash: the ``rank``-th in its class among the hashes that start with ``prefix``."""

    label: int
    prefix: int | None
    rank: int

    def narrowed(self, counts: Mapping[int, Mapping[int, int]]) -> _RankSearchState:
        """Return the next search state, given row counts per label and next-longer hash prefix."""
        n_preceding = 0
        for prefix, n in counts[self.label].items():
            if self.prefix in (None, prefix >> _BITS_PER_PASS):
                if n_preceding + n >= self.rank:
                    return _RankSearchState(self.label, prefix, self.rank - n_preceding)
                n_preceding += n
        raise RuntimeError("The rows changed while they were being drawn from.")

    def cut(self, candidates: Sequence[Row], shift: int) -> tuple:
        """Select the cutoff key from sorted candidate rows of label, hash and ids."""
        keys = [
            row[1:]
            for row in candidates
            if (row[0], row[1] >> shift) == (self.label, self.prefix)
        ]
        key, *next_keys = keys[self.rank - 1 :]
        return key if next_keys and next_keys[0][0] == key[0] else key[:1]


class RandomSampler:
    """Exact-size sampler based on a seeded random ordering of each class.

    ``df`` must have a 0/1 ``label`` and unique ``ids``. If ``stratified`` is false, no label is needed and all
    rows are treated as class 0.
    """

    def __init__(
        self,
        df: DataFrame,
        ids: Sequence[str],
        seed: int,
        purpose: str,
        stratified: bool = True,
    ):
        self._label = col("label") if stratified else lit(0)
        self._order = [ticket(ids, seed, purpose), *map(col, ids)]
        self._tickets = df.select(
            self._label.alias("label"), self._order[0].alias("ticket"), *ids
        )
        self._top_counts = self._count(self._tickets, 64 - _BITS_PER_PASS)
        self.class_sizes = {
            label: sum(counts.values()) for label, counts in self._top_counts.items()
        }

    def draws(self, quotas: Sequence[Mapping[int, int]]) -> list[Column]:
        """Return a sampling filter for each quota of rows per label. Smaller samples are subsets of larger ones."""
        places = {(label, n) for quota in quotas for label, n in quota.items()}
        cutoffs = self._locate(
            {(label, n) for label, n in places if 0 < n < self.class_sizes[label]}
        )

        def is_sampled(label: int, n: int) -> Column:
            return (
                _lexicographic_le(self._order, cutoffs[label, n])
                if (label, n) in cutoffs
                else lit(n > 0)
            )

        is_positive = self._label == 1
        return [
            when(is_positive, is_sampled(1, q.get(1, 0))).otherwise(
                is_sampled(0, q.get(0, 0))
            )
            for q in quotas
        ]

    @staticmethod
    def _count(hashes_df: DataFrame, shift: int) -> dict[int, dict[int, int]]:
        """Count rows per label and hash prefix, in ascending order of both."""
        counts: dict[int, dict[int, int]] = {}
        prefix_counts_df = hashes_df.groupBy(
            "label", shiftright("ticket", shift)
        ).count()
        for label, prefix, n in sorted(prefix_counts_df.collect()):
            counts.setdefault(label, {})[prefix] = n
        return counts

    def _locate(self, places: set[tuple[int, int]]) -> dict[tuple[int, int], tuple]:
        """Find the cutoff hash for each (label, rank within class), adding the ids to break ties if needed."""
        if not places:
            return {}
        shift = 64 - _BITS_PER_PASS
        counts = self._top_counts
        searches = {
            (label, rank): _RankSearchState(label, None, rank) for label, rank in places
        }
        while True:
            searches = {
                target: search.narrowed(counts) for target, search in searches.items()
            }
            prefixes = {search.prefix for search in searches.values()}
            candidates_df = self._tickets.filter(
                shiftright("ticket", shift).isin(sorted(prefixes))
            )
            if all(
                by_prefix.get(prefix, 0) <= MAX_LISTED
                for by_prefix in counts.values()
                for prefix in prefixes
            ):
                candidates = sorted(candidates_df.collect())
                return {
                    target: search.cut(candidates, shift)
                    for target, search in searches.items()
                }
            shift -= _BITS_PER_PASS
            if shift < 0:
                raise ValueError("A draw of exact size needs ids that are unique.")
            counts = self._count(candidates_df, shift)


def split_sizes(
    class_sizes: Mapping[int, int],
    balance: bool,
    train_fraction: float = TRAIN_FRACTION,
    subsample_fraction: float = SUBSAMPLE_FRACTION,
) -> list[dict[int, int]]:
    """Return row counts per label for train and test combined, the training set, and the training subsample."""
    used_sizes = {
        label: min(class_sizes.values()) if balance else n
        for label, n in class_sizes.items()
    }
    train_sizes = {
        label: ceil_fraction(n, train_fraction) for label, n in used_sizes.items()
    }
    return [
        used_sizes,
        train_sizes,
        {
            label: ceil_fraction(n, subsample_fraction)
            for label, n in train_sizes.items()
        },
    ]


def balance_classes(
    df: DataFrame, ids: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``kept`` flag that is true for exactly ``m`` rows per class, where ``m`` is the smallest ``class_size``."""
    sampler = RandomSampler(df, ids, seed, "balance")
    quota = split_sizes(sampler.class_sizes, balance=True)[0]
    (is_sampled,) = sampler.draws([quota])
    size_cols = {
        "class_size": lookup_by_label(sampler.class_sizes),
        "m": lookup_by_label(quota),
    }
    return df.withColumns({**size_cols, "kept": is_sampled})


def stratified_split(
    df: DataFrame,
    ids: Sequence[str],
    seed: int = DEFAULT_SEED,
    *,
    balance: bool = False,
    train_share: float = TRAIN_FRACTION,
    subsample_share: float = SUBSAMPLE_FRACTION,
) -> DataFrame:
    """Split each class into train and test sets of exact size, rounding fractional sizes up.

    Adds ``split`` ('train' or 'test'), ``in_subsample`` (true for a fraction of the training rows), and the
    per-class sizes ``n_train`` and ``n_subsample``. With ``balance``, the majority class is first downsampled to
    the size of the minority class, and its remaining rows are assigned the split 'unused'.
    """
    sampler = RandomSampler(df, ids, seed, "split")
    quotas = split_sizes(sampler.class_sizes, balance, train_share, subsample_share)
    is_used, is_train, in_subsample = sampler.draws(quotas)
    return df.withColumns(
        {
            "n_train": lookup_by_label(quotas[1]),
            "n_subsample": lookup_by_label(quotas[2]),
            "split": when(is_train, "train").when(is_used, "test").otherwise("unused"),
            "in_subsample": in_subsample,
        }
    )


def sample_n(
    df: DataFrame, ids: Sequence[str], n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``n`` of the ``n_eligible`` rows, or all if there are fewer, numbered from 1 by ``draw_no``.

    Row numbering runs in a single task, so ``n`` is limited to ``MAX_NUMBERED_SAMPLE``.
    """
    if n > MAX_NUMBERED_SAMPLE:
        raise ValueError(
            f"A numbered sample holds at most {MAX_NUMBERED_SAMPLE} rows; use a Lottery to draw more."
        )
    sampler = RandomSampler(df, ids, seed, "sample", stratified=False)
    (is_sampled,) = sampler.draws([dict.fromkeys(sampler.class_sizes, n)])
    draw_no = row_number().over(Window.orderBy(ticket(ids, seed, "sample"), *ids))
    n_eligible = lit(sum(sampler.class_sizes.values())).cast("bigint")
    return df.filter(is_sampled).withColumns(
        {"draw_no": draw_no, "n_eligible": n_eligible}
    )


def exclude_rows(
    df: DataFrame, excluded_df: DataFrame, ids: Sequence[str]
) -> DataFrame:
    """Anti-join ``df`` with ``excluded_df``, e.g. to recover the holdout set when only the training set was saved."""
    return df.join(excluded_df.select(*ids), list(ids), "left_anti")
