"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction. A unit vector passes it if their inner product is at least a threshold (``height``), which
defines a spherical cap. Similar vectors tend to pass the same filters. The directions are all concatenations of one
codeword from each of a few small codebooks, so a vector's matching filters can be listed without a brute-force scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tabrisk.llm.vectors import normalise_rows

_FILTERS_PER_CODE = 2
_FALSE_CANDIDATES_PER_CAP = 0.1
_MIN_CAPS = 4_096
_MAX_CODEBOOK_SIZE = 1_024
_MIN_BLOCK_WIDTH = 16
_TRIAL_PAIRS = 4_000


@dataclass(frozen=True)
class ProductCode:
    """A random product code.

    ``codebooks`` has axes (block, coordinate, codeword). The blocks span orthogonal random subspaces.
    """

    codebooks: np.ndarray
    height: float

    @classmethod
    def draw(
        cls, dimension: int, cap_share: float, rng: np.random.Generator
    ) -> ProductCode:
        """Sample a code whose caps each cover ``cap_share`` of the sphere and together cover it about twice."""
        n_filters = _FILTERS_PER_CODE / cap_share
        n_blocks = max(2, math.ceil(math.log(n_filters, _MAX_CODEBOOK_SIZE)))
        width = max(_MIN_BLOCK_WIDTH, math.ceil(dimension / n_blocks))
        rotation = np.linalg.qr(rng.normal(size=(n_blocks * width, dimension)))[
            0
        ].reshape(n_blocks, width, -1)
        codewords = normalise_rows(
            rng.normal(size=(n_blocks, math.ceil(n_filters ** (1 / n_blocks)), width))
        )
        codebooks = (codewords @ rotation).transpose(0, 2, 1) / math.sqrt(n_blocks)
        return cls(
            codebooks.astype(np.float32), _cap_height(n_blocks * width, cap_share)
        )

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id of every pair of a unit vector and a filter that it passes.

        Codewords are chosen block by block. A branch is pruned if it cannot reach ``height`` even with the best
        codewords of the remaining blocks, so every surviving branch leads to a matching filter.
        """
        scores = vectors.astype(np.float32) @ self.codebooks
        max_scores = scores.max(axis=2)
        row_indices = np.arange(len(vectors))
        filter_ids = np.zeros(len(vectors), np.int64)
        remaining_scores = np.full(len(vectors), self.height, np.float32)
        for block, block_scores in enumerate(scores):
            thresholds = (
                remaining_scores - max_scores[block + 1 :].sum(axis=0)[row_indices]
            )
            branches, codeword_ids = np.nonzero(
                block_scores[row_indices] >= thresholds[:, None]
            )
            row_indices = row_indices[branches]
            filter_ids = filter_ids[branches] * scores.shape[2] + codeword_ids
            remaining_scores = (
                remaining_scores[branches] - block_scores[row_indices, codeword_ids]
            )
        return row_indices, filter_ids


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes, regenerated from the seed on demand so that they need not be broadcast."""

    dimension: int
    cap_share: float
    n_codes: int
    seed: int

    @classmethod
    def design(
        cls, dimension: int, n_vectors: int, min_cosine: float, recall: float, seed: int
    ) -> CapFilters:
        """Size caps so that unrelated vectors rarely collide, with enough codes to reach ``recall`` at ``min_cosine``.

        Codes are random rotations, so a pair's collision probability depends only on its angle. The probability
        is estimated on synthetic random pairs, without sampling the data.
        """
        rng = np.random.default_rng(seed)
        cap_share = 1 / max(n_vectors / _FALSE_CANDIDATES_PER_CAP, _MIN_CAPS)
        anchors, orthogonal = normalise_rows(
            rng.normal(size=(2, _TRIAL_PAIRS, max(dimension, 2 * _MIN_BLOCK_WIDTH)))
        )
        orthogonal = normalise_rows(
            orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
        )
        neighbours = min_cosine * anchors + math.sqrt(1 - min_cosine**2) * orthogonal
        code = ProductCode.draw(anchors.shape[1], cap_share, rng)
        collisions = set(zip(*code.decode(anchors))) & set(
            zip(*code.decode(neighbours))
        )
        n_colliding_pairs = len({row for row, _ in collisions})
        prob_lower_bound = (
            max(n_colliding_pairs - 3 * math.sqrt(n_colliding_pairs), 1) / _TRIAL_PAIRS
        )
        return cls(
            dimension,
            cap_share,
            math.ceil(math.log1p(-recall) / math.log1p(-prob_lower_bound)),
            seed,
        )

    def codes(self) -> list[ProductCode]:
        rng = np.random.default_rng(self.seed)
        return [
            ProductCode.draw(self.dimension, self.cap_share, rng)
            for _ in range(self.n_codes)
        ]


def _cap_height(dimension: int, cap_share: float) -> float:
    """Return the inner-product threshold of a cap that covers ``cap_share`` of the unit sphere."""
    angles = np.linspace(0, np.pi, 20_001)
    cumulative_area = np.cumsum(np.sin(angles) ** (dimension - 2))
    return math.cos(
        angles[np.searchsorted(cumulative_area, cap_share * cumulative_area[-1])]
    )
