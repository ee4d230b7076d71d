"""Tests for comparison-based binning, using binary search as the reference."""

import numpy as np

from tabrisk.models.thresholds import to_bins


def test_to_bins_skips_binary_search_for_few_thresholds(monkeypatch):
    thresholds = np.where(
        np.arange(40) < np.array([[0], [1], [12], [40]]), np.arange(40) + 0.5, np.inf
    )
    values = np.append(np.arange(-1, 42, 0.25), [np.nan, np.inf, -np.inf])
    expected = [
        np.searchsorted(edges[np.isfinite(edges)], values) for edges in thresholds
    ]
    search_sizes, searchsorted = [], np.searchsorted
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda edges, x: search_sizes.append(len(edges)) or searchsorted(edges, x),
    )
    np.testing.assert_array_equal(to_bins(thresholds, [values] * 4), expected)
    assert search_sizes == [40]
