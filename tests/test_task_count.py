"""Tests for the number of tasks that training data is partitioned into."""

import pytest

from tabrisk.models.blocks import task_count


@pytest.mark.parametrize(
    ("n_rows", "n_tasks"), [(0, 2), (20_000, 5), (13_000_000, 12), (79_000_000, 48)]
)
def test_task_count_avoids_idle_cores_in_last_wave(n_rows, n_tasks):
    assert task_count(n_rows, n_cores=12) == n_tasks
