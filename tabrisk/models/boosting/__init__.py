"""Gradient-boosted trees with log-loss, trained from histograms aggregated across tasks.

MLlib's boosting has neither Newton leaf values nor leaf regularisation, and runs several jobs per tree level.

* ``learners``: the two boosting variants and their hyperparameters.
* ``growth``: the training loop and split selection from aggregated histograms.
* ``histograms``: the per-task computation in each pass.
* ``model``: the fitted trees.
"""

__all__ = []
