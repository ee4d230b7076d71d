"""Nine classifiers, a stacked ensemble and hyperparameter tuning, all with distributed training.

A *learner* holds hyperparameters and implements ``fit``; a *model* implements ``score``. See ``base``.
"""
