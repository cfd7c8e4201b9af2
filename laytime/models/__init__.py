"""Classifiers. Each is an immutable set of hyperparameters whose ``fit`` method returns a model.

``fit`` takes encoded rows with ``shipment_id``, ``delayed`` and ``features``. A model's ``score`` method adds
``probability``, the predicted probability of delay, to rows that have ``features``.
"""
