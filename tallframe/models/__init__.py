"""Estimators and their fitted models.

An estimator is a small frozen dataclass of hyperparameters whose ``fit`` takes a DataFrame. A model
adds columns with ``transform``, is written to a folder with ``save`` and is restored with ``load``.
"""
