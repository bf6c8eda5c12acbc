"""Fare models.

Spark aggregates trips into sufficient statistics, the coefficients are solved from those, and a
fitted model scores trips as a column expression. Trying other hyperparameters needs no extra scan.
"""
