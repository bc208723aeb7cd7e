"""Forecasting models.

Rule-based baselines are column expressions. Linear and seasonal models are fitted per series in a single
job. Tree ensembles are fitted by MLlib on all series together. A fitted model's ``score`` returns the
rows that it can predict, with the forecast as ``yhat``.
"""
