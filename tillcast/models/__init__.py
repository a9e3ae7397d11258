"""Forecasting models: tree ensembles, least squares, a neural network and per-store time series models."""
