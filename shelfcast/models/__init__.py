"""Forecasting models, fitted and scored for every series of a table at once."""
