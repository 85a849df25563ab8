"""Spark models: calibration, coverage-adjusted scores, forecasting, imputation and clustering."""
