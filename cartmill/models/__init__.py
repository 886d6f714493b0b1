"""Lightweight imputation and forecasting models. Each trains and predicts within a single job."""
