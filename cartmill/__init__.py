"""Cartmill: Spark pipelines that turn raw e-commerce user, product and cart JSON into metrics."""

__version__ = "0.1.0"
