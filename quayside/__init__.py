"""Spark pipelines that turn raw monthly customs statistics into clean fact tables and analytics."""

__version__ = "0.1.0"
