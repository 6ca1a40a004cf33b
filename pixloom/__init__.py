"""Spark data pipelines for image classification, from ingesting image folders to auditing predictions."""

__version__ = "0.1.0"
