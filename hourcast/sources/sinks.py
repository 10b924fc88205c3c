"""Summary documents: one JSON object per key."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_summary(df: DataFrame, path: str) -> None:
    """Write a new folder of JSON lines, one document per row."""
    df.write.json(path)
