"""Text-file sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows; never pulls more than ``n`` to the driver."""
    df.show(n, truncate=False)


def write_text_lines(df: DataFrame, path: str) -> None:
    """Save a one-column string frame as text lines; fail if ``path`` exists."""
    df.write.mode("errorifexists").text(path)
