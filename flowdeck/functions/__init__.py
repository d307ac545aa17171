"""Column expressions shared by the jobs (all built-in Spark functions)."""

from flowdeck.functions import columns

__all__ = ["columns"]
