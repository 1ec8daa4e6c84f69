"""Simulation status vocabulary."""

from __future__ import annotations

from pyspark.sql import Column

# Statuses after which a simulation never changes again.
TERMINAL_STATUSES = ("CompletedSuccess", "Failed", "Cancelled", "CompletedError")
SUCCESS_STATUS = "CompletedSuccess"


def is_terminal(status: Column) -> Column:
    return status.isin(*TERMINAL_STATUSES)
