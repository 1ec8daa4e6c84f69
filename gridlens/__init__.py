"""gridlens: Spark jobs for energy-market simulation results.

Reads solution star schemas (series dimension, value fact, period dimension),
model databases, run-status logs, run payloads and versioned file catalogs, and
turns them into reports, exports and catalog decisions with DataFrames, Spark
SQL and Structured Streaming.
"""

__version__ = "0.1.0"
