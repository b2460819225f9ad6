"""tidemark: keyed event analytics on Spark DataFrames and Structured Streaming.

Every operator is a plain function from DataFrames to a DataFrame, so it composes
with ``df.transform`` and is planned by Catalyst.  Order-sensitive operators take
explicit ordering columns (arrival order and event time are separate inputs), and
run as partitioned scans that split hot keys across tasks.
"""

__all__ = ["functions", "operators", "plans", "sources", "sinks", "streaming", "jobs"]
