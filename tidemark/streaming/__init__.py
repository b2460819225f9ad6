"""Structured Streaming forms of the keyed event jobs.

Stateful logic either uses Spark's own state store (streaming aggregation,
``applyInPandasWithState``) or runs the batch operators on each micro-batch in
``foreachBatch`` and keeps its carried state in a committed keyed table named
by batch id, so a replayed batch after a restart produces the same result.
"""
