"""User-supplied Python logic over rows, run in Arrow batches.

Column expressions are always preferred; these are for logic that cannot be
written with them.  Rows travel to Python in Arrow record batches
(``mapInArrow``, ``mapInPandas``), never one at a time through the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.operators._order import ordered
from tidemark.plans.scan import BUCKET, KEY, WHOLE, spread


def apply_row_function(df: DataFrame, fn: Callable, schema: str | StructType, kind: str = "map") -> DataFrame:
    """Apply ``fn`` to every row (a ``dict``) of ``df`` or of a stream.

    ``kind`` is ``map`` (one output tuple per row), ``flat_map`` (an iterable
    of tuples per row) or ``filter`` (a boolean per row; ``schema`` must then
    be the input schema).  Nulls arrive as ``None`` and nested values as
    dicts and lists; a map over a stream works the same.
    """
    if kind not in ("map", "flat_map", "filter"):
        raise ValueError(f"unknown kind {kind!r}")
    out = df.schema if kind == "filter" else schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    fields = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = batch.to_pylist()
            if kind == "filter":
                yield batch.filter(pa.array([bool(fn(r)) for r in records], pa.bool_()))
                continue
            made = [fn(r) for r in records] if kind == "map" else [t for r in records for t in fn(r)]
            columns = [pa.array([t[i] for t in made], f.type) for i, f in enumerate(fields)]
            yield pa.RecordBatch.from_arrays(columns, schema=fields)

    return df.mapInArrow(run, out)


def map_with_setup(df: DataFrame, setup: Callable[[int], object],
                   fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                   teardown: Callable[[object], None], schema: str) -> DataFrame:
    """Run ``fn(resource, batch)`` over a partition's Arrow batches with
    per-task setup and teardown.

    ``setup(task_index)`` runs once per task before the first batch and sees
    the task's partition index; ``teardown(resource)`` runs after the last
    batch, also when the task fails.
    """

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        resource = setup(TaskContext.get().partitionId())
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema)


def _reduce_in_order(df: DataFrame, within: list[str], order: list[Column], fn: Callable[[dict, dict], dict]) -> DataFrame:
    """Replace ``_tm_value`` by its reduction over the rows of the same group up to each row, starting
    from the group's ``_tm_carry`` where there is one.  Adds the row's number in the group, ``_tm_at``."""
    # a window leaves its rows grouped and in order, which the function relies on
    placed = df.withColumn("_tm_at", F.row_number().over(Window.partitionBy(*within).orderBy(*order)))
    out = to_arrow_schema(placed.schema)
    at = out.get_field_index("_tm_value")
    kind = out.field(at).type
    names = [f.name for f in kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far = None
        for batch in batches:
            made, carries = [], batch["_tm_carry"]
            # field by field, which is several times faster than structs as a whole
            values = (dict(zip(names, v)) for v in zip(*(f.to_pylist() for f in batch["_tm_value"].flatten())))
            for i, (number, value) in enumerate(zip(batch["_tm_at"].to_pylist(), values)):
                if number == 1:
                    so_far = carries[i].as_py()
                so_far = value if so_far is None else fn(so_far, value)
                made.append(so_far)
            reduced = [pa.array([m[f.name] for m in made], f.type) for f in kind]
            yield batch.set_column(at, batch.schema.field(at), pa.StructArray.from_arrays(reduced, fields=list(kind)))

    return placed.mapInArrow(run, placed.schema)


def running_reduce(df: DataFrame, keys: list[str], order: list[str], start: dict[str, Column],
                   fn: Callable[[dict, dict], dict]) -> DataFrame:
    """Reduce each key's rows so far with the user's ``fn``, and add the result to every row.

    ``start`` names the fields of the reduced value and gives those of a single row.
    ``fn(earlier, later)`` combines the values (dicts) of two neighbouring runs of rows into that of both; it must
    be associative, but the order of its arguments may matter.  So a hot key is cut into order buckets: each
    is reduced on its own, and then once more from the reduction of the buckets before it.
    """
    inp = ordered(df, order, keys)
    value = F.struct(*[column.alias(name) for name, column in start.items()])
    rows = inp.df.select("*", F.struct(*keys).alias(KEY), value.alias("_tm_value"))
    nothing = F.lit(None).cast(rows.schema["_tm_value"].dataType).alias("_tm_carry")
    group = [KEY, BUCKET] if inp.buckets > 1 else keys
    if inp.buckets > 1:
        rows = spread(rows, group, inp.rows)
        ends = (_reduce_in_order(rows.where(F.col(BUCKET) != WHOLE).select(*group, *dict.fromkeys(order), "_tm_value", nothing), group, inp.order, fn)
                .groupBy(*group).agg(F.max_by("_tm_value", "_tm_at").alias("_tm_value")))
        through = _reduce_in_order(ends.select("*", nothing), [KEY], [F.col(BUCKET)], fn)
        before = F.lag("_tm_value").over(Window.partitionBy(KEY).orderBy(BUCKET))
        rows = rows.join(through.select(*group, before.alias("_tm_carry")), group, "left")
    else:
        rows = rows.select("*", nothing)
    return _reduce_in_order(rows, group, inp.order, fn).select(*df.columns, "_tm_value.*")


from tidemark._ship import by_value

by_value(__name__)
