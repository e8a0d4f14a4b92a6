"""Run a per-row Python step inside Spark tasks with bounded Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricwatch.session import shared_root

ROWS_AT_ONCE = 64
FLUSH_BYTES = 4 << 20
FLUSH_ROWS = 1 << 16


def _values(column: pa.Array) -> list:
    """The column's values; lists of numbers come as numpy arrays, which is far quicker."""
    if pa.types.is_list(column.type) and not column.null_count:
        items = column.flatten()
        if pa.types.is_integer(items.type) and not items.null_count:
            return np.split(items.to_numpy(), np.cumsum(column.value_lengths())[:-1])
    return column.to_pylist()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from zip(*map(_values, batch.slice(at, ROWS_AT_ONCE).columns))


def map_rows(df: DataFrame, start: Callable[[], Callable], schema: str) -> DataFrame:
    """Apply ``start()(*row)`` to each row; it yields output tuples.

    ``start`` runs once per task, so it can load a model there. Output is sent on as soon
    as a few megabytes have gathered, whatever the size of a single text.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, out, size = start(), [], 0
        for row in _rows(batches):
            for made in step(*row):
                out.append(made)
                size += 64 + sum(v.nbytes if isinstance(v, np.ndarray) else len(v)
                                 for v in made if hasattr(v, "__len__"))
            if size > FLUSH_BYTES:
                yield _batch(out, arrow)
                out, size = [], 0
        if out:
            yield _batch(out, arrow)

    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(c, type=f.type) for c, f in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def map_columns(df: DataFrame, start: Callable[[], Callable], schema: str) -> DataFrame:
    """Like :func:`map_rows`, but each row makes a tuple of equally long number arrays."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, out, size = start(), [], 0
        for row in _rows(batches):
            made = step(*row)
            if made is not None and len(made[0]):
                out.append(made)
                size += len(made[0])
            if size > FLUSH_ROWS:
                yield number_batch([np.concatenate(c) for c in zip(*out)], arrow)
                out, size = [], 0
        if out:
            yield number_batch([np.concatenate(c) for c in zip(*out)], arrow)

    return df.mapInArrow(run, schema)


def number_batch(columns: list[np.ndarray], schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c, type=f.type)
              for c, f in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it (in upper or lower case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Cuts the lineage: a lost executor costs no more than reading the stored rows again.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/metricwatch/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
