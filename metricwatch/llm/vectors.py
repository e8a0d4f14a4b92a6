"""Check embedding vectors and move them between Spark and numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(df: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows whose vector can be computed with.

    Null and empty vectors go, and those with null or non-finite entries. Of vectors of several
    lengths, the most common length stays (of equally common ones the greatest).
    """
    unfit = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = df.select("vec_id", "embedding").where((F.size("embedding") > 0) & ~unfit)
    lengths = rows.groupBy(F.size("embedding").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return rows if most is None else rows.where(F.size("embedding") == most.length)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)
