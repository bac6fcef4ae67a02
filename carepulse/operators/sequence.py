"""Position of each row inside its group, without sorting a whole group in one task.

``row_number() over (partition by g order by o)`` sends every row of a group
to one task. When one group holds a third of all rows (one intensive-care
patient, one huge uploaded file) that task does a third of the work alone.

Here a value of the row itself, such as the month of a reading or the line
number in steps of 100,000, cuts every group into slices:

1. rows are numbered inside their (group, slice) only;
2. the sizes of a group's slices, summed up in slice order, say how many rows
   come before each slice;
3. position = rows before the slice + number inside the slice.

A row's slice never depends on how Spark happens to partition the data, so the
sizes and the rows always agree, on any input size and after any retry.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE, _BEFORE = "__slice", "__before"


def sequence_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    slice_by: Column,
    seq_col: str = "seq",
    start: int = 1,
) -> DataFrame:
    """Add ``seq_col``: ``start``-based position of each row in its group by ``order``.

    ``slice_by`` must rise with ``order``: rows with a smaller value come
    first, rows with null last. ``order`` must be a total order for the result
    to be deterministic; rows tied on every order column get consecutive
    positions in arbitrary order. Null group values are one group.
    """
    keys = [*group, _SLICE]
    sliced = df.withColumn(_SLICE, slice_by)
    earlier = (
        Window.partitionBy(*group).orderBy(F.col(_SLICE).asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = sliced.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    before = sizes.select(
        *[F.col(k).alias(f"__of_{k}") for k in keys],
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias(_BEFORE),
    )
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__of_{k}")) for k in keys])
    return (
        sliced.withColumn(seq_col, inside.cast("long"))
        .join(before, same)
        .withColumn(seq_col, F.col(_BEFORE) + F.col(seq_col) + F.lit(start))
        .drop(_SLICE, _BEFORE, *before.columns)
    )
