"""Latest row per key, as an aggregate rather than a window.

``max(struct(order..., payload...))`` per key gives the same row as
``row_number() over (partition by key order by order... desc) = 1`` with
nulls ordered lowest, but it runs as a hash aggregate with a partial
(map-side) step: each task keeps one candidate per key before the shuffle,
so a key holding a third of all rows moves one row per task, not all of its
rows into one sort. The payload columns ride along after the order columns,
which also makes the choice total (ties on every order column are broken by
the payload, so reruns pick the same row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "__latest"


def latest_struct(order: Sequence[str | Column], payload: Sequence[str]) -> Column:
    """The aggregate expression: greatest struct of order columns then payload."""
    fields = []
    for i, c in enumerate(order):
        fields.append((c if isinstance(c, Column) else F.col(c)).alias(f"__o{i}"))
    fields += [F.col(c) for c in payload]
    return F.max(F.struct(*fields))


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct ``key``: the row greatest by ``order`` (nulls lowest).

    ``payload`` defaults to every non-key column; output keeps key then payload.
    """
    key = list(key)
    if payload is None:
        payload = [c for c in df.columns if c not in key]
    # columns of the order are in the struct already, so they are not shuffled twice
    ordered = {c: f"__o{i}" for i, c in enumerate(order) if isinstance(c, str)}
    rest = [c for c in payload if c not in ordered]
    picked = df.groupBy(*key).agg(latest_struct(order, rest).alias(_PICK))
    return picked.select(*key, *[F.col(f"{_PICK}.{ordered.get(c, c)}").alias(c) for c in payload])
