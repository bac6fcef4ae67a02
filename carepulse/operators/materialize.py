"""Cut a plan's lineage with a reliable checkpoint, computing it only once.

``DataFrame.checkpoint()`` writes the rows to the shared checkpoint folder,
so a lost executor never forces a recompute from the sources. On its own it
computes the plan twice (once to count, once to write the files); persisting
first makes the write read the persisted blocks, and the blocks are released
as soon as the checkpoint files exist.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """A checkpointed copy of ``df`` (one computation, stored in the shared folder)."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
