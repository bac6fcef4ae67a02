"""Run independent Spark jobs at the same time.

Writes of one layer (three bronze tables, three silver tables, ...) do not
depend on each other. Submitting them from a small thread pool lets the
scheduler interleave their tasks, so a small table's job fills slots a large
table's job leaves idle instead of waiting for it to finish.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_together(*jobs: Callable[[], T]) -> list[T]:
    """Run the callables concurrently; return their results in order (errors re-raised)."""
    if len(jobs) == 1:
        return [jobs[0]()]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]
