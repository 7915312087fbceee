"""Running independent Spark jobs side by side.

A build writes many small tables (five logs, three marts, one failure table per
data test). Each is its own Spark job; submitting them from a few driver
threads lets the scheduler overlap them instead of leaving cores idle between
short jobs. The work itself still runs on the executors.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable, TypeVar

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def run_all(tasks: dict[str, Callable[[], T]], max_workers: int = MAX_CONCURRENT_JOBS) -> dict[str, T]:
    """Run every task (a function that submits Spark jobs) and return their results by name.

    The first failure is raised after all tasks have finished.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        results, first_error = {}, None
        for name, fut in futures.items():
            try:
                results[name] = fut.result()
            except Exception as err:
                first_error = first_error or err
    if first_error is not None:
        raise first_error
    return results
