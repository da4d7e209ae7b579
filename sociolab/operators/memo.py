"""Reuse of intermediate DataFrames within one job.

A job such as the decision table derives the same pivots of the log (the
decisions, the offers, the conditions) in many places.  Building each once and
reusing the same DataFrame keeps the logical plan small, so analysis is fast,
and lets Spark reuse the identical shuffle stages at run time.

Spark does not reuse a stage where two readers need different columns of it.  Jobs
that read the same intermediate table many times therefore store it while they run.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

_ATTR = "_sociolab_memo"


def per_log(fn):
    """Cache ``fn(log)`` on the ``log`` DataFrame object; calls with more arguments are not cached."""

    @functools.wraps(fn)
    def wrapper(log, *args, **kwargs):
        if args or kwargs:
            return fn(log, *args, **kwargs)
        memo = log.__dict__.setdefault(_ATTR, {})
        key = f"{fn.__module__}.{fn.__qualname__}"
        if key not in memo:
            memo[key] = fn(log)
        return memo[key]

    return wrapper


@contextmanager
def stored(log: DataFrame, *tables: Callable[[DataFrame], DataFrame]) -> Iterator[None]:
    """Compute each of ``tables`` (functions of ``log``) once, when first read, and keep it until the block ends.

    Everything derived from them within the block reads the stored rows.  What is returned
    from the block must have been computed there, or it starts from the log again.
    """
    kept = []
    try:
        for df in (table(log) for table in tables):
            # what an outer block stores, that block gives up
            if df.storageLevel == StorageLevel.NONE:
                kept.append(df.persist())
        yield
    finally:
        for df in reversed(kept):
            df.unpersist()
