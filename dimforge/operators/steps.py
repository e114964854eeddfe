"""Table-building steps supplied by callers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def apply_step(fn: Callable[..., DataFrame], *tables: DataFrame, **kwargs) -> DataFrame:
    """Runs a caller's step on whole tables plus keyword arguments.

    The step receives lazy DataFrames and must return one; it is planned
    together with the rest of the job, so Catalyst optimizes across it.  A step
    that fails, or returns something other than a DataFrame, raises at once
    instead of leaving a hole for later steps.
    """
    out = fn(*tables, **kwargs)
    if not isinstance(out, DataFrame):
        raise TypeError(f"step {getattr(fn, '__name__', fn)!r} returned {type(out).__name__}, "
                        "not a DataFrame")
    return out
