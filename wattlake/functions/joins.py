"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null, keeping one key copy.

    The right side is usually a per-group aggregate; adaptive execution
    broadcasts it when it is small and splits skewed partitions otherwise.
    """
    renamed = right.select(*[F.col(c).alias(f"_k_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = e if cond is None else cond & e
    return left.join(renamed, cond, how).drop(*[f"_k_{k}" for k in keys])
