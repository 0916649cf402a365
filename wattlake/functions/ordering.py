"""Skew-safe ordered computations: prefix sums, positions, exact quantiles.

A window partitioned by a group key puts a whole group into one task, which
fails when one job or repository holds a large share of all rows.  The
helpers here avoid that:

* ``prefix_sums`` cuts the few groups that hold more than their share of all
  rows into ranges of the order column.  The bounds come from a quantile sketch,
  which Spark merges from sketches of its partitions, so a row's range is a plain
  expression on its key: nothing has to be sorted or stored to fix it.  A window
  over (group, range) gives local running sums, and a small table of range
  totals gives each range its offset.
* ``grouped_quantiles`` first counts the values of each group in narrow steps,
  which takes few rows whatever the size of the group, and then orders only the
  values of the steps that the interpolation ranks fall into.
* ``with_chunks`` cuts each ordered group into fixed-size chunks, copying
  the neighbouring rows each window frame needs, so that bounded frames
  (rolling means, lags, gap repair) run per chunk and give exact results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.joins import null_safe_join
from wattlake.session import stored

DEFAULT_CHUNK_ROWS = 100_000
MAX_RANGES = 256  # ranges that one group is cut into at most


def range_bounds(df: DataFrame, group_cols: Sequence[str], order_col: str, num_ranges: int) -> DataFrame | None:
    """Bounds of the ranges of every group that holds more than one ``num_ranges``-th of all rows, or None.

    There are fewer than ``num_ranges`` such groups, each with as many bounds, so the driver may hold them.
    """
    rows = df.select(*group_cols, order_col)
    sketch = F.percentile_approx(order_col, [k / num_ranges for k in range(1, num_ranges)], 20 * num_ranges).alias("_bounds")
    if group_cols:
        counts = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rows"))
        total = F.broadcast(counts.agg(F.sum("_rows").alias("_total")))
        hot = counts.crossJoin(total).where(F.col("_rows") * num_ranges > F.col("_total")).select(*group_cols)
        found = hot.collect()
        if not found:
            return None
        hot = df.sparkSession.createDataFrame(found, hot.schema)
        rows = null_safe_join(rows, F.broadcast(hot), group_cols)
    bounds = rows.groupBy(*group_cols).agg(sketch)
    return df.sparkSession.createDataFrame(bounds.collect(), bounds.schema)


def prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weights: Mapping[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add, for each weight, the sum of that weight over earlier rows.

    Rows are ordered within each group (nulls in a group key form one group)
    by ``order_cols``, which must give a total order; large groups are cut by the first
    of them, a number, date or timestamp.  The result for a row excludes the row itself.

    ``df`` is read again for the sizes of its groups, but only its group and order columns.
    """
    n = min(MAX_RANGES, max(2, num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    bounds = range_bounds(df, group_cols, order_cols[0], n)
    staged = df.withColumns({f"_w_{name}": weight for name, weight in weights.items()})
    keys = list(group_cols)
    if bounds is not None:
        joined = null_safe_join(staged, F.broadcast(bounds), keys, "left") if keys else staged.crossJoin(F.broadcast(bounds))
        lower = F.size(F.filter("_bounds", lambda bound: bound < F.col(order_cols[0])))  # nulls come first
        staged = joined.withColumn("_range", F.when(F.col("_bounds").isNotNull(), lower)).drop("_bounds")
        keys.append("_range")
    local = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    sums = {name: F.coalesce(F.sum(f"_w_{name}").over(local), F.lit(0)) for name in weights}
    if bounds is None:
        return staged.withColumns(sums).drop(*[f"_w_{name}" for name in weights])
    ranges = staged.where(F.col("_range").isNotNull()).groupBy(*keys).agg(*[F.sum(f"_w_{name}").alias(f"_s_{name}") for name in weights])
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(*keys, *[F.sum(f"_s_{name}").over(before).alias(f"_o_{name}") for name in weights])
    summed = null_safe_join(staged.withColumns(sums), F.broadcast(offsets), keys, "left")
    return (summed.withColumns({name: F.col(name) + F.coalesce(F.col(f"_o_{name}"), F.lit(0)) for name in weights})
                  .drop("_range", *[f"_{p}_{name}" for name in weights for p in "wo"]))


def with_position(df: DataFrame, group_cols: Sequence[str],
                  order_cols: Sequence[str], out: str = "_pos",
                  num_partitions: int | None = None) -> DataFrame:
    """0-based position of each row within its group in the given order."""
    return prefix_sums(df, group_cols, order_cols, {out: F.lit(1).cast("long")},
                       num_partitions)


def _value_step(value: Column) -> Column:
    """Number that never falls as the value rises; values of one step differ by about 2.5 %."""
    size = value.cast("double")
    step = F.floor(F.signum(size) * F.log1p(F.abs(size) * 1e6) * 40)
    return F.when(F.isnan(size), F.lit(2**63 - 1)).otherwise(step)  # NaN is the largest value


def grouped_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    count_col: str | None = None,
) -> DataFrame:
    """Exact quantiles per group, linearly interpolated at q * (n - 1).

    Null values are skipped.  Returns one row per group that has a value,
    with one column per named quantile and ``count_col`` (the value count)
    when asked for.  Matches numpy's and pandas' default interpolation.

    ``df`` is read twice: for the number of values in each step, and for the values of the
    steps that hold the ranks.  Only those are shuffled and ordered.
    """
    group_cols = list(group_cols)
    v = F.col(value_col)
    values = df.where(v.isNotNull()).select(*group_cols, value_col, _value_step(v).alias("_step"))
    steps = values.groupBy(*group_cols, "_step").agg(F.count(F.lit(1)).alias("_c"))
    whole = Window.partitionBy(*group_cols)
    lower = whole.orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    placed = steps.select("*", F.coalesce(F.sum("_c").over(lower), F.lit(0)).alias("_lower"), F.sum("_c").over(whole).alias("_n"))
    ranks = {name: F.lit(float(q)) * (F.col("_n") - 1) for name, q in quantiles.items()}
    holds = [(F.col("_lower") <= rank) & (rank < F.col("_lower") + F.col("_c")) for pos in ranks.values() for rank in (F.floor(pos), F.ceil(pos))]
    asked = stored(placed.where(reduce(Column.__or__, holds)).drop("_c"))
    counted = (null_safe_join(values, asked, [*group_cols, "_step"])
               .groupBy(*group_cols, "_step", "_lower", "_n", value_col).agg(F.count(F.lit(1)).alias("_c")))
    inside = Window.partitionBy(*group_cols, "_step").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counted.withColumn("_before", F.col("_lower") + F.coalesce(F.sum("_c").over(inside), F.lit(0)))
    aggs = [F.first("_n").alias("_n")]
    for name, pos in ranks.items():
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when(F.col("_before") <= lo, v)).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when(F.col("_before") <= hi, v)).alias(f"_hi_{name}"))
        aggs.append(F.first(pos - lo).alias(f"_f_{name}"))
    grouped = ranked.groupBy(*group_cols).agg(*aggs)
    cols = [F.col(c) for c in group_cols]
    for name in quantiles:
        lo_v, hi_v, frac = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_f_{name}")
        cols.append(F.when(frac == 0, lo_v).otherwise(lo_v + (hi_v - lo_v) * frac).alias(name))
    if count_col:
        cols.append(F.col("_n").alias(count_col))
    return stored(grouped.select(*cols))


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str,
                out: str = "avg_rank") -> DataFrame:
    """Average 1-based rank of each distinct value within its group.

    Tied values share the mean of their ranks.  Returns (group, value,
    count, avg_rank), one row per distinct non-null value.
    """
    group_cols = list(group_cols)
    v = F.col(value_col)
    counted = (df.where(v.isNotNull()).groupBy(*group_cols, value_col)
               .agg(F.count(F.lit(1)).alias("_count")))
    ranked = prefix_sums(counted, group_cols, [value_col], {"_before": F.col("_count")})
    return ranked.withColumn(out, F.col("_before") + (F.col("_count") + 1) / 2.0).drop("_before")


def with_chunks(df: DataFrame, group_cols: Sequence[str], pos_col: str,
                before: int, after: int, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Assign rows to fixed-size chunks of each group and copy frame neighbours.

    Adds ``_chunk`` and ``_home`` (true for a row's own chunk).  A row is
    also copied, with ``_home`` false, into the previous chunk when it lies
    within ``after`` rows of that chunk's end, and into the next chunk when
    it lies within ``before`` rows of its start.  A window partitioned by
    (group, ``_chunk``) with a frame of at most ``before`` rows back and
    ``after`` rows ahead is then exact on home rows.
    """
    if before > chunk_rows or after > chunk_rows:
        raise ValueError("frame larger than a chunk")
    pos = F.col(pos_col)
    chunk = F.floor(pos / chunk_rows).cast("long")
    offset = pos - chunk * chunk_rows
    copies = F.array(
        F.struct(chunk.alias("c"), F.lit(True).alias("h")),
        F.when(offset >= chunk_rows - before,
               F.struct((chunk + 1).alias("c"), F.lit(False).alias("h"))),
        F.when((offset < after) & (chunk > 0),
               F.struct((chunk - 1).alias("c"), F.lit(False).alias("h"))),
    )
    return (df.withColumn("_copy", F.explode(F.array_compact(copies)))
              .withColumn("_chunk", F.col("_copy.c"))
              .withColumn("_home", F.col("_copy.h"))
              .drop("_copy"))
