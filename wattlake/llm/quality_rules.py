"""Document quality: fixed rules, then robust outliers within each language and source.

Four statistics of each text (word length, symbols, repeated passages,
repeated lines) form a vector.  Per language and source, the minimum covariance
determinant gives a centre and covariance that a large minority of junk cannot
shift: the half of the documents whose covariance has the least determinant.
Documents far from the centre, by Mahalanobis distance, are rejected.

Everything runs in DataFrame functions.  The texts are read once; the
iterations run over the small table of statistics.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.joins import null_safe_join
from wattlake.llm.words import WORD_SEPARATORS, stored

WHITESPACE = " \t\n\x0b\x0c\r"
DIMENSIONS = range(4)
# A spread below this is not held against a document: relative word length,
# symbols (asinh of their percentage), share of words in repeated passages, share of repeated lines.
TOLERANCES = (0.04, 0.4, 0.15, 0.15)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _words_in_repeats(words: Column, size: int) -> Column:
    """How many words lie in a run of ``size`` words that the text has more than once."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.size(hashes) - (size - 1)), lambda h, i: F.xxhash64(
            h, *[F.get(hashes, i + k) for k in range(1, size)]))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda r, i: F.struct(r.alias("run"), i.alias("at"))))
        return let(placed, lambda p: let(
            F.sort_array(F.transform(
                F.filter(p, lambda x, i: (x["run"] == F.get(p, i + 1)["run"]) | ((i > 0) & (x["run"] == F.get(p, i - 1)["run"]))),
                lambda x: x["at"])),
            lambda at: F.aggregate(
                F.transform(at, lambda a, i: F.least(F.lit(size), F.coalesce(F.get(at, i + 1) - a, F.lit(size)))),
                F.lit(0), lambda total, x: total + x)))

    repeats = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(
        windows(h), lambda runs: F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered(runs)).otherwise(0)))
    return F.when(F.size(words) > size, repeats).otherwise(0)


def text_statistics(text: Column, window: int = 5) -> Column:
    """Counts of one text as a struct; a null text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITESPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_SEPARATORS))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != "")
    return F.struct(
        let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _words_in_repeats(w, window).cast("long").alias("n_repeat_words"))).alias("words"),
        let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"))


def _chi_squared(x: float, half_degrees: int) -> float:
    """Chi-squared distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(half_degrees))


def _chi_squared_quantile(p: float, half_degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_squared(middle, half_degrees) < p else (low, middle)
    return low


def _with_factor(estimates: DataFrame) -> DataFrame:
    """Add the Cholesky factor of the covariance (f_ij) and the log of its determinant."""
    for i in DIMENSIONS:
        for j in range(i + 1):
            rest = F.col(f"c_{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"f_{i}{k}") * F.col(f"f_{j}{k}")
            estimates = estimates.withColumn(f"f_{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"f_{j}{j}"))
    return estimates.withColumn("determinant", sum(2 * F.log(f"f_{i}{i}") for i in DIMENSIONS))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row's vector (x_i) to its group's centre (m_i)."""
    scaled: list[Column] = []
    for i in DIMENSIONS:
        rest = F.col(f"x_{i}") - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"f_{i}{k}") * scaled[k]
        scaled.append(rest / F.col(f"f_{i}{i}"))
    return sum(z * z for z in scaled)


def covariance_estimates(vectors: DataFrame, share: float = 0.5, steps: int = 12) -> DataFrame:
    """Minimum covariance determinant estimate of each ``unit`` of the vectors (unit, x_0 to x_3).

    Two starts, scaled by each unit's median deviation and by the tolerances,
    are improved by concentration steps: keep the ``share`` of rows nearest to the
    centre and estimate anew, until no determinant falls noticeably.  The start
    with the lesser determinant wins.
    """
    medians = vectors.groupBy("unit").agg(*[F.percentile_approx(f"x_{i}", 0.5).alias(f"m_{i}") for i in DIMENSIONS])
    spread = vectors.join(medians, "unit").groupBy("unit").agg(
        *[F.first(f"m_{i}").alias(f"m_{i}") for i in DIMENSIONS],
        *[F.percentile_approx(F.abs(F.col(f"x_{i}") - F.col(f"m_{i}")), 0.5).alias(f"s_{i}") for i in DIMENSIONS])
    start = spread.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    for i in DIMENSIONS:
        for j in range(i + 1):
            own = F.when(F.col("start") == 0, F.pow(1.4826 * F.col(f"s_{i}"), F.lit(2))).otherwise(0.0)
            start = start.withColumn(f"c_{i}{j}", own + TOLERANCES[i] ** 2 if i == j else F.lit(0.0))
    columns = ["unit", "start", *[f"m_{i}" for i in DIMENSIONS], *[f"c_{i}{j}" for i in DIMENSIONS for j in range(i + 1)]]
    estimates = stored(_with_factor(start.select(columns)))

    # The nearest share of a normal sample varies less than the whole sample.
    half = len(DIMENSIONS) // 2
    correction = share / _chi_squared(_chi_squared_quantile(share, half), half + 1)
    for step in range(steps):
        measured = vectors.join(estimates, "unit").withColumn("distance", _distance())
        limits = measured.groupBy("unit", "start").agg(F.percentile_approx("distance", share).alias("limit"))
        nearest = measured.join(limits, ["unit", "start"]).where("distance <= limit")
        moments = nearest.groupBy("unit", "start").agg(
            *[F.avg(f"x_{i}").alias(f"m_{i}") for i in DIMENSIONS],
            *[F.covar_pop(f"x_{i}", f"x_{j}").alias(f"v_{i}{j}") for i in DIMENSIONS for j in range(i + 1)])
        for i in DIMENSIONS:
            for j in range(i + 1):
                floor = TOLERANCES[i] ** 2 if i == j else 0.0
                moments = moments.withColumn(f"c_{i}{j}", correction * F.col(f"v_{i}{j}") + floor)
        before, estimates = estimates, stored(_with_factor(moments.select(columns)))
        fall = (before.select("unit", "start", F.col("determinant").alias("old")).join(estimates, ["unit", "start"])
                .agg(F.max(F.abs(F.col("old") - F.col("determinant")))).first()[0])
        if step and (fall is None or fall < 0.01):
            break
    best = estimates.groupBy("unit").agg(F.min(F.struct("determinant", "start")).alias("best"))
    return estimates.join(best, "unit").where("start = best.start").drop("best", "start", "determinant")


def judge_documents(docs: DataFrame, min_group: int = 200, outlier_rate: float = 1e-7) -> DataFrame:
    """Statistics and verdict of every document.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_lines, base_failed, distance, kept.  The fixed rules fail a
    text with fewer than 10 words, or with over 20 % of its words in 5-word runs
    that it repeats.  Other documents are kept unless their squared distance is
    one that a normal sample exceeds at ``outlier_rate``.

    Sources with fewer than ``min_group`` documents of a language are judged
    together, and so are languages; if even all of those are fewer, they are
    kept, as nothing can be said of them (distance null).  Null language or source
    counts as empty, a null text as an empty one.  Repeated rows each get the same
    verdict.  Other columns are ignored.  An empty table gives no rows.
    """
    counted = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
                          F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                          text_statistics(F.col("text")).alias("s"))
    counted = counted.select("doc_id", "lang", "source", "s.words.*", "s.lines.*", "s.n_symbols")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = stored(counted.withColumn("base_failed", failed))

    passed = counted.where("not base_failed").groupBy("lang", "source").count()
    small = F.col("count") < min_group
    passed = passed.withColumn("source_unit", F.when(small, F.lit(None)).otherwise(F.col("source")))
    by_lang = passed.groupBy("lang", "source_unit").agg(F.sum("count").alias("pooled"))
    unit = F.when(F.col("pooled") >= min_group, F.to_json(F.struct("lang", "source_unit"))).otherwise(F.lit(""))
    units = null_safe_join(passed, by_lang, ["lang", "source_unit"]).select("lang", "source", unit.alias("unit"), "count")
    total = units.groupBy("unit").agg(F.sum("count").alias("size")).where(F.col("size") >= min_group)
    units = stored(units.join(total, "unit").select("lang", "source", "unit"))

    n, chars = F.col("n_words"), F.col("word_chars")
    vectors = counted.join(units, ["lang", "source"], "left").withColumns({
        "x_0": F.log((chars + 100) / (n + 20)),  # as if every text had 20 more words of 5 letters
        "x_1": F.asinh(100 * F.col("n_symbols") / F.greatest(chars, F.lit(1))),
        "x_2": F.col("n_repeat_words") / F.greatest(n, F.lit(1)),
        "x_3": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    })
    estimates = covariance_estimates(
        vectors.where("not base_failed and unit is not null").select("unit", *[f"x_{i}" for i in DIMENSIONS]))
    limit = _chi_squared_quantile(1 - outlier_rate, len(DIMENSIONS) // 2)
    return vectors.join(estimates, "unit", "left").withColumn("distance", _distance()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "base_failed",
        "distance", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= limit)).alias("kept"))
