"""Find secrets in texts: known patterns, and other strings that look randomly generated.

A random string of an encoding uses its alphabet evenly and without order.
Three tests measure that: chi-squared on the letters' frequencies, the number
of runs above and below the middle, and correlation of neighbours.  Under
randomness their combined p-value is uniform, while names and codes that people
write pile up near zero.  So for each encoding and length, the excess at low
p-values shows how many ordinary strings would pass, and a limit is set
that keeps their share among the findings small.  Where few strings are alike,
the limit rests on a prior, so a lone secret is found as surely as one of many.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.words import stored

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")

PRIOR_RANDOM = 2
PRIOR_ORDINARY = 3

# Encodings, the smallest alphabet first, in the order of their digits.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "url base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
_ALPHABETS = {name: frozenset(letters) for name, letters in ENCODINGS.items()}


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Secrets of known form as (start, end, kind), in order."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def chi_squared_tail(x: float, degrees: int) -> float:
    """Probability that a chi-squared variable exceeds ``x``."""
    half = x / 2
    if degrees % 2:
        total, term, k = math.erfc(math.sqrt(half)), math.exp(-half) * math.sqrt(half / math.pi) * 2, 1.5
    else:
        total, term, k = 0.0, math.exp(-half), 1.0
    for _ in range(degrees // 2):
        total += term
        term *= half / k
        k += 1
    return min(1.0, total)


def encoding_of(text: str) -> str | None:
    """The smallest encoding that has all letters; none for plain words and numbers."""
    used = set(text)
    if not any(c.isdigit() for c in used) or not any(c.isalpha() for c in used):
        return None
    return next((name for name, letters in _ALPHABETS.items() if used <= letters), None)


def randomness(text: str, alphabet: str) -> float:
    """Combined p-value of the three tests under the hypothesis of a random string."""
    values = [alphabet.index(c) for c in text]
    n, size = len(values), len(alphabet)
    cells = max(2, min(size, n // 5))
    counts, expected = [0] * cells, [0.0] * cells
    for v in values:
        counts[v * cells // size] += 1
    for v in range(size):
        expected[v * cells // size] += n / size
    p_even = chi_squared_tail(sum((c - e) ** 2 / e for c, e in zip(counts, expected)), cells - 1)

    high = [v >= size / 2 for v in values]
    ones = sum(high)
    zeros = n - ones
    if not ones or not zeros:
        return 0.0
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    mean = 1 + 2 * ones * zeros / n
    spread = math.sqrt(max(1e-9, (mean - 1) * (mean - 2) / (n - 1)))
    p_runs = math.erfc(abs(runs - mean) / spread / math.sqrt(2))

    centre = sum(values) / n
    power = sum((v - centre) ** 2 for v in values)
    serial = sum((a - centre) * (b - centre) for a, b in zip(values, values[1:])) / power
    p_serial = math.erfc(abs(serial + 1 / n) * math.sqrt(n) / math.sqrt(2))
    combined = -2 * sum(math.log(max(p, 1e-300)) for p in (p_even, p_runs, p_serial))
    return chi_squared_tail(combined, 6)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("order", pa.int64()), ("end", pa.int64())])
    candidate = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("stratum", pa.string()), ("p", pa.float64())])
    for batch in batches:
        digests, spans, candidates = [], [], []
        for raw in batch.column(1):
            text = raw.as_py() or ""
            known = pattern_spans(text)
            digests.append(sha256(",".join(f"{kind}:{a}:{b}" for a, b, kind in known).encode()).hexdigest())
            spans.append([{"start": a, "order": KINDS.index(kind), "end": b} for a, b, kind in known])
            more = []
            for m in _CANDIDATE.finditer(text):
                name = encoding_of(m[0])
                if name and not any(a < m.end() and m.start() < b for a, b, _ in known):
                    more.append({"start": m.start(), "end": m.end(), "p": randomness(m[0], ENCODINGS[name]),
                                 "stratum": f"{name} {int(2 * math.log2(len(m[0])))}"})
            candidates.append(more)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(digests), pa.array(spans, pa.list_(span)), pa.array(candidates, pa.list_(candidate))],
            ["doc_id", "base_sha256", "spans", "candidates"])


def passing_limits(counts: dict[str, list[int]], false_share: float) -> dict[str, float]:
    """Per stratum the least p-value that counts as random.

    ``counts``: candidates in each of equally wide ranges of p.  The upper half
    of the ranges shows how many are random; what lower ranges hold beyond that
    number are ordinary strings.  Before any are counted, each stratum is taken to
    hold ``PRIOR_RANDOM`` random strings in every range and ``PRIOR_ORDINARY`` ordinary ones in the lowest.
    """
    limits = {}
    for stratum, counted in counts.items():
        held = [PRIOR_RANDOM + n for n in counted]
        held[0] += PRIOR_ORDINARY
        ranges = len(held)
        level = sum(held[ranges // 2:]) / (ranges - ranges // 2)
        limit = 2.0  # nothing passes
        for low in range(ranges // 2, -1, -1):
            found = sum(held[low:])
            ordinary = sum(held[low:ranges // 2]) - level * (ranges // 2 - low)
            if found and ordinary <= false_share * found:
                limit = low / ranges
        limits[stratum] = limit
    return limits


def _order_is(i: int):
    return lambda span: F.when(span["order"] == i, 1)


def find_secrets(docs: DataFrame, false_share: float = 0.05, ranges: int = 20) -> DataFrame:
    """Secrets in every text: doc_id, n_assign, n_access, n_hex, n_random, base_sha256, spans.

    ``spans`` lists all findings as kind:start:end in code points, end exclusive,
    in order; ``base_sha256`` is the digest of such a list of the first three
    kinds.  Random strings are those outside known patterns whose encoding and
    length let them pass with at most ``false_share`` ordinary ones among them.
    Only strings of 20 characters or more with both letters and digits are tested: shorter ones
    hold too little to tell, and words and numbers are seldom secrets.

    Null and empty texts have no findings.  Repeated rows each get the same
    result.  Other columns are ignored.  An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stored(texts.mapInArrow(
        _scan, "doc_id long, base_sha256 string, spans array<struct<start:long,order:long,end:long>>, "
               "candidates array<struct<start:long,end:long,stratum:string,p:double>>"))
    # As many rows as there are encodings, length classes and ranges.
    held = (found.select(F.explode("candidates").alias("c"))
            .groupBy("c.stratum", F.least(F.floor(F.col("c.p") * ranges), F.lit(ranges - 1)).alias("range")).count())
    counts: dict[str, list[int]] = {}
    for row in held.collect():
        counts.setdefault(row["stratum"], [0] * ranges)[row["range"]] += row["count"]
    limits = passing_limits(counts, false_share)
    if limits:
        table = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
        passed = F.filter("candidates", lambda c: c["p"] >= table[c["stratum"]])
        more = F.transform(passed, lambda c: F.struct(c["start"].alias("start"), F.lit(3).cast("long").alias("order"),
                                                      c["end"].alias("end")))
        found = found.withColumn("spans", F.sort_array(F.concat("spans", more)))
    names = F.array(*[F.lit(k) for k in KINDS])
    number = {f"n_{kind}": F.size(F.array_compact(F.transform("spans", _order_is(i)))).cast("long")
              for i, kind in enumerate(KINDS)}
    return found.select(
        "doc_id", *[n.alias(name) for name, n in number.items()], "base_sha256",
        F.array_join(F.transform("spans", lambda s: F.concat_ws(":", F.get(names, s["order"].cast("int")), s["start"], s["end"])), ",")
        .alias("spans"))
