"""Secret scan.  All credentials here are made up for the test."""

import random
import re
from hashlib import sha256

from wattlake.llm.secrets import ENCODINGS, chi_squared_tail, find_secrets, passing_limits, randomness

PATTERNS = {
    "assign": r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}
LEAST = {"assign": 8, "access": 16, "hex": 32}


def plain_spans(text):
    found = [(m.start(), k, name, m.end()) for k, (name, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text or "") if len(m[1]) >= LEAST[name]]
    return [f"{name}:{start}:{end}" for start, _, name, end in sorted(found)]


def test_tail_and_uniform_p_values():
    assert abs(chi_squared_tail(3.841, 1) - 0.05) < 1e-4 and abs(chi_squared_tail(12.592, 6) - 0.05) < 1e-4
    assert abs(chi_squared_tail(11.070, 5) - 0.05) < 1e-4 and chi_squared_tail(0, 3) == 1
    rng = random.Random(8)
    p = [randomness("".join(rng.choices(ENCODINGS["base62"], k=40)), ENCODINGS["base62"]) for _ in range(2000)]
    assert 0.4 < sum(x > 0.5 for x in p) / len(p) < 0.6
    assert randomness("a1" * 20, ENCODINGS["hex"]) < 0.001


def test_limits_rise_with_ordinary_strings():
    assert passing_limits({"clean": [5] * 20}, 0.05) == {"clean": 0.0}
    assert passing_limits({"mixed": [500] + [5] * 19}, 0.05) == {"mixed": 0.05}


def test_a_lone_random_string_is_found():
    rng = random.Random(10)
    found = 0
    for _ in range(1000):
        p = randomness("".join(rng.choices(ENCODINGS["base62"], k=40)), ENCODINGS["base62"])
        held = [0] * 20
        held[min(19, int(20 * p))] = 1
        found += p >= passing_limits({"base62": held}, 0.05)["base62"]
    assert found >= 920
    assert passing_limits({"one ordinary string": [1] + [0] * 19}, 0.05)["one ordinary string"] > 0


def test_known_patterns_and_random_strings(spark):
    rng = random.Random(9)
    draw = lambda letters, n: "".join(rng.choices(letters, k=n))
    texts = [None, "", "é token = 'abcdefgh' AKIA" + "A" * 12, "secret = token : abcdefgh12", "PASSWORD:short",
             "paſſword=abcdefghij", "toKen=abcdefghij", "api_key\"  =  \"" + "0f" * 16 + "\"", "AKIA" + "B" * 11, "word " * 50_000]
    texts += [f"key {draw('abcdef0123456789', n)} end" for n in range(28, 36)]
    texts += [f"é {draw(ENCODINGS['base62'], 40)} x" for _ in range(60)]
    texts += [f"see file_version-2024_report-{i:03d}-final-copy" for i in range(60)]
    rows = [(i, t, 0) for i, t in enumerate(texts + texts[:3])]
    got = {r.doc_id: r for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans int")).collect()}
    assert len(got) == len(rows)
    for doc, text, _ in rows:
        spans = plain_spans(text)
        r = got[doc]
        assert r.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in spans) for k in LEAST]
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == spans
    found = [got[i].n_random for i in range(len(texts))]
    assert sum(found[18:78]) >= 50 and sum(found[78:]) <= 3
    assert got[20].spans in ("", "random:2:42")


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
