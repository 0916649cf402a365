"""Edit matching against a plain table of edit distances."""

import random

from wattlake.llm.decontamination import benchmark_matches, closest, letter_masks, normalized


def least_distance(pattern, text):
    """Smallest edit distance of the pattern to any part of the text, one table row at a time."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(1)
    for _ in range(300):
        pattern = "".join(rng.choices("abc", k=rng.randint(1, 90)))
        text = "".join(rng.choices("abcd", k=rng.randint(0, 60)))
        assert closest(letter_masks(pattern), len(pattern), text)[0] == least_distance(pattern, text)


def edited(text, edits, rng):
    letters = list(text)
    for _ in range(edits):
        at = rng.randrange(len(letters))
        letters[at:at + 1] = rng.choice([[], ["q"], [letters[at], "q"]])
    return "".join(letters)


def test_finds_exactly_the_items_within_the_budget(spark):
    rng = random.Random(2)
    sentence = lambda n: " ".join("".join(rng.choices("etaoinsh", k=rng.randint(1, 8))) for _ in range(n))
    items = [(i, sentence(15)) for i in range(8)] + [(8, None), (9, ""), (10, "too short")]
    docs = [(0, None), (1, ""), (2, sentence(50)), (3, f"{items[0][1]} {items[0][1].upper()}\n{items[1][1]}"),
            (4, sentence(20_000) + "\t" + items[2][1].replace(" ", "  \n"))]
    for doc in range(5, 60):
        inside = edited(rng.choice(items[:8])[1], rng.randint(0, 9), rng)
        docs.append((doc, f"{sentence(30)} {inside} {sentence(5)}"))
    got = benchmark_matches(spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, item_id int"),
                            spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = set()
    for doc, text in docs[:4] + docs[5:]:
        for item, pattern in items[:8]:
            pattern = normalized(pattern)
            if least_distance(pattern, normalized(text)) <= int(len(pattern) * 0.05):
                expected.add((doc, item))
    assert {(r.doc_id, r.item_id) for r in got if r.doc_id != 4} == expected
    assert [(r.item_id, r.edits, r.first_word) for r in got if r.doc_id == 4] == [(2, 0, 20_000)]
    assert sorted((r.item_id, r.first_word, r.end_word) for r in got if r.doc_id == 3) == [
        (0, 0, 15), (0, 15, 30), (1, 30, 45)]


def test_short_items_match_as_whole_words(spark):
    docs = [(0, "a b"), (1, "xa b a  B a b"), (2, "a bc"), (3, "ab"), (4, "a\nb c")]
    items = spark.createDataFrame([(5, "A b"), (6, " ")], "item_id long, text string")
    got = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.edits, r.first_word, r.end_word) for r in got) == [
        (0, 5, 0, 0, 2), (1, 5, 0, 2, 4), (1, 5, 0, 4, 6), (4, 5, 0, 0, 2)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert benchmark_matches(docs, none).collect() == []
    assert benchmark_matches(docs.where("false"), none.union(spark.createDataFrame([(1, "x" * 40)], none.schema))).collect() == []
