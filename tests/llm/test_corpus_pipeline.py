"""The whole pipeline on small tables with planted copies, junk and benchmark passages."""

import random

import corpus_pipeline


def test_decisions_take_effect(spark, tmp_path):
    rng = random.Random(12)
    words = lambda n: " ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(n))
    texts = ["\n".join(words(20) for _ in range(5)) for _ in range(300)]
    item = words(30)
    junk = " ".join(w + "###" for w in words(60).split())
    single = words(40)
    texts += [single, single + "x", *[junk] * 3, texts[0], texts[2] + "\n" + item, None, ""]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(range(301))
    assert sum(r.n_tokens for r in rows) == 300 * 100 + 40


def test_near_copies_leave_no_fragments_and_rows_count_once(spark, tmp_path):
    rng = random.Random(13)
    words = lambda n: " ".join("".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(n))
    texts = ["\n".join(words(20) for _ in range(20)) for _ in range(250)]
    rows = list(enumerate(texts)) + [(7, texts[7]), (None, "\n".join(words(20) for _ in range(5)))]
    for copy in range(10):
        lines = texts[3].split("\n")
        lines[2 * copy] = words(20)
        rows.append((1000 + copy, "\n".join(lines)))
    table = spark.createDataFrame([(d, t, "en", "s", len(t)) for d, t in rows],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, "the")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} == {*range(250), None}
    assert sum(r.n_tokens for r in got) == 250 * 400 + 100


def test_stages_return_the_columns_of_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    assert corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect() == []
