"""The training-corpus pipeline: documents in, packed training sequences out.

Each stage takes (spark, docs, sf_dir) and works on everything that the stage
before it kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.decontamination import benchmark_matches
from wattlake.llm.jaccard_join import linked_documents
from wattlake.llm.line_dedup import remove_repeated_passages
from wattlake.llm.packing import packed_sequences
from wattlake.llm.quality_rules import judge_documents
from wattlake.llm.words import read_documents, stored


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One row for each doc_id and text."""
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, "doc_id", "left_anti").union(once.select(docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and repeated rows.

    A row without doc_id cannot be told from others and stays, here and in the next stages.
    """
    bad = judge_documents(docs).where("NOT kept").select("doc_id")
    return without_repeated_rows(docs).join(bad, "doc_id", "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur in the corpus before.

    A document of which less than a fifth of its characters is left goes as a whole: it repeats
    others but for small edits, and those lines alone are no document.
    """
    cut = remove_repeated_passages(docs).where("n_removed > 0").select("doc_id", "version", F.col("text").alias("left_text"))
    found = docs.withColumn("version", F.xxhash64(F.col("text").cast("binary"))).join(cut, ["doc_id", "version"], "left")
    rest = found.where("left_text IS NULL OR left_text RLIKE '[^ \\\\t-\\\\r]' AND 5 * length(left_text) >= length(text)")
    changed = {"text": F.coalesce("left_text", "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("left_text").isNull(), F.col("n_chars")).otherwise(
            F.length("left_text").cast(docs.schema["n_chars"].dataType))
    return rest.withColumns(changed).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Documents without any words are in no group and stay.
    """
    copies = linked_documents(docs, size=5, percent=80).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table.

    Items of fewer than 25 characters are too common in ordinary text to condemn a document.
    """
    items = read_documents(spark, sf_dir, "benchmark").where(F.length("text") >= 25)
    found = benchmark_matches(docs, items).select("doc_id")
    return docs.join(found, "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents`` under ``sf_dir``; each result is stored before the next stage reads it."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
