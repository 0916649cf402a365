"""The text operators bound to a folder of stored tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlake.llm.decontamination import benchmark_matches
from wattlake.llm.html_text import main_text
from wattlake.llm.jaccard_join import linked_documents
from wattlake.llm.language_model import text_scores
from wattlake.llm.lexical_search import rank_documents
from wattlake.llm.license_scan import license_paragraphs
from wattlake.llm.line_dedup import remove_repeated_passages
from wattlake.llm.packing import packed_sequences
from wattlake.llm.quality_rules import judge_documents
from wattlake.llm.secrets import find_secrets
from wattlake.llm.toxicity import toxicity_scores
from wattlake.llm.url_filter import judge_urls
from wattlake.llm.words import read_documents

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their 3-word shingles."""
    return linked_documents(read_documents(spark, folder), size=3, percent=90)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Texts after removal of passages that occur in the corpus before."""
    return remove_repeated_passages(read_documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return judge_documents(read_documents(spark, folder))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_matches(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_sequences(read_documents(spark, folder))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones."""
    return toxicity_scores(read_documents(spark, folder), read_documents(spark, folder, "labels"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read_documents(spark, folder, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read_documents(spark, folder))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs of documents that state a licence."""
    return license_paragraphs(read_documents(spark, folder))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of the corpus."""
    return text_scores(read_documents(spark, folder))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their terms."""
    return rank_documents(read_documents(spark, folder), read_documents(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text(read_documents(spark, folder, "pages"))
