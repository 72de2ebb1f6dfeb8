"""The text operators as jobs over a folder of tables.

Each function takes ``(spark, base)``, where ``base`` holds one Parquet dataset per table,
and returns a DataFrame with a row per document, page or length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogforge.llm import (languages, leaks, line_rules, mixing, near_duplicates, ngram_join, quality_scores,
                              ranked_search, tokens, toxicity, url_filters)
from catalogforge.sources.staging import new_folder, staged
from catalogforge.llm.url_filters import UrlRule
from catalogforge.sources.tables import read_table

STOP_ID = 2
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
MOST_REPEATS = 3.0
#: Context lengths of common models, in tokens.
CONTEXT_LIMITS = [2 ** n for n in range(9, 21)]

URL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]
#: Parts of host names that put a page's URL on the block list.
UNWANTED_HOSTS = r"(?:^|[.-])(?:adult|ads|bets|casino|pills|poker|porn|spam|viagra|xxx)(?:[.-]|$)"


def _held_out(every: int, remainder: int) -> Column:
    """A fixed share of the documents, kept from learning to measure it."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(every)) == remainder


def score_quality(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is good text, learned from the labelled ones."""
    statistics = staged(quality_scores.document_statistics(read_table(spark, base, "documents")), "statistics")
    labels = read_table(spark, base, "labels").where(~_held_out(3, 1)) \
        .select("doc_id", (F.col("quality") == 1).alias("good"))
    model = quality_scores.fit_quality(statistics, labels)
    return quality_scores.score_quality(statistics, model).select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is toxic, learned from confirmed toxic ones and unlabelled text."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").where(~_held_out(3, 1) & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = toxicity.train_toxicity(docs.where(~_held_out(3, 1)), labels.where("toxic = 1").select("doc_id"), prior)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def write_token_shards(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token shards and report each document as read back from them."""
    path = new_folder(spark, "token-shards")
    tokens.write_token_shards(read_table(spark, base, "documents"), path, tokens.default_tokenizer(), STOP_ID)
    return tokens.document_index(tokens.open_token_shards(spark, path))


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    sizes = mixing.with_sizes(read_table(spark, base, "documents"))
    return mixing.mix_sources(sizes, SOURCE_WEIGHTS, MOST_REPEATS).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    model = languages.train_languages(docs.where(~_held_out(4, 2)))
    return languages.identify_languages(docs.drop("lang"), model) \
        .select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def find_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of each document, on shingles of four words."""
    return near_duplicates.near_duplicates(read_table(spark, base, "documents"), shingle_words=4).drop("row_key")


def count_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Documents and tokens that fit each context limit."""
    return tokens.length_report(tokens.length_histogram(
        read_table(spark, base, "documents"), tokens.default_tokenizer()), CONTEXT_LIMITS)


def apply_line_rules(spark: SparkSession, base: str) -> DataFrame:
    """The rule counts of each document and whether it is kept after line cleaning."""
    return line_rules.clean_lines(read_table(spark, base, "documents").select("doc_id", "text")) \
        .drop("text", "clean_text")


def judge_urls(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page may be used: by rule, or else by the list of unwanted hosts' URLs."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    listed = pages.where(url_filters.url_host("url").rlike(UNWANTED_HOSTS)).select(url_filters.canonical_url("url"))
    return url_filters.judge_urls(pages, URL_RULES, listed).drop("url")


def find_benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Which benchmark items each document repeats, and how many of its words they cover."""
    found = leaks.mark_leaks(read_table(spark, base, "documents").select("doc_id", "text"),
                             read_table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("leaked_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def join_similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many documents each one shares nearly all runs of four words with, and its group."""
    return ngram_join.ngram_join(read_table(spark, base, "documents"), shingle_words=4, percent=85)


def search_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return ranked_search.ranked_search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
