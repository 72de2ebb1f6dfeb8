"""From raw documents to token shards: the corpus pipeline, stage by stage.

``run(spark, base)`` takes the ``documents`` table of a folder through all ``STAGES``.
Each stage's result is written as Parquet and read again by the next, so a failure costs
one stage at most.

1. languages: drop documents without a letter and name the language of unlabelled ones.
2. near duplicates: keep one document of each group (five-word shingles, similarity 0.8).
3. benchmark leaks: cut passages of ``benchmark`` items out of the texts.
4. mix: repeat or drop whole documents so that sources reach their target shares.
5. tokens: write token shards and list every document's place in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogforge.llm import languages, leaks, mixing, near_duplicates, tokens
from catalogforge.llm.queries import MOST_REPEATS, SOURCE_WEIGHTS, STOP_ID
from catalogforge.sources.staging import new_folder, staged
from catalogforge.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold no letters; the language found replaces a missing label.

    Without any labels to learn from, the documents stay and so do their missing labels.
    """
    found = languages.identify_languages(docs.where(F.col("text").rlike(r"\p{L}")), languages.train_languages(docs))
    named = F.nullif(F.col("lang_pred"), F.lit(languages.UNKNOWN))
    return found.withColumn("lang", F.coalesce("lang", named)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group; rows repeated in full stay once."""
    copies = near_duplicates.near_duplicates(docs).where("NOT kept").select("row_key")
    return docs.join(staged(copies, "copies"), near_duplicates.row_key() == F.col("row_key"), "left_anti") \
        .select(*docs.columns).dropDuplicates(["doc_id", "text"])


def cut_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut leaked passages; a document with nothing else in it goes."""
    marked = leaks.mark_leaks(docs, read_table(spark, base, "benchmark"))
    return leaks.cut_leaks(marked).where("n_hit < n_words OR n_hit = 0") \
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat each document as often as its source's target asks for."""
    return mixing.repeat_documents(docs, mixing.mix_sources(mixing.with_sizes(docs), SOURCE_WEIGHTS, MOST_REPEATS))


def write_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Write the shards, then list the documents in them and the folder they are in."""
    path = new_folder(spark, "corpus-tokens")
    tokens.write_token_shards(docs, path, tokens.default_tokenizer(), STOP_ID)
    return tokens.document_index(tokens.open_token_shards(spark, path)).withColumn("shards", F.lit(path))


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", cut_benchmark_leaks),
    ("mix", mix_to_targets),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
