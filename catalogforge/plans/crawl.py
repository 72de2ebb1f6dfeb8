"""Crawl planning and crawl reports: keys, cursors, pending work, run summaries.

The feed is crawled by search keys grouped in strategies. Key lists are generated
with ``spark.range`` arithmetic, finished keys come from the event log, and the
work left is an anti-join, batched in a repeatable hash order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogforge.functions.text import blank_to_null
from catalogforge.operators.ranking import global_rank
from catalogforge.sources import feed
from catalogforge.sources.tables import save_table

LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Event statuses that move a strategy's cursor: a finished batch, or one whose
# reply could not be parsed. A failed fetch does not.
CURSOR_STATUSES = ("batch_done", "batch_error")


def _letter(i) -> F.Column:
    return F.substring(F.lit(LETTERS), (i + 1).cast("int"), 1)


def enumerate_keys(spark: SparkSession, strategy: str) -> DataFrame:
    """All keys of a strategy with their ordinal.

    'ngrams': the letters a-z, then the 676 two-letter pairs; 'trigrams': the 17,576
    three-letter strings; 'digits': '0' to '99'.
    """
    n = len(LETTERS)
    if strategy == "ngrams":
        singles = spark.range(n).select(F.col("id").alias("ordinal"), _letter(F.col("id")).alias("term"))
        pairs = spark.range(n * n).select(
            (F.col("id") + n).alias("ordinal"),
            F.concat(_letter(F.floor(F.col("id") / n)), _letter(F.col("id") % n)).alias("term"))
        keys = singles.unionByName(pairs)
    elif strategy == "trigrams":
        keys = spark.range(n ** 3).select(
            F.col("id").alias("ordinal"),
            F.concat(_letter(F.floor(F.col("id") / (n * n))), _letter(F.floor(F.col("id") / n) % n),
                     _letter(F.col("id") % n)).alias("term"))
    elif strategy == "digits":
        keys = spark.range(100).select(F.col("id").alias("ordinal"), F.col("id").cast("string").alias("term"))
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return keys.select(F.lit(strategy).alias("strategy"), "ordinal", "term")


def finished_keys(events: DataFrame) -> DataFrame:
    return (events.where(F.col("status").isin(*CURSOR_STATUSES))
            .select(F.lower("strategy").alias("strategy"), F.col("item_key").alias("term")).distinct())


def pending_keys(events: DataFrame, strategies: tuple[str, ...] = ("ngrams", "trigrams", "digits"),
                 batch_size: int = 50) -> DataFrame:
    """Every key not yet finished, numbered into batches in a shuffled, repeatable order."""
    spark = events.sparkSession
    keys = None
    for s in strategies:
        k = enumerate_keys(spark, s)
        keys = k if keys is None else keys.unionByName(k)
    todo = keys.join(finished_keys(events), ["strategy", "term"], "left_anti")
    # Key lists are a fixed, bounded size (at most 17,576 per strategy).
    order = Window.partitionBy("strategy").orderBy(F.xxhash64("strategy", "term"), "term")
    return todo.withColumn("batch", (F.floor((F.row_number().over(order) - 1) / batch_size)).cast("int")) \
        .select("strategy", "ordinal", "term", "batch")


def advance_cursors(events: DataFrame) -> DataFrame:
    """Each strategy's last finished key (by ts, then event id) and its time."""
    moved = events.where(F.col("status").isin(*CURSOR_STATUSES)).withColumn("strategy", F.lower("strategy"))
    order = F.struct("ts", "event_id")
    return moved.groupBy("strategy").agg(
        F.max_by("item_key", order).alias("cursor_key"), F.max_by("ts", order).alias("updated_at"))


def cursor_status(cursors: DataFrame) -> DataFrame:
    """The cursor report, one row per strategy: ``rank`` 1 is the one that moved last."""
    latest_first = Window.orderBy(F.desc("updated_at"), F.asc("strategy"))
    return cursors.select(F.row_number().over(latest_first).alias("rank"), "strategy", "cursor_key", "updated_at")


def catalog_keys(brands: DataFrame, families: DataFrame, kind: str) -> DataFrame:
    """Stored brand or family names fed back as search terms, numbered in binary order."""
    if kind == "brands":
        names = brands.select(blank_to_null("name").alias("term"))
    elif kind == "families":
        names = families.select(blank_to_null("name").alias("term"))
    else:
        raise ValueError("kind must be 'brands' or 'families'")
    terms = names.where(F.col("term").isNotNull()).distinct()
    ranked = global_rank(terms, [F.asc("term")])
    return ranked.select(F.lit(kind).alias("strategy"), (F.col("rank") - 1).cast("bigint").alias("ordinal"),
                         "term")


def ingest_summary(responses: DataFrame) -> DataFrame:
    """Per crawl run and key: responses, failed ones, accepted named records, time span."""
    shredded = feed.shred_responses(feed.drop_replays(responses))
    named = F.size(F.filter(F.col("fichas"), lambda f: blank_to_null(
        F.get(f["nombre"], 0)).isNotNull()))
    per_response = shredded.select("run_id", "strategy", "term", "response_seq", "fetched_at",
                                   F.col("reason").isNotNull().alias("_failed"),
                                   F.when(F.col("reason").isNull(), named).otherwise(F.lit(0)).alias("_named"))
    return per_response.groupBy("run_id", "strategy", "term").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if("_failed").cast("bigint").alias("failed"),
        F.sum("_named").cast("bigint").alias("sightings"),
        F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("finished_at"))


def write_cursors(events: DataFrame, out_dir: str) -> str:
    return save_table(advance_cursors(events), out_dir, "ingest_cursor")


# --- the same plans in plain SQL (DuckDB), for the tests --------------------------------

ADVANCE_CURSORS_SQL = """
WITH m AS (SELECT lower(strategy) AS strategy, item_key, ts,
                  row_number() OVER (PARTITION BY lower(strategy) ORDER BY ts DESC, event_id DESC) AS r
           FROM ingest_events WHERE status IN ('batch_done', 'batch_error'))
SELECT strategy, item_key AS cursor_key, ts AS updated_at FROM m WHERE r = 1
"""

_SQL_WS = (r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}"
           r"\x{205f}\x{3000}]")

CATALOG_KEYS_SQL = f"""
WITH t AS (SELECT DISTINCT regexp_replace(name, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g') AS term FROM cat_brands)
SELECT 'brands' AS strategy, row_number() OVER (ORDER BY term) - 1 AS ordinal, term FROM t WHERE term <> ''
"""


def expand_terms(terms: DataFrame, modifiers: list[str]) -> DataFrame:
    """Each search term alone, then followed by each modifier word (a material, say).

    ``modifiers`` is a short word list given by the caller; each term row is
    expanded in place with ``explode``, so no join is needed.
    """
    variants = [F.col("term")] + [F.concat_ws(" ", F.col("term"), F.lit(m)) for m in modifiers]
    return terms.select(F.explode(F.array(*variants)).alias("term")).distinct()


# Fields of a crawl log line as older and newer loaders wrote them.
EVENT_LINE_SCHEMA = (
    "event_id long, ts timestamp, strategy string, item_key string, key string, status string, "
    "event string, note string, error string, items int, count int")


def read_ingest_events(spark, path: str) -> DataFrame:
    """Crawl log lines written as JSON, in the shape of ``ingest_events``.

    Older lines name the key ``key``, the status ``event`` and the note ``error``,
    and count items as ``count``; the newer names win where both are present.
    """
    raw = spark.read.schema(EVENT_LINE_SCHEMA).json(path)
    return raw.select(
        "event_id", "ts", "strategy",
        F.coalesce("item_key", "key").alias("item_key"),
        F.coalesce("status", "event").alias("status"),
        F.coalesce("note", "error").alias("note"),
        F.coalesce("items", "count").alias("items"))
