"""Running crawl progress per strategy from the event log, as a stream.

A stateful streaming aggregate keeps one row per strategy (totals and the latest
event), so its state is bounded by the number of strategies however long the
log grows. Each micro-batch writes the complete table into its own folder; the
checkpoint lets a restarted query resume where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogforge.streaming import commits

# Event statuses counted separately.
STATUS_COLUMNS = (("batch_done", "done"), ("batch_error", "batch_errors"), ("http_error", "http_errors"))


def progress_totals(events: DataFrame) -> DataFrame:
    """Per lower-cased strategy: counts per status, items (NULL as 0), latest key and time.

    Works on batch and streaming frames alike; repeated log lines count each time.
    """
    order = F.struct("ts", "event_id")
    return events.groupBy(F.lower("strategy").alias("strategy")).agg(
        *[F.count_if(F.col("status") == s).cast("bigint").alias(name) for s, name in STATUS_COLUMNS],
        F.sum(F.coalesce(F.col("items"), F.lit(0))).cast("bigint").alias("items"),
        F.max_by("item_key", order).alias("last_key"),
        F.max_by("ts", order).alias("last_ts"))


def start_progress_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                          schema, file_glob: str = "*.parquet", trigger: str | None = None):
    """Start the stream over event files landing in ``landing_dir``.

    ``trigger`` is None for run-until-caught-up, or an interval such as
    '30 seconds' for a periodic trigger. Each batch writes a folder of its own
    under ``out_dir`` and commits it.
    """
    events = (spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
              .parquet(landing_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = commits.new_folder(out_dir, batch_id)
        batch.write.parquet(folder)
        commits.commit(batch.sparkSession, out_dir, batch_id, folder)

    writer = (progress_totals(events).writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def latest_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table written by the newest committed micro-batch."""
    latest = commits.latest_folder(spark, out_dir)
    if latest is None:
        raise FileNotFoundError(f"no committed progress under {out_dir}")
    return spark.read.parquet(latest[1])


# What the stream's table holds once caught up, in plain SQL (DuckDB), for the tests.
PROGRESS_TOTALS_SQL = """
WITH e AS (SELECT *, lower(strategy) AS s,
                  row_number() OVER (PARTITION BY lower(strategy) ORDER BY ts DESC, event_id DESC) AS r
           FROM ingest_events)
SELECT s AS strategy,
       count(*) FILTER (WHERE status = 'batch_done') AS done,
       count(*) FILTER (WHERE status = 'batch_error') AS batch_errors,
       count(*) FILTER (WHERE status = 'http_error') AS http_errors,
       CAST(sum(COALESCE(items, 0)) AS BIGINT) AS items,
       max(item_key) FILTER (WHERE r = 1) AS last_key, max(ts) FILTER (WHERE r = 1) AS last_ts
FROM e GROUP BY s
"""
