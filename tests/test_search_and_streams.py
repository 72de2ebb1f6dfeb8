"""Search against brute force, ranking helpers, and streams against batch."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from catalogforge.operators.ranking import global_rank
from catalogforge.plans import ingest
from catalogforge.sources.tables import load_catalog, read_table
from catalogforge.streaming import ingest as stream_ingest
from catalogforge.streaming import progress


def test_global_rank_matches_row_number(spark, medium):
    prod = read_table(spark, medium, "cat_products").select("product_id")
    ranked = global_rank(prod, [F.asc("product_id")]).orderBy("product_id").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))


def _land(feed, folder, name, lo, hi, replay=None):
    chunk = feed.where((F.col("response_seq") > lo) & (F.col("response_seq") <= hi))
    if replay is not None:
        chunk = chunk.unionByName(replay)
    chunk.coalesce(1).write.parquet(os.path.join(folder, name))


def test_ingest_stream_equals_batch_across_restarts(spark, small, tmp_path):
    feed = read_table(spark, small, "feed_responses")
    catalog = load_catalog(spark, small)
    top = feed.agg(F.max("response_seq")).first()[0]
    cut1, cut2 = top // 3, 2 * top // 3
    landing, root, ckpt = str(tmp_path / "landing"), str(tmp_path / "snapshots"), str(tmp_path / "ckpt")

    def run():
        q = stream_ingest.start_ingest_stream(spark, landing, root, ckpt, feed.schema, catalog,
                                              max_files_per_trigger=1, recursive=True)
        q.awaitTermination()

    # Later responses land first; the second run resumes from the checkpoint and also
    # meets replayed copies of rows it has already merged.
    _land(feed, landing, "part1", cut2, top)
    run()
    _land(feed, landing, "part2", 0, cut1, replay=feed.where(F.col("response_seq") > cut2))
    _land(feed, landing, "part3", cut1, cut2)
    run()
    got = stream_ingest.latest_products(spark, root)
    want = ingest.product_result(ingest.merged_products(catalog, ingest.parse_feed(feed)))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_progress_stream_equals_batch(spark, small, tmp_path):
    events = read_table(spark, small, "ingest_events")
    q = progress.start_progress_stream(spark, small, str(tmp_path / "out"), str(tmp_path / "ck"),
                                       events.schema, file_glob="ingest_events.parquet")
    q.awaitTermination()
    got = progress.latest_progress(spark, str(tmp_path / "out"))
    want = progress.progress_totals(events)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
