"""Hand-written cases for the feed, the ingest, the streams and the feed reviews."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from catalogforge import jobs
from catalogforge.functions.text import tidy_whitespace
from catalogforge.operators import records as rec
from catalogforge.plans import feed_reviews, ingest
from catalogforge.session import ensure_checkpoint_dir
from catalogforge.sources import feed
from catalogforge.sources.tables import load_catalog

FEED = ("response_seq long, run_id string, strategy string, term string, status int, body string, "
        "fetched_at timestamp")
ROW = "<r><resultados><ficha><id>1</id><nombre>A</nombre></ficha></resultados></r>"


def responses(spark, bodies):
    start = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, "run", "terms", "t", 200, b, start + dt.timedelta(hours=i))
                                  for i, b in enumerate(bodies)], FEED)


def ficha(source_id, price=None, ean=None):
    variant = "".join(f"<{t}>{v}</{t}>" for t, v in (("pvp", price), ("ean", ean)) if v)
    return (f"<r><resultados><ficha><id>{source_id}</id><nombre>N</nombre><referencias><referencia>{variant}"
            "</referencia></referencias></ficha></resultados></r>")


def test_only_one_root_is_accepted(spark):
    bodies = [ROW, f"<?xml version='1.0'?>\n{ROW}\n<!-- end -->\n", f"{ROW} trailing", ROW + ROW, f"{ROW}<b/>",
              f"{ROW}<r>", "<r/>", ROW[:-4]]
    reasons = {r["response_seq"]: r["reason"] for r in feed.shred_responses(responses(spark, bodies)).collect()}
    assert [reasons[i] for i in range(len(bodies))] == [None, None, *["malformed"] * 4, None, "malformed"]


def test_planning_the_parse_runs_no_job(spark, small):
    source = spark.read.parquet(os.path.join(small, "feed_responses.parquet"))
    spark.sparkContext.setJobGroup("plan-only", "")
    feed.shred_responses(source.join(source.select("response_seq").distinct(), "response_seq"))
    ran = spark.sparkContext.statusTracker().getJobIdsForGroup("plan-only")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not ran


def test_counts_beside_packaging_words(spark):
    texts = {"caja 100 uds": ("unit", 1), "caja de 25": ("box", 1), "a12 pack 6": ("pack", 12),
             "blister  8": ("pack", 8), "10 box": ("box", 10), "carton 4": ("box", 1), "": ("unit", 1)}
    df = spark.createDataFrame([({"ref": t},) for t in texts], "tags map<string,string>")
    assert [tuple(r) for r in df.select(*rec.packaging_of(df["tags"])).collect()] == list(texts.values())


def test_descriptions_are_tidied(spark):
    df = spark.createDataFrame([(" a \t b\r\nc\r\r\n\n\n\nd ",), ("x",)], "t string")
    assert [r[0] for r in df.select(tidy_whitespace("t")).collect()] == ["a b\nc\n\nd", "x"]


def test_price_periods(spark):
    rows = responses(spark, [ficha(1, p) for p in ("1,50", "1,50", "2,00", "n/d", "1,50")] + [ficha(2)])
    got = feed_reviews.price_history(feed.accepted_records(rows)).orderBy("version").collect()
    assert [(r["source_id"], r["version"], str(r["price"]), r["sightings"]) for r in got] == [
        (1, 1, "1.50", 2), (1, 2, "2.00", 1), (1, 3, "1.50", 1)]
    assert [r["valid_to"] for r in got] == [got[1]["valid_from"], got[2]["valid_from"], None]


def test_products_sharing_barcodes_form_chains(spark):
    a, b, c = "4006381333931", "96385074", "5901234123457"
    rows = responses(spark, [ficha(9, ean=a), ficha(5, ean=a), ficha(5, ean=b), ficha(7, ean=b), ficha(3, ean=c)])
    got = feed_reviews.group_duplicates(feed.accepted_records(rows)).collect()
    assert sorted(map(tuple, got)) == [(5, 5, 3), (7, 5, 3), (9, 5, 3)]


def test_repair_summary_counts_each_field(spark, small):
    counts = dict(map(tuple, jobs.repair_summary(spark, small).collect()))
    assert counts["any"] == jobs.repair_catalog_text(spark, small).count()
    assert max(counts["name"], counts["description"]) <= counts["any"] <= counts["name"] + counts["description"]


def test_cursor_status_ranks_the_cursors(spark, small):
    rows = jobs.cursor_status(spark, small).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert [r["updated_at"] for r in rows] == sorted((r["updated_at"] for r in rows), reverse=True)
    assert {tuple(r)[1:] for r in rows} == set(map(tuple, jobs.advance_cursors(spark, small).collect()))


def test_a_second_ingest_keeps_row_ids(spark, small, tmp_path):
    landed = spark.read.parquet(os.path.join(small, "feed_responses.parquet")).where("response_seq % 8 = 0")
    old = load_catalog(spark, small)
    new, _ = ingest.ingest_catalog(old, ingest.parse_feed(landed, persist=True), dt.datetime(2030, 1, 1))
    for table, row_id, value in (("images", "image_id", "url"), ("eans", "ean_row_id", "ean"),
                                 ("links", "link_id", "category_id")):
        before = {}
        for r in sorted(getattr(old, table).collect(), key=lambda r: r[row_id]):
            before.setdefault((r["product_id"], r[value]), (r[row_id], r["created_at"]))
        after = {(r["product_id"], r[value]): (r[row_id], r["created_at"]) for r in getattr(new, table).collect()}
        shared = before.keys() & after.keys()
        assert shared and all(before[k] == after[k] for k in shared)
        top = max(i for i, _ in before.values())
        assert all(after[k][0] > top for k in after.keys() - before.keys())
        assert len({i for i, _ in after.values()}) == len(after)


@pytest.fixture(scope="module")
def many_files(spark, small, tmp_path_factory):
    """The small tables with two files each, and a source id that two stored products share."""
    base = str(tmp_path_factory.mktemp("tables"))
    for name in os.listdir(small):
        table = spark.read.parquet(os.path.join(small, name))
        if name == "cat_products.parquet":
            ids = [r[0] for r in table.where("source_id IS NOT NULL").select("source_id").orderBy("product_id").head(40)]
            swap = dict(zip(ids[::2], ids[1::2]))
            table = table.replace(swap, subset=["source_id"])
        table.repartition(2).write.parquet(os.path.join(base, name))
    return base


@pytest.mark.parametrize("layout", ["small", "many_files"])
def test_streams_equal_their_batch_jobs(spark, request, layout):
    base = request.getfixturevalue(layout)  # tables as single files, then as folders

    def rows(df):
        return Counter(tuple(r[c] for c in sorted(df.columns)) for r in df.collect())

    assert rows(jobs.ingest_feed_stream(spark, base)) == rows(jobs.ingest_feed(spark, base))
    progress = {r["strategy"]: r["items"] for r in jobs.progress_stream(spark, base).collect()}
    events = spark.read.parquet(os.path.join(base, "ingest_events.parquet")).collect()
    assert sum(progress.values()) == sum(e["items"] or 0 for e in events)


def test_clusters_need_a_shared_checkpoint_folder():
    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError):
        ensure_checkpoint_dir(Session())


@pytest.mark.parametrize("job", ["merge_images", "merge_product_eans", "link_categories", "backfill_barcodes"])
def test_each_body_is_parsed_once(spark, small, job):
    plan = getattr(jobs, job)(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    # Replayed and other responses are two scans that meet before the parse.
    assert plan.count("from_xml(") == 1


RECORD = "<resultados><ficha><id>7</id><nombre>Tuerca</nombre></ficha></resultados>"


@pytest.mark.parametrize("body, whole", [
    (f"<r>{RECORD}<r>1</r></r>", True),  # the root's name again inside
    (f"<resultados>{RECORD}</resultados>", True),
    (f"<r>{RECORD}<!-- </r> --></r>", True),
    (f"<r>{RECORD}<x><![CDATA[</r>]]></x></r>", True),
    (f"<!DOCTYPE r [<!ELEMENT r ANY> <!ENTITY a ']>'>]>\n<r a='>'>{RECORD}</r>\n", True),
    (f"<r>{RECORD}<r/></r> <!-- end -->", True),
    (f"<r>{RECORD}</r> rest", False),
    (f"<r>{RECORD}</r><r></r>", False),
    (f"<r>{RECORD}<r>1</r></r><r/>", False),
    (f"<r>{RECORD}<r></r>", False),
])
def test_a_body_is_one_whole_element(spark, body, whole):
    responses = spark.createDataFrame([(1, "run", "terms", "tuerca", 200, body, dt.datetime(2030, 1, 1))],
                                      "response_seq long, run_id string, strategy string, term string, status int, "
                                      "body string, fetched_at timestamp")
    assert [r["reason"] for r in feed.shred_responses(responses).collect()] == [None if whole else "malformed"]
