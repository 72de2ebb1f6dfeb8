"""File readers, key pairing, schema conforming and crawl term expansion."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import types as T

from catalogforge.plans import crawl
from catalogforge.sources import feed, tables


def test_read_feed_xml_keeps_attributes_and_first_texts(spark):
    folder = tempfile.mkdtemp(prefix="feed-xml-")
    with open(os.path.join(folder, "a.xml"), "w") as fh:
        # A made-up feed reply with one record lacking its id tag.
        fh.write('<respuesta><resultados><ficha idcatalogo="7"><id>5</id><nombre> Tornillo </nombre>'
                 '<nombre>otro</nombre></ficha><ficha><nombre>Tuerca</nombre></ficha></resultados></respuesta>')
    rows = feed.read_feed_xml(spark, folder).select("_idcatalogo", "id", "nombre").collect()
    assert {(r[0], r[1] and r[1][0], r[2][0]) for r in rows} == {("7", "5", " Tornillo "), (None, None, "Tuerca")}


def test_attach_responses_takes_latest_and_keeps_missing(spark):
    keys = spark.createDataFrame([("terms", "tornillo"), ("terms", "nada")], "strategy string, term string")
    landed = spark.createDataFrame(
        [(1, "terms", "tornillo", 500), (4, "terms", "tornillo", 200), (2, "terms", "otro", 200)],
        "response_seq bigint, strategy string, term string, status int")
    got = {r["term"]: (r["response_seq"], r["status"]) for r in feed.attach_responses(keys, landed).collect()}
    assert got == {"tornillo": (4, 200), "nada": (None, None)}


def test_conform_adds_casts_and_drops(spark):
    df = spark.createDataFrame([("1", "x"), ("n/a", "y")], "a string, b string")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("c", T.StringType())])
    out = tables.conform(df, schema)
    assert out.schema == schema
    assert sorted(out.collect(), key=str) == sorted([(1, None), (None, None)], key=str)


def test_expand_terms(spark):
    terms = spark.createDataFrame([("tubo",), ("codo",)], "term string")
    got = {r[0] for r in crawl.expand_terms(terms, ["cobre", "pvc"]).collect()}
    assert got == {"tubo", "tubo cobre", "tubo pvc", "codo", "codo cobre", "codo pvc"}


def test_read_ingest_events_maps_old_field_names(spark):
    folder = tempfile.mkdtemp(prefix="events-")
    with open(os.path.join(folder, "log.json"), "w") as fh:
        fh.write(json.dumps({"event_id": 1, "ts": "2026-01-01T00:00:00", "strategy": "terms", "key": "a",
                             "event": "batch_done", "count": 3}) + "\n")
        fh.write(json.dumps({"event_id": 2, "ts": "2026-01-01T00:01:00", "strategy": "terms", "item_key": "b",
                             "status": "http_error", "note": "502"}) + "\n")
    rows = sorted(crawl.read_ingest_events(spark, folder).collect(), key=lambda r: r["event_id"])
    assert [(r["item_key"], r["status"], r["note"], r["items"]) for r in rows] == [
        ("a", "batch_done", None, 3), ("b", "http_error", "502", None)]
