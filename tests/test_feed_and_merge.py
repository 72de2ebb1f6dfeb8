"""Feed shredding and merges on a hand-written response and on the test tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from catalogforge.operators import merge as mg
from catalogforge.operators import records as rec
from catalogforge.plans import ingest
from catalogforge.sources import feed
from catalogforge.sources.tables import read_table

# A made-up supplier reply: four records, one without a name, one seen twice.
SAMPLE = """<?xml version="1.0" encoding="UTF-8"?>
<respuesta><resultados>
  <ficha idcatalogo="9001" relevancia="92,5">
    <id>101</id><nombre> Broca metal </nombre><descripcion>Acero rápido</descripcion>
    <marca>Acme</marca><familia>Corte</familia><subfamilia>Brocas</subfamilia>
    <proveedor>Suministros Norte</proveedor><proveedor_cif>B00000000</proveedor_cif>
    <thumb>https://img.example.com/101-t.jpg</thumb><amp>https://img.example.com/101-a.jpg</amp>
    <referencias>
      <referencia><ean>96385074</ean><pvp>3,50</pvp></referencia>
      <referencia><sku>REF-8412345678905</sku><envase>caja 25</envase></referencia>
    </referencias>
    <aecoc><ruta>
      <paso><aecocid>01</aecocid><nombre>Herramientas</nombre></paso>
      <paso><aecocid>0102</aecocid><nombre>Perforación</nombre></paso>
    </ruta></aecoc>
  </ficha>
  <ficha idcatalogo="9002"><id>n/a</id><nombre>Tuerca</nombre><familia>OTROS</familia></ficha>
  <ficha><id>103</id><nombre>  </nombre></ficha>
  <ficha><id>101</id><nombre>Broca metal 6mm</nombre></ficha>
</resultados></respuesta>"""

RESPONSE_SCHEMA = "response_seq bigint, run_id string, strategy string, term string, status int, " \
                  "body string, fetched_at timestamp"
T0 = dt.datetime(2026, 1, 1)


def _responses(spark, bodies):
    rows = [(i + 1, "r1", "terms", "broca", status, body, T0) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_sample_response_merges_to_two_products(spark):
    responses = _responses(spark, [(200, SAMPLE)])
    parts = ingest.parse_feed(responses)
    assert parts.records.count() == 3
    assert [r["reason"] for r in parts.rejects.collect()] == ["no_name"]
    products = {r["source_id"]: r for r in ingest.merged_products(None, parts).collect()}
    assert set(products) == {101, 9002}
    p = products[101]
    assert p["name"] == "Broca metal 6mm"
    assert p["description"] == "Acero rápido"
    assert p["ean"] == "8412345678905"
    assert p["price"] == Decimal("3.50")
    assert p["image_url"] == "https://img.example.com/101-a.jpg"
    assert p["relevance"] == Decimal("92.50")
    assert p["family"] == "Brocas"
    assert products[9002]["family"] is None
    steps = rec.feed_category_paths(parts.records).orderBy("step_pos").collect()
    assert [(s["aecoc_code"], s["parent_code"], s["level"]) for s in steps] == [("01", None, 1), ("0102", "01", 2)]


def test_rejects_cover_every_failure(spark):
    bodies = [(500, "<html><body>x</body></html>"), (200, None), (200, "   "),
              (200, "<respuesta><resultados><ficha><nombre>x"), (200, "<respuesta/>"), (200, SAMPLE)]
    accepted, rejects = feed.split_rejects(_responses(spark, bodies))
    reasons = {(r["response_seq"], r["reason"]) for r in rejects.collect()}
    assert reasons == {(1, "status"), (2, "empty"), (3, "empty"), (4, "malformed"), (6, "no_name")}
    assert accepted.count() == 3


def test_replayed_responses_count_once(spark):
    rows = [(1, SAMPLE), (1, SAMPLE), (2, "<respuesta><resultados><ficha><nombre>Sin id</nombre></ficha>"
                                          "</resultados></respuesta>")]
    responses = spark.createDataFrame([(s, "r", "terms", "t", 200, b, T0) for s, b in rows], RESPONSE_SCHEMA)
    products = ingest.merged_products(None, ingest.parse_feed(responses)).collect()
    assert len(products) == 3
    assert sum(1 for p in products if p["source_id"] is None) == 1


def test_latest_non_null_wins_and_keyless_records_stay_apart(spark):
    def ficha(price):
        pvp = f"<referencias><referencia><pvp>{price}</pvp></referencia></referencias>" if price else ""
        return f"<respuesta><resultados><ficha><id>7</id><nombre>P</nombre>{pvp}</ficha>" \
               f"<ficha><nombre>Same</nombre></ficha></resultados></respuesta>"

    responses = _responses(spark, [(200, ficha("5")), (200, ficha(None)), (200, ficha("7")), (200, ficha(None))])
    products = ingest.merged_products(None, ingest.parse_feed(responses)).collect()
    keyed = [p for p in products if p["source_id"] == 7]
    assert len(keyed) == 1 and keyed[0]["price"] == Decimal("7.00")
    assert sum(1 for p in products if p["source_id"] is None) == 4


def _sequential_fold(rows):
    """Plain fold: apply upserts one at a time in arrival order."""
    out = {}
    for r in rows:
        key = r["source_id"] if r["source_id"] is not None else ("own", r["response_seq"], r["record_pos"])
        cur = out.setdefault(key, {})
        cur["name"] = r["name"]
        for f in mg.PRODUCT_FIELDS:
            if r[f] is not None:
                cur[f] = r[f]
            else:
                cur.setdefault(f, None)
    return out


def test_merge_equals_sequential_fold(spark, medium):
    responses = read_table(spark, medium, "feed_responses")
    parts = ingest.parse_feed(responses)
    fed = parts.fed.orderBy("response_seq", "record_pos").collect()
    expected = _sequential_fold(fed)
    merged = ingest.merged_products(None, parts).collect()
    assert len(merged) == len(expected)
    for p in merged:
        if p["source_id"] is None:
            continue
        want = expected[p["source_id"]]
        assert p["name"] == want["name"]
        for f in mg.PRODUCT_FIELDS:
            assert p[f] == want[f], (p["source_id"], f)


def test_merge_does_not_depend_on_partitioning(spark, medium):
    responses = read_table(spark, medium, "feed_responses")
    a = ingest.merged_products(None, ingest.parse_feed(responses))
    b = ingest.merged_products(None, ingest.parse_feed(responses.repartition(7, "term")))
    cols = ["source_id", "name", *mg.PRODUCT_FIELDS]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_new_ids_follow_first_sighting(spark, medium):
    from catalogforge.sources.tables import load_catalog

    catalog = load_catalog(spark, medium)
    parts = ingest.parse_feed(read_table(spark, medium, "feed_responses"))
    ids = ingest.products_with_ids(catalog, parts, T0)
    top = catalog.products.agg(F.max("product_id")).first()[0]
    new = ids.where(F.col("first_seq").isNotNull()).orderBy("first_seq", "first_pos").collect()
    assert new and all(r["product_id"] > top for r in new)
    assert [r["product_id"] for r in new] == sorted(r["product_id"] for r in new)
    assert ids.select("product_id").distinct().count() == ids.count()


def test_odd_tables_ingest(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    responses = read_table(spark, odd, "feed_responses")
    products = ingest.merged_products(None, ingest.parse_feed(responses))
    assert products.where(F.col("source_id").isNotNull()).groupBy("source_id").count() \
        .where(F.col("count") > 1).count() == 0


def test_run_ingest_writes_snapshot_quarantine_and_audit(spark, small):
    import datetime as dt
    import tempfile

    import pytest

    from catalogforge import jobs
    from catalogforge.sources.tables import load_catalog

    out = os.path.join(tempfile.mkdtemp(prefix="ingest-run-"), "snapshot")
    run_ts = dt.datetime(2026, 6, 1)
    report = ingest.run_ingest(load_catalog(spark, small), read_table(spark, small, "feed_responses"), out,
                               run_ts=run_ts)
    assert report["snapshot"] == out
    written = spark.read.parquet(os.path.join(out, "cat_products.parquet"))
    assert written.count() == jobs.ingest_feed(spark, small).count()
    assert written.select("product_id").distinct().count() == written.count()
    rejects = spark.read.parquet(os.path.join(out, "feed_rejects.parquet"))
    assert rejects.count() == jobs.split_rejects(spark, small).count()
    log = spark.read.parquet(os.path.join(out, "ingest_log.parquet"))
    runs = jobs.ingest_summary(spark, small).groupBy("run_id").sum("sightings").collect()
    assert {(r["run_id"], r["items"]) for r in log.collect()} == set(map(tuple, runs))
    assert log.where("started_at <= finished_at").count() == len(runs)
    assert sum(r["items"] for r in log.collect()) == jobs.resolve_source_ids(spark, small).count()
    # The same feed once more would change nothing in the new snapshot.
    feed_again = ingest.parse_feed(read_table(spark, small, "feed_responses"), persist=True)
    assert ingest.preview_ingest(load_catalog(spark, out), feed_again).isEmpty()
    # A snapshot folder is never written over.
    with pytest.raises(Exception):
        ingest.run_ingest(load_catalog(spark, small), read_table(spark, small, "feed_responses"), out,
                          run_ts=run_ts)


def test_merged_rows_are_made_once_when_ids_are_given(spark):
    made = spark.sparkContext.accumulator(0)

    def counted(name: str) -> str:
        made.add(1)
        return name

    rows = spark.createDataFrame([(1, "a"), (None, "b"), (None, "c")], "brand_id long, name string") \
        .withColumn("name", F.udf(counted, "string")("name")).withColumn("created_at", F.lit(None).cast("timestamp"))
    found = ingest.assign_ids(rows, rows.select("brand_id").where("brand_id = 1"), "brand_id", F.col("name"), dt.datetime(2026, 1, 1))
    assert sorted((r["brand_id"], r["name"]) for r in found.collect()) == [(1, "a"), (2, "b"), (3, "c")]
    assert made.value == 3
