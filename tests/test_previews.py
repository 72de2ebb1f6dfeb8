"""Hand-written cases for previews of changes and the JSON export of product details."""

from __future__ import annotations

import datetime as dt
import json

from catalogforge import jobs
from catalogforge.plans import ingest
from catalogforge.sources.tables import load_catalog, read_table


def test_a_preview_lists_changed_fields_as_text(spark, small):
    catalog = load_catalog(spark, small)
    stored = spark.createDataFrame(
        [(1, 10, "old", None, "1.50"), (2, 20, "same", "x", None), (3, None, "free", None, None)],
        "product_id long, source_id long, name string, catalog_id string, price string")
    products = catalog.products.limit(0).unionByName(
        stored.withColumn("price", stored.price.cast("decimal(12,2)")), allowMissingColumns=True)
    body = ("<r><resultados><ficha idcatalogo='7'><id>10</id><nombre>new</nombre><referencias><referencia>"
            "<pvp>2,5</pvp></referencia></referencias></ficha><ficha><id>20</id><nombre>same</nombre></ficha>"
            "<ficha><id>30</id><nombre>other</nombre></ficha></resultados></r>")
    feed = spark.createDataFrame([(1, "run", "terms", "t", 200, body, dt.datetime(2024, 1, 1))],
                                 read_table(spark, small, "feed_responses").schema)
    catalog = catalog.replace(products=products)
    got = {tuple(r) for r in ingest.preview_ingest(catalog, ingest.parse_feed(feed)).collect()}
    assert got == {(1, 10, "name", "old", "new"), (1, 10, "price", "1.50", "2.50"), (1, 10, "catalog_id", None, "7")}
    assert ingest.preview_counts(catalog, feed) == {"new": 1, "changed": 1}


def test_a_refresh_summary_is_the_report_of_a_refresh(spark, small):
    row = jobs.refresh_summary(spark, small, "  ferrolux ").first()
    assert row["brand"] == "ferrolux"
    assert row["written"] == jobs.refresh_brand(spark, small).count()
    assert row["fetched"] >= row["written"]
