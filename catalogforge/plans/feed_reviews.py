"""Reviews of the whole feed history: price changes, products that look alike and products that are gone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogforge.functions.text import blank_to_null
from catalogforge.operators import records as rec
from catalogforge.operators.components import connected_components
from catalogforge.sources import feed
from catalogforge.sources.staging import staged


def price_history(records: DataFrame) -> DataFrame:
    """One row per product and unbroken stretch of equal prices, in order of fetching.

    Late arrivals take their true place in time. Records without an id or a price are
    skipped; a price that returns after another one starts a new row.
    """
    source_id, _ = rec.source_id_and_via(F.col("id"), F.col("catalog_id"))
    price = rec.parse_decimal(F.get("variants", 0)["pvp"])
    in_time = Window.partitionBy("source_id").orderBy("fetched_at", "response_seq", "record_pos")
    sightings = records.select(source_id.alias("source_id"), price.alias("price"),
                               "fetched_at", "response_seq", "record_pos").where(
        "source_id IS NOT NULL AND price IS NOT NULL")
    changed = F.col("price") != F.lag("price").over(in_time)
    periods = sightings.withColumn("_new", F.coalesce(changed, F.lit(True)).cast("int")) \
        .withColumn("version", F.sum("_new").over(in_time).cast("int")) \
        .groupBy("source_id", "version").agg(
            F.first("price").alias("price"), F.min("fetched_at").alias("valid_from"), F.count("*").alias("sightings"))
    following = Window.partitionBy("source_id").orderBy("version")
    return periods.select("source_id", "version", "price", "valid_from",
                          F.lead("valid_from").over(following).alias("valid_to"), "sightings")


def group_duplicates(records: DataFrame) -> DataFrame:
    """Products under different source ids that share barcodes, directly or through others.

    Each barcode links its products to the one with the lowest id, so a barcode that many
    products carry gives one link for each of them.
    """
    source_id, _ = rec.source_id_and_via(F.col("id"), F.col("catalog_id"))
    coded = records.select(source_id.alias("source_id"), F.explode(rec.mined_codes()).alias("code")) \
        .where("source_id IS NOT NULL").distinct()
    lowest = coded.groupBy("code").agg(F.min("source_id").alias("lowest"))
    groups = connected_components(coded.join(lowest, "code").select(
        F.col("source_id").alias("a"), F.col("lowest").alias("b")))
    sizes = groups.groupBy("component").agg(F.count("*").alias("products"))
    return groups.join(sizes, "component").select(
        F.col("id").alias("source_id"), F.col("component").alias("group_id"), "products")


def vanished_products(responses: DataFrame, products: DataFrame) -> DataFrame:
    """Products that some search key once returned and none returns now.

    What a key returns now is its latest accepted response, even one without records; a
    failed fetch says nothing. ``last_seen`` is when a product was last returned, ``keys``
    how many keys ever did, and ``stored`` whether the catalog still has it.
    """
    named = F.filter("fichas", lambda f: blank_to_null(F.get(f["nombre"], 0)).isNotNull())
    ids = F.transform(named, lambda f: rec.source_id_and_via(F.get(f["id"], 0), f["_idcatalogo"])[0])
    # Every accepted response gives a row without an id too, so that empty ones count as the latest.
    listed = F.transform(F.array_append(ids, F.lit(None).cast("bigint")),
                         lambda i: F.struct(i.alias("source_id"), F.lit(True).alias("accepted")))
    key = ["strategy", "term"]
    seen = staged(feed.shred_responses(feed.drop_replays(responses))
                  .select(*key, F.struct("fetched_at", "response_seq").alias("at"), F.explode_outer(listed).alias("r"))
                  .where("r.accepted").select(*key, "at", "r.source_id").distinct(), "seen")
    latest = seen.groupBy(*key).agg(F.max("at").alias("latest"))
    gone = seen.where("source_id IS NOT NULL").join(latest, key).groupBy("source_id").agg(
        F.max(F.col("at") == F.col("latest")).alias("current"), F.max("at.fetched_at").alias("last_seen"),
        F.count_distinct(*key).alias("keys")).where("NOT current")
    stored = products.select("source_id").distinct().withColumn("stored", F.lit(True))
    return gone.join(stored, "source_id", "left").select(
        "source_id", "last_seen", "keys", F.coalesce("stored", F.lit(False)).alias("stored"))
