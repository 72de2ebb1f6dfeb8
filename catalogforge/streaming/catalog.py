"""Continuous ingest of the whole catalog: every table follows the responses as they land.

Merging is associative. A table's state holds, for each key, every value together with the
arrival order it had; merging keeps the value with the greatest order. So it does not matter
how responses are cut into micro-batches, in which order these come or whether one is replayed.

A state lies in buckets of its keys. A micro-batch reads, merges and writes only the buckets
that its own keys fall into; a manifest in the batch's folder says where every bucket of every
table lies, older folders included. The batch counts once its folder is in the commit log, so
all tables change together. Folders that the newest manifest names must be kept.

Snapshots hold natural keys (names, codes, source ids). Row ids are given when a snapshot is
loaded into the stored catalog, as they would otherwise depend on the cut into batches.
"""

from __future__ import annotations

import json
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from catalogforge.operators import merge as mg
from catalogforge.operators import records as rec
from catalogforge.plans import ingest
from catalogforge.sources.tables import Catalog
from catalogforge.streaming import commits

MANIFEST = "tbl string, buckets int, columns string, bucket int, path string"


class Rule(NamedTuple):
    """How the rows of one key merge into one."""

    key: tuple[str, ...]
    latest: tuple[str, ...] = ()    # the newest row's value, NULL or not
    known: tuple[str, ...] = ()     # the newest value that is not NULL
    greatest: tuple[str, ...] = ()  # the greatest value; for flags: true once true


RULES = {
    "products": Rule(("source_id", "keyless_id", "_own"), ("name",), mg.PRODUCT_FIELDS, ("product_id",)),
    "brands": Rule(("name",), (), ("logo_url",)),
    "families": Rule(("name",), (), ("parent_name",)),
    "categories": Rule(("aecoc_code",), ("name", "level"), ("parent_code",)),
    "images": Rule(("source_id", "url"), (), (), ("_chosen", "listed")),
    "eans": Rule(("source_id", "ean"), (), ("packaging_type", "quantity"), ("_chosen", "fed", "listed", "is_primary")),
    "links": Rule(("source_id", "aecoc_code")),
}


def sightings(catalog: Catalog | None, parts: ingest.FeedParts) -> dict[str, DataFrame]:
    """The rows that each table's merge takes from the feed, and from ``catalog`` if given."""
    stored = catalog and mg.stored_products_named(catalog.products, catalog.brands, catalog.families)
    products = catalog and catalog.products
    return {
        "products": mg.product_sightings(stored, parts.fed).withColumn(
            "keyless_id", F.when(F.col("source_id").isNull(), F.col("product_id"))),
        "brands": mg.brand_sightings(catalog and catalog.brands, parts.fed),
        "families": mg.family_sightings(catalog and catalog.families, parts.fed),
        "categories": mg.category_sightings(catalog and catalog.categories, rec.feed_category_paths(parts.records)),
        "images": mg.image_sightings(catalog and catalog.images, products, parts.records),
        "eans": mg.ean_sightings(catalog and catalog.eans, products, parts.records),
        "links": ingest.link_categories(catalog, parts),
    }


def as_state(rows: DataFrame, rule: Rule) -> DataFrame:
    """``rows`` in the form of a state, not merged yet: each value with the order it had."""

    def dated(name: str) -> Column:
        return F.struct(F.col("_ord").alias("at"), F.col(name).alias("value"))

    return rows.select(
        *rule.key, *[dated(c).alias(c) for c in rule.latest],
        *[F.when(F.col(c).isNotNull(), dated(c)).alias(c) for c in rule.known], *rule.greatest)


def merge_states(rows: DataFrame, rule: Rule) -> DataFrame:
    """One row per key. Rows of a frequent key are combined before the shuffle."""
    values = [F.max(c).alias(c) for c in (*rule.latest, *rule.known, *rule.greatest)]
    return rows.groupBy(*rule.key).agg(*values) if values else rows.distinct()


def bucket_of(rule: Rule, buckets: int) -> Column:
    return F.pmod(F.xxhash64(*rule.key), F.lit(buckets)).cast("int").alias("bucket")


def read_manifest(spark: SparkSession, root: str, before: int | None = None) -> list[Row]:
    """Where the newest snapshot's buckets lie: one row for each, and one for each table's columns."""
    latest = commits.latest_folder(spark, root, before)
    return [] if latest is None else spark.read.schema(MANIFEST).parquet(f"{latest[1]}/manifest").collect()


def read_state(spark: SparkSession, manifest: list[Row], table: str, only: set[int] | None = None) -> DataFrame:
    """A table's state from all of its buckets, or from those in ``only``."""
    entries = [e for e in manifest if e["tbl"] == table]
    schema = next(StructType.fromJson(json.loads(e["columns"])) for e in entries if e["columns"])
    paths = [e["path"] for e in entries if e["path"] and (only is None or e["bucket"] in only)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def run_batch(batch: DataFrame, batch_id: int, root: str, catalog: Catalog | None, buckets: int) -> str:
    """Merge one micro-batch into the snapshot before it; write and commit the buckets that change."""
    spark = batch.sparkSession
    before = read_manifest(spark, root, before=batch_id)
    buckets = before[0]["buckets"] if before else buckets
    parts = ingest.parse_feed(batch, persist=True)
    # The stored catalog enters once, with the first batch.
    fresh = {t: as_state(rows, RULES[t]) for t, rows in sightings(None if before else catalog, parts).items()}
    hit = reduce(DataFrame.union, [rows.select(F.lit(t).alias("tbl"), bucket_of(RULES[t], buckets)).distinct()
                                   for t, rows in fresh.items()])
    touched = {t: set() for t in RULES}
    for row in hit.collect():  # at most one row per table and bucket
        touched[row["tbl"]].add(row["bucket"])

    folder = commits.new_folder(root, batch_id)
    manifest = [tuple(e) for e in before if e["columns"] or e["bucket"] not in touched[e["tbl"]]]
    for table, rows in fresh.items():
        if not before:
            manifest.append((table, buckets, rows.schema.json(), None, None))
        if not touched[table]:
            continue
        rule = RULES[table]
        if before:
            rows = read_state(spark, before, table, touched[table]).unionByName(rows)
        merge_states(rows, rule).withColumn("bucket", bucket_of(rule, buckets)).repartition("bucket") \
            .write.partitionBy("bucket").parquet(f"{folder}/{table}")
        manifest += [(table, buckets, None, b, f"{folder}/{table}/bucket={b}") for b in sorted(touched[table])]
    parts.rejects.write.parquet(f"{folder}/rejects")
    spark.createDataFrame(manifest, MANIFEST).write.parquet(f"{folder}/manifest")
    commits.commit(spark, root, batch_id, folder)
    return folder


def start_catalog_stream(spark: SparkSession, landing: str, root: str, checkpoint: str, schema: StructType,
                         catalog: Catalog | None = None, buckets: int = 64, trigger: str | None = None,
                         max_files_per_trigger: int | None = None, recursive: bool = False) -> StreamingQuery:
    """Start merging responses that land in ``landing`` into snapshots under ``root``.

    ``trigger`` None runs until caught up; an interval such as '1 minute' runs periodically.
    Choose ``buckets`` so that one bucket of the largest table fits a task; the number is
    fixed by the first batch. ``recursive`` also reads files in sub-folders.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", str(recursive).lower())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(landing).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: run_batch(batch, batch_id, root, catalog, buckets))
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()


def latest_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the newest snapshot, with the columns that the merges of ``operators.merge`` give."""
    manifest = read_manifest(spark, root)
    if not manifest:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    tables = {t: read_state(spark, manifest, t).withColumns({c: F.col(c)["value"] for c in (*r.latest, *r.known)})
              for t, r in RULES.items()}
    products = tables["products"].select("source_id", "name", *mg.PRODUCT_FIELDS, F.isnull("product_id").alias("is_new"))
    return tables | {"products": products, "images": mg.finish_images(tables["images"]),
                     "eans": mg.finish_eans(tables["eans"])}
