"""Ingest: landed feed responses to a merged catalog snapshot.

The feed is parsed once; the accepted records are stored in the shared checkpoint
folder and every merge reads the columns it needs from that copy. Each table is one keyed aggregate (see ``operators.merge``), ids of
new rows follow their first sighting, and all tables are written as a new
snapshot next to a quarantine table and an ingest log. The snapshot that was read
is never touched.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogforge.functions.text import blank_to_null
from catalogforge.operators import merge as mg
from catalogforge.operators import records as rec
from catalogforge.operators.ranking import global_rank
from catalogforge.operators.search import search_view
from catalogforge.operators.search_index import update_index
from catalogforge.sources import feed
from catalogforge.sources.staging import staged
from catalogforge.sources.tables import Catalog, read_table, save_catalog, save_table


@dataclass(frozen=True)
class FeedParts:
    """Everything the merges need from one parse of the feed."""

    records: DataFrame        # accepted records, nested
    rejects: DataFrame        # quarantined responses and records, with a reason
    fed: DataFrame            # product columns of each record
    runs: DataFrame           # (run_id, items): accepted records of every crawl run, zero included


def parse_feed(responses: DataFrame, persist: bool = False) -> FeedParts:
    """Parse and split the feed once; with ``persist`` the parsed responses and the
    accepted records are stored, so that everything that follows reads these copies."""
    shredded = feed.shred_responses(feed.drop_replays(responses))
    if persist:
        shredded = staged(shredded, "parsed")
    records, rejects = feed.split_shredded(shredded)
    if persist:
        records = staged(records, "records")
    named = F.filter("fichas", lambda f: blank_to_null(F.get(f["nombre"], 0)).isNotNull())
    runs = shredded.groupBy("run_id").agg(
        F.sum(F.when(F.col("reason").isNull(), F.size(named)).otherwise(0)).alias("items"))
    return FeedParts(records=records, rejects=rejects, fed=mg.product_columns(records), runs=runs)


def merged_products(catalog: Catalog | None, parts: FeedParts) -> DataFrame:
    stored = None
    if catalog is not None:
        stored = mg.stored_products_named(catalog.products, catalog.brands, catalog.families)
    return mg.merge_products(stored, parts.fed)


def product_result(merged: DataFrame) -> DataFrame:
    """The public columns of merged products."""
    return merged.select(*mg.PRODUCT_COLUMNS[:-1], "is_new")


def assign_ids(merged: DataFrame, stored_ids: DataFrame | None, id_col: str,
               first: Column, run_ts: dt.datetime) -> DataFrame:
    """Give new rows ids above every stored id, increasing in first-seen order.

    ``first`` must be a total order over the new rows. Stored rows keep their id and
    creation time; new rows are stamped with ``run_ts``. Ids are dense within a run.
    """
    # Old and new rows both come from the merge, which is stored so that it runs once.
    merged = staged(merged, "merged")
    old = merged.where(F.col(id_col).isNotNull())
    new = merged.where(F.col(id_col).isNull()).withColumn("_first_key", first)
    ranked = global_rank(new, [F.col("_first_key")], "_rank")
    # The highest stored id is one number, read back to the driver.
    top = 0
    if stored_ids is not None:
        top = stored_ids.agg(F.max(id_col)).first()[0] or 0
    numbered = ranked.withColumn(id_col, (F.lit(top) + F.col("_rank")).cast("bigint")) \
        .withColumn("created_at", F.lit(run_ts).cast("timestamp")) \
        .drop("_rank", "_first_key")
    return old.unionByName(numbered)


def products_with_ids(catalog: Catalog | None, parts: FeedParts, run_ts: dt.datetime) -> DataFrame:
    merged = merged_products(catalog, parts)
    first = F.struct(F.col("first_seq"), F.col("first_pos"))
    return assign_ids(merged, catalog.products if catalog else None, "product_id", first, run_ts)


def merge_brands(catalog: Catalog | None, parts: FeedParts) -> DataFrame:
    return mg.merge_brands(catalog.brands if catalog else None,
                           parts.fed.select("response_seq", "record_pos", "brand", "logo_url"))


def merge_families(catalog: Catalog | None, parts: FeedParts) -> DataFrame:
    return mg.merge_families(catalog.families if catalog else None,
                             parts.fed.select("response_seq", "record_pos", "family_parent",
                                              "family_leaf"))


def merge_categories(catalog: Catalog | None, parts: FeedParts) -> DataFrame:
    return mg.merge_categories(catalog.categories if catalog else None,
                               rec.feed_category_paths(parts.records))


def link_categories(catalog: Catalog | None, parts: FeedParts) -> DataFrame:
    if catalog is None:
        return mg.link_categories(None, None, None, parts.records)
    return mg.link_categories(catalog.links, catalog.products, catalog.categories, parts.records)


def merge_images(catalog: Catalog | None, parts: FeedParts) -> DataFrame:
    return mg.merge_images(catalog.images if catalog else None, catalog.products if catalog else None,
                           parts.records)


def merge_product_eans(catalog: Catalog | None, parts: FeedParts) -> DataFrame:
    return mg.merge_product_eans(catalog.eans if catalog else None,
                                 catalog.products if catalog else None, parts.records)


def _ids_by_first(merged: DataFrame, stored: DataFrame | None, id_col: str,
                  run_ts: dt.datetime) -> DataFrame:
    return assign_ids(merged.drop("is_new"), stored, id_col, F.col("_first"), run_ts).drop("_first")


def preview_changes(before: DataFrame, after: DataFrame, key: str, fields: tuple[str, ...]) -> DataFrame:
    """One row per row of ``before`` and field whose value differs in ``after``, both as text.

    ``after`` has at most one row per ``key``. Rows without a counterpart are not listed.
    """
    new = after.select(key, F.struct(*fields).alias("_new"))
    compared = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("before"),
                                  F.col(f"_new.{f}").cast("string").alias("after")) for f in fields])
    changed = F.filter(compared, lambda c: ~c["before"].eqNullSafe(c["after"]))
    return before.join(new, key).select("product_id", key, F.inline(changed))


def preview_ingest(catalog: Catalog, parts: FeedParts) -> DataFrame:
    """The values of stored products that an ingest of the feed would change.

    Products without a source id never change. Nothing is written.
    """
    stored = mg.stored_products_named(catalog.products, catalog.brands, catalog.families)
    return preview_changes(stored, merged_products(catalog, parts).where("source_id IS NOT NULL AND NOT is_new"),
                           "source_id", ("name", *mg.PRODUCT_FIELDS))


def preview_counts(catalog: Catalog, responses: DataFrame) -> dict:
    """How many products an ingest would add and how many stored ones it would change."""
    parts = parse_feed(responses, persist=True)
    return {"new": merged_products(catalog, parts).where("is_new").count(),
            "changed": preview_ingest(catalog, parts).select("product_id").distinct().count()}


def ingest_catalog(catalog: Catalog | None, parts: FeedParts,
                   run_ts: dt.datetime) -> tuple[Catalog, DataFrame]:
    """Merge the parsed feed into ``catalog`` (None for a rebuild from scratch).

    Returns the new catalog and the merged products with their public columns.
    """
    products = staged(products_with_ids(catalog, parts, run_ts), "products")

    brands = _ids_by_first(merge_brands(catalog, parts), catalog.brands if catalog else None,
                           "brand_id", run_ts)
    families_named = _ids_by_first(merge_families(catalog, parts),
                                   catalog.families if catalog else None, "family_id", run_ts)
    parent_ids = families_named.select(F.col("name").alias("parent_name"),
                                       F.col("family_id").alias("parent_id"))
    families = families_named.join(parent_ids, "parent_name", "left").select(
        "family_id", "name", "parent_id", "created_at")
    cats_named = _ids_by_first(merge_categories(catalog, parts),
                               catalog.categories if catalog else None, "category_id", run_ts)
    cat_parents = cats_named.select(F.col("aecoc_code").alias("parent_code"),
                                    F.col("category_id").alias("parent_id"))
    categories = cats_named.join(cat_parents, "parent_code", "left").select(
        "category_id", F.col("aecoc_code").alias("aecoc_id"), "name", "parent_id", "level",
        "created_at")

    brand_ids = brands.select(F.col("name").alias("brand"), "brand_id")
    family_ids = families.select(F.col("name").alias("family"), "family_id")
    stored_products = (products.join(brand_ids, "brand", "left").join(family_ids, "family", "left")
                       .select("product_id", "source_id", "name", "description", "brand_id",
                               "family_id", "ean", F.lit(None).cast("string").alias("sku"), "price",
                               "thumb_url", "image_url", "supplier_name", "supplier_cif",
                               "relevance", "catalog_id", "created_at"))
    if catalog is not None:
        # Keep the stored sku, which the feed does not carry.
        skus = catalog.products.select("product_id", F.col("sku").alias("_sku"))
        stored_products = stored_products.join(skus, "product_id", "left") \
            .withColumn("sku", F.col("_sku")).drop("_sku")

    by_source = products.where(F.col("source_id").isNotNull()).select("source_id", "product_id")
    category_ids = categories.select(F.col("aecoc_id").alias("aecoc_code"), "category_id")
    images = merge_images(catalog, parts).join(by_source, "source_id").select(
        "product_id", "url", "is_primary")
    eans = merge_product_eans(catalog, parts).join(by_source, "source_id").select(
        "product_id", "ean", "packaging_type", "quantity", "is_primary")
    links = link_categories(catalog, parts).join(by_source, "source_id").join(
        category_ids, "aecoc_code").select("product_id", "category_id")
    # Child rows of products without a source id are carried over as stored.
    if catalog is not None:
        keyless = catalog.products.where(F.col("source_id").isNull()).select("product_id")
        images = images.unionByName(catalog.images.join(keyless, "product_id", "left_semi")
                                    .select("product_id", "url", "is_primary"))
        eans = eans.unionByName(catalog.eans.join(keyless, "product_id", "left_semi")
                                .select("product_id", "ean", "packaging_type", "quantity", "is_primary"))
        links = links.unionByName(catalog.links.join(keyless, "product_id", "left_semi")
                                  .select("product_id", "category_id"))
    references = catalog.references if catalog is not None else \
        parts.records.sparkSession.createDataFrame(
            [], "reference_row_id bigint, product_id bigint, reference_code string, "
                "reference_type string, supplier_name string, is_primary boolean, created_at timestamp")

    new_catalog = Catalog(
        products=stored_products,
        brands=brands.select("brand_id", "name", "source_id", "logo_url", "created_at"),
        families=families, categories=categories,
        images=_with_row_ids(images, catalog and catalog.images, "image_id", "url", run_ts),
        eans=_with_row_ids(eans, catalog and catalog.eans, "ean_row_id", "ean", run_ts),
        references=references,
        links=_with_row_ids(links, catalog and catalog.links, "link_id", "category_id", run_ts),
    )
    return new_catalog, product_result(products)


def _with_row_ids(rows: DataFrame, stored: DataFrame | None, id_col: str, value: str,
                  run_ts: dt.datetime) -> DataFrame:
    """Give child rows, one per product and ``value``, their ids and creation times.

    Stored rows keep both (the oldest of repeated ones); new rows get higher ids, in the
    order in which their products were first seen, then by value.
    """
    rows = rows.dropDuplicates(["product_id", value])
    if stored is None:
        known = rows.withColumns({id_col: F.lit(None).cast("bigint"), "created_at": F.lit(None).cast("timestamp")})
    else:
        oldest = stored.groupBy("product_id", value).agg(
            F.min(id_col).alias(id_col), F.min_by("created_at", id_col).alias("created_at"))
        known = rows.join(oldest, ["product_id", value], "left")
    return assign_ids(known, stored, id_col, F.struct("product_id", value), run_ts)


def run_ingest(catalog: Catalog | None, responses: DataFrame, out_dir: str, source: str = "feed",
               run_ts: dt.datetime | None = None, log: DataFrame | None = None,
               index_root: str | None = None) -> dict:
    """Ingest and write the new snapshot, its quarantine and the ingest log to ``out_dir``.

    The log gets a row for every crawl run: its source, the records written, and when
    loading began and ended. Rows of ``log``, that of the snapshot before, are kept. The
    search index under ``index_root``, if given, follows the new snapshot.
    """
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    parts = parse_feed(responses, persist=True)
    new_catalog, _ = ingest_catalog(catalog, parts, run_ts or started)
    save_catalog(new_catalog, out_dir)
    save_table(parts.rejects, out_dir, "feed_rejects")
    if index_root:
        products, brands = (read_table(parts.rejects.sparkSession, out_dir, t) for t in ("cat_products", "cat_brands"))
        update_index(search_view(products, brands), index_root)
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = parts.runs.select("run_id", F.lit(source).alias("source"), "items",
                             F.lit(started).cast("timestamp").alias("started_at"),
                             F.lit(finished).cast("timestamp").alias("finished_at"))
    save_table(rows if log is None else log.unionByName(rows), out_dir, "ingest_log")
    return {"snapshot": out_dir, "started_at": started, "finished_at": finished}
