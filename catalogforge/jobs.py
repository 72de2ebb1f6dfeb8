"""Runnable catalog jobs: each reads its tables under ``base`` and returns a DataFrame.

Every function here has the signature ``(spark, base, **params)``; ``base`` is the
folder holding one ``<table>.parquet`` dataset per table. The functions only wire
tables to the library operators; all the work is in the operator modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogforge.functions import barcodes as bc
from catalogforge.functions import text as tx
from catalogforge.operators import records as rec
from catalogforge.operators import views
from catalogforge.plans import reports
from catalogforge.sources import feed
from catalogforge.sources.staging import new_folder, staged
from catalogforge.sources.tables import load_catalog, read_table, stream_path


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_responses")


# --- barcodes of stored products ------------------------------------------------------

def validate_gtins(spark: SparkSession, base: str) -> DataFrame:
    p = read_table(spark, base, "cat_products").where(F.col("ean").isNotNull())
    return p.select("product_id", "ean", F.length("ean").cast("int").alias("length"),
                    bc.is_valid_gtin("ean").alias("is_valid"))


def normalize_barcodes_lenient(spark: SparkSession, base: str) -> DataFrame:
    p = read_table(spark, base, "cat_products").where(F.col("ean").isNotNull())
    return p.select("product_id", "ean", bc.normalize_lenient("ean").alias("clean"))


def normalize_barcodes_strict(spark: SparkSession, base: str) -> DataFrame:
    p = read_table(spark, base, "cat_products").where(F.col("ean").isNotNull())
    return p.select("product_id", "ean", bc.normalize_strict("ean").alias("clean"))


def canonical_eans(spark: SparkSession, base: str) -> DataFrame:
    e = read_table(spark, base, "cat_eans")
    return e.select("ean_row_id", "ean", bc.canonical_ean("ean").alias("canonical"))


def count_missing_barcodes(spark: SparkSession, base: str) -> DataFrame:
    return reports.count_missing_barcodes(read_table(spark, base, "cat_products"))


# --- feed records -----------------------------------------------------------------

def parse_feed_records(spark: SparkSession, base: str) -> DataFrame:
    return feed.parse_feed_records(_feed(spark, base))


def split_rejects(spark: SparkSession, base: str) -> DataFrame:
    return feed.reject_table(_feed(spark, base))


def resolve_source_ids(spark: SparkSession, base: str) -> DataFrame:
    return rec.resolve_source_ids(feed.accepted_records(_feed(spark, base)))


def feed_variants(spark: SparkSession, base: str) -> DataFrame:
    return rec.feed_variants(feed.parse_records(_feed(spark, base)))


def feed_images(spark: SparkSession, base: str) -> DataFrame:
    return rec.feed_images(feed.accepted_records(_feed(spark, base)))


def feed_category_paths(spark: SparkSession, base: str) -> DataFrame:
    return rec.feed_category_paths(feed.accepted_records(_feed(spark, base)))


def classify_packaging(spark: SparkSession, base: str) -> DataFrame:
    return rec.classify_packaging(rec.feed_variants(feed.parse_records(_feed(spark, base))))


def parse_decimals(spark: SparkSession, base: str) -> DataFrame:
    return rec.parse_prices(rec.feed_variants(feed.parse_records(_feed(spark, base))))


def mine_gtins(spark: SparkSession, base: str) -> DataFrame:
    return rec.mine_gtins(feed.parse_records(_feed(spark, base)))


def tidy_whitespace(spark: SparkSession, base: str) -> DataFrame:
    return rec.tidy_descriptions(feed.parse_records(_feed(spark, base)))


# --- text of stored products ------------------------------------------------------

def normalize_unicode(spark: SparkSession, base: str) -> DataFrame:
    p = read_table(spark, base, "cat_products")
    return p.select("product_id", "name", tx.normalize_unicode("name").alias("clean"))


def decode_entities(spark: SparkSession, base: str) -> DataFrame:
    p = read_table(spark, base, "cat_products")
    return p.select("product_id", tx.decode_entities("name").alias("name_out"),
                    tx.decode_entities("description").alias("description_out"))


def decode_escapes(spark: SparkSession, base: str) -> DataFrame:
    p = read_table(spark, base, "cat_products")
    return p.select("product_id", tx.decode_escapes("name").alias("name_out"),
                    tx.decode_escapes("description").alias("description_out"))


def fix_mojibake(spark: SparkSession, base: str) -> DataFrame:
    p = read_table(spark, base, "cat_products")
    return p.select("product_id", tx.fix_mojibake("name").alias("name_out"),
                    tx.fix_mojibake("description").alias("description_out"))


def damaged_text(spark: SparkSession, base: str) -> DataFrame:
    p = read_table(spark, base, "cat_products")
    reason = tx.damage_reason("name", "description")
    return p.select("product_id", reason.alias("reason")).where(F.col("reason").isNotNull())


# --- views and reports --------------------------------------------------------------

def product_view(spark: SparkSession, base: str) -> DataFrame:
    return views.product_view(load_catalog(spark, base)).select(*views.PRODUCT_VIEW_COLUMNS)


def products_complete(spark: SparkSession, base: str) -> DataFrame:
    return views.products_complete(load_catalog(spark, base))


def product_details(spark: SparkSession, base: str) -> DataFrame:
    return views.product_details(load_catalog(spark, base))


def product_details_json(spark: SparkSession, base: str) -> DataFrame:
    return views.product_details_json(load_catalog(spark, base))


def add_links(spark: SparkSession, base: str, page_base: str = views.DEFAULT_PAGE_BASE,
              search_base: str = views.DEFAULT_SEARCH_BASE) -> DataFrame:
    return views.add_links(load_catalog(spark, base), page_base, search_base)


def lookup_products(spark: SparkSession, base: str) -> DataFrame:
    terms = _feed(spark, base).where(F.col("strategy") == "ean").select("term")
    return views.lookup_products(read_table(spark, base, "cat_products"), terms)


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.table_counts(load_catalog(spark, base))


def top_suppliers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return reports.top_suppliers(read_table(spark, base, "cat_products"), k)


def top_brands(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return reports.top_brands(load_catalog(spark, base), k)


def relevance_bands(spark: SparkSession, base: str) -> DataFrame:
    return reports.relevance_bands(read_table(spark, base, "cat_products"))


def root_categories(spark: SparkSession, base: str, limit: int = 50) -> DataFrame:
    return reports.root_categories(load_catalog(spark, base), limit)


def child_categories(spark: SparkSession, base: str, limit: int = 50) -> DataFrame:
    return reports.child_categories(load_catalog(spark, base), limit)


def brand_coverage(spark: SparkSession, base: str) -> DataFrame:
    return reports.brand_coverage(load_catalog(spark, base), _feed(spark, base))


def recent_products(spark: SparkSession, base: str, limit: int = 20) -> DataFrame:
    return reports.recent_products(load_catalog(spark, base), limit)


def brand_list(spark: SparkSession, base: str) -> DataFrame:
    return reports.brand_list(read_table(spark, base, "cat_brands"))


def latest_events(spark: SparkSession, base: str, limit: int = 50) -> DataFrame:
    return reports.latest_events(read_table(spark, base, "ingest_events"), limit)


def ingest_progress(spark: SparkSession, base: str) -> DataFrame:
    return reports.ingest_progress(load_catalog(spark, base), read_table(spark, base, "ingest_events"))


# --- merges and ingest ------------------------------------------------------------

def _catalog_and_parts(spark: SparkSession, base: str, with_catalog: bool = True):
    from catalogforge.plans import ingest

    catalog = load_catalog(spark, base) if with_catalog else None
    return catalog, ingest.parse_feed(_feed(spark, base))


def ingest_feed(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.plans import ingest

    catalog, parts = _catalog_and_parts(spark, base)
    return ingest.product_result(ingest.merged_products(catalog, parts))


def preview_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The values of stored products that ``ingest_feed`` would change."""
    from catalogforge.plans import ingest

    return ingest.preview_ingest(*_catalog_and_parts(spark, base))


def reconcile_catalog(spark: SparkSession, base: str) -> DataFrame:
    """What replacing the stored catalog by one rebuilt from the feed history would change."""
    from catalogforge.plans import comparison, ingest

    return comparison.reconcile_catalog(load_catalog(spark, base), ingest.parse_feed(_feed(spark, base), persist=True))


def ingest_log(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the feed into a new snapshot and return the log written with it."""
    from catalogforge.plans import ingest

    out = new_folder(spark, "snapshot")
    ingest.run_ingest(load_catalog(spark, base), _feed(spark, base), out)
    return read_table(spark, out, "ingest_log")


def rebuild_catalog(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.plans import ingest

    _, parts = _catalog_and_parts(spark, base, with_catalog=False)
    return ingest.product_result(ingest.merged_products(None, parts))


def assign_ids(spark: SparkSession, base: str, run_ts=None) -> DataFrame:
    import datetime as dt

    from catalogforge.plans import ingest

    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    catalog, parts = _catalog_and_parts(spark, base)
    products = ingest.products_with_ids(catalog, parts, run_ts)
    return products.select("product_id", "source_id", F.col("first_seq").cast("bigint"),
                           F.col("first_pos").cast("int"), "created_at")


def merge_brands(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.plans import ingest

    catalog, parts = _catalog_and_parts(spark, base)
    return ingest.merge_brands(catalog, parts).select("name", "logo_url", "source_id", "is_new")


def merge_families(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.plans import ingest

    catalog, parts = _catalog_and_parts(spark, base)
    return ingest.merge_families(catalog, parts).select("name", "parent_name", "is_new")


def merge_categories(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.plans import ingest

    catalog, parts = _catalog_and_parts(spark, base)
    return ingest.merge_categories(catalog, parts).select("aecoc_code", "name", "level",
                                                          "parent_code", "is_new")


def link_categories(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.plans import ingest

    catalog, parts = _catalog_and_parts(spark, base)
    return ingest.link_categories(catalog, parts)


def merge_images(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.plans import ingest

    catalog, parts = _catalog_and_parts(spark, base)
    return ingest.merge_images(catalog, parts)


def merge_product_eans(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.plans import ingest

    catalog, parts = _catalog_and_parts(spark, base)
    return ingest.merge_product_eans(catalog, parts)


# --- search -------------------------------------------------------------------------

def _search_inputs(spark: SparkSession, base: str):
    return (read_table(spark, base, "search_requests"), read_table(spark, base, "cat_products"),
            read_table(spark, base, "cat_brands"), read_table(spark, base, "cat_families"))


def _index(spark: SparkSession, root: str | None):
    """The stored index under ``root`` for searches to read; without one they look at the texts themselves."""
    from catalogforge.operators import search_index

    return search_index.open_index(spark, root) if root else None


def match_substring(spark: SparkSession, base: str, index_root: str | None = None) -> DataFrame:
    from catalogforge.operators import search

    req, prod, brands, _ = _search_inputs(spark, base)
    return search.match_substring(req, prod, brands, _index(spark, index_root))


def score_similarity(spark: SparkSession, base: str, index_root: str | None = None) -> DataFrame:
    from catalogforge.operators import search

    req, prod, brands, _ = _search_inputs(spark, base)
    return search.score_similarity(req, prod, brands, _index(spark, index_root))


def trigram_postings(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.operators import search

    _, prod, brands, _ = _search_inputs(spark, base)
    return search.ngram_postings(search.search_view(prod, brands), 3)


def update_search_index(spark: SparkSession, base: str, index_root: str | None = None) -> DataFrame:
    """Ingest the feed and bring the stored index along; how many products hold each run of three characters.

    The index under ``index_root`` (a new one by default) is first brought in step with the
    stored products. New products have no lasting ids yet, so products show their source id.
    """
    import datetime as dt

    from catalogforge.operators import search, search_index
    from catalogforge.plans import ingest

    root = index_root or new_folder(spark, "search-index")
    catalog, parts = load_catalog(spark, base), ingest.parse_feed(_feed(spark, base), persist=True)
    search_index.update_index(search.search_view(catalog.products, catalog.brands), root)
    merged = staged(ingest.products_with_ids(catalog, parts, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)), "merged")
    index = search_index.update_index(merged, root)
    # The source ids join the small table of products, so the postings are joined once.
    named = index.products.join(merged.select("product_id", "source_id"), "product_id")
    live = index._replace(products=named).live().where(F.length("gram") == 3).select("gram", "field", "source_id")
    # The merge leaves one product per source id; only products without one share rows.
    return live.where("source_id IS NOT NULL").withColumn("products", F.lit(1).cast("bigint")).unionByName(
        live.where("source_id IS NULL").groupBy("gram", "field", "source_id").agg(F.count("*").alias("products")))


def search_fuzzy(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Products that resemble each search request, misspelt ones included."""
    from catalogforge.operators import fuzzy_search

    req, prod, brands, _ = _search_inputs(spark, base)
    return fuzzy_search.search_fuzzy(req, prod, brands, threshold)


def lexeme_postings(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.operators import search

    return search.lexeme_postings(read_table(spark, base, "cat_products"))


def match_fulltext(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.operators import search

    req, prod, _, _ = _search_inputs(spark, base)
    return search.match_fulltext(req, prod)


def search_batch(spark: SparkSession, base: str, limit: int = 30, index_root: str | None = None) -> DataFrame:
    from catalogforge.operators import search

    return search.search_batch(*_search_inputs(spark, base), limit=limit, index=_index(spark, index_root))


def search_counts(spark: SparkSession, base: str, limit: int = 30) -> DataFrame:
    """How many products the tiered search returns for each request, zero included."""
    from catalogforge.operators import search

    inputs = _search_inputs(spark, base)
    return search.returned_counts(search.search_batch(*inputs, limit=limit), inputs[0])


def search_ranked(spark: SparkSession, base: str, limit: int = 30, index_root: str | None = None) -> DataFrame:
    from catalogforge.operators import search

    return search.search_ranked(*_search_inputs(spark, base), limit=limit, index=_index(spark, index_root))


# --- barcode backfill -----------------------------------------------------------------

def harvest_barcodes(spark: SparkSession, base: str, mode: str = "lenient") -> DataFrame:
    from catalogforge.plans import backfill

    return backfill.harvest_barcodes(_feed(spark, base), mode)


def prefer_barcode(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.plans import backfill

    return backfill.prefer_barcode(backfill.harvest_barcodes(_feed(spark, base), "lenient"))


def missing_barcodes(spark: SparkSession, base: str, limit: int | None = None) -> DataFrame:
    from catalogforge.plans import backfill

    return backfill.missing_barcodes(read_table(spark, base, "cat_products"), limit)


def backfill_barcodes(spark: SparkSession, base: str, mode: str = "lenient") -> DataFrame:
    from catalogforge.plans import backfill

    out = backfill.backfill_outcomes(read_table(spark, base, "cat_products"), _feed(spark, base), mode)
    return out.select("product_id", "source_id", "outcome", "ean")


def backfill_summary(spark: SparkSession, base: str, limit: int | None = None) -> DataFrame:
    from catalogforge.plans import backfill

    out = backfill.backfill_outcomes(read_table(spark, base, "cat_products"), _feed(spark, base),
                                     "lenient", limit)
    return backfill.backfill_summary(out, limit)


# --- crawl planning ---------------------------------------------------------------------

def advance_cursors(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.plans import crawl

    return crawl.advance_cursors(read_table(spark, base, "ingest_events"))


def pending_keys(spark: SparkSession, base: str, batch_size: int = 50) -> DataFrame:
    from catalogforge.plans import crawl

    return crawl.pending_keys(read_table(spark, base, "ingest_events"), batch_size=batch_size)


def catalog_keys(spark: SparkSession, base: str, kind: str = "brands") -> DataFrame:
    from catalogforge.plans import crawl

    return crawl.catalog_keys(read_table(spark, base, "cat_brands"), read_table(spark, base, "cat_families"),
                              kind)


def ingest_summary(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.plans import crawl

    return crawl.ingest_summary(_feed(spark, base))


# --- maintenance ------------------------------------------------------------------------

def delete_brand_products(spark: SparkSession, base: str, names: list[str] | None = None) -> DataFrame:
    """Delete the products of the given brands; by default the brands searched by name."""
    from catalogforge.plans import maintenance

    if names is None:
        listed = maintenance.searched_brands(_feed(spark, base))
    else:
        listed = spark.createDataFrame([(n,) for n in names], "name string")
    counts, _ = maintenance.delete_brand_products(load_catalog(spark, base), listed)
    return counts


def audit_integrity(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.plans import maintenance

    return maintenance.audit_integrity(load_catalog(spark, base))


def repair_catalog_text(spark: SparkSession, base: str, scan_all: bool = False) -> DataFrame:
    from catalogforge.plans import maintenance

    return maintenance.repair_catalog_text(read_table(spark, base, "cat_products"), scan_all)


def resolve_brands(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.plans import maintenance

    names = maintenance.searched_brands(_feed(spark, base))
    return maintenance.resolve_brands(names, read_table(spark, base, "cat_brands"))


def refresh_brand(spark: SparkSession, base: str, brand: str = "Ferrolux") -> DataFrame:
    from catalogforge.plans import maintenance

    return maintenance.refresh_brand(load_catalog(spark, base), _feed(spark, base), brand).products


def refresh_summary(spark: SparkSession, base: str, brand: str = "Ferrolux") -> DataFrame:
    """How many products a refresh of the brand deletes, fetches and writes; nothing is written."""
    from catalogforge.plans import maintenance

    return maintenance.refresh_summary(load_catalog(spark, base), _feed(spark, base), brand)


def refresh_all_brands(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.plans import maintenance

    return maintenance.refresh_all_brands(load_catalog(spark, base), _feed(spark, base))


# --- legacy catalog ---------------------------------------------------------------------

def read_master_data(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.sources import legacy

    return legacy.read_master_data(read_table(spark, base, "legacy_documents"))


def read_product_pages(spark: SparkSession, base: str, max_pages: int = 100) -> DataFrame:
    from catalogforge.sources import legacy

    return legacy.read_product_pages(read_table(spark, base, "legacy_documents"), max_pages)


def ingest_legacy(spark: SparkSession, base: str, max_pages: int = 100) -> DataFrame:
    from catalogforge.sources import legacy

    products, _, _ = legacy.ingest_legacy(read_table(spark, base, "legacy_documents"), max_pages)
    return products


# --- reviews of the feed ------------------------------------------------------------------

def cursor_status(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.plans import crawl

    return crawl.cursor_status(crawl.advance_cursors(read_table(spark, base, "ingest_events")))


def price_history(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.plans import feed_reviews

    return feed_reviews.price_history(feed.accepted_records(_feed(spark, base)))


def group_duplicates(spark: SparkSession, base: str) -> DataFrame:
    from catalogforge.plans import feed_reviews

    return feed_reviews.group_duplicates(feed.accepted_records(_feed(spark, base)))


def vanished_products(spark: SparkSession, base: str) -> DataFrame:
    """Products that the feed used to return but no longer does."""
    from catalogforge.plans import feed_reviews

    return feed_reviews.vanished_products(_feed(spark, base), read_table(spark, base, "cat_products"))


def plan_recrawl(spark: SparkSession, base: str) -> DataFrame:
    """The few search keys that together return every product known from the feed."""
    from catalogforge.plans import recrawl

    return recrawl.plan_recrawl(_feed(spark, base))


def repair_summary(spark: SparkSession, base: str, scan_all: bool = False) -> DataFrame:
    from catalogforge.plans import maintenance

    return maintenance.repair_summary(read_table(spark, base, "cat_products"), scan_all)


# --- streams ------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    import uuid

    from catalogforge.session import scratch_path

    root = scratch_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")
    return f"{root}/out", f"{root}/checkpoint"


def progress_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the progress stream over the event log until caught up; return its table."""
    from catalogforge.streaming import progress

    out, ckpt = _stream_dirs(spark, "progress")
    schema = read_table(spark, base, "ingest_events").schema
    q = progress.start_progress_stream(spark, stream_path(base, "ingest_events"), out, ckpt, schema)
    q.awaitTermination()
    return progress.latest_progress(spark, out)


def ingest_feed_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the ingest stream over the landed responses until caught up; return the products."""
    from catalogforge.streaming import ingest as stream_ingest

    out, ckpt = _stream_dirs(spark, "ingest")
    schema = _feed(spark, base).schema
    q = stream_ingest.start_ingest_stream(
        spark, stream_path(base, "feed_responses"), out, ckpt, schema, load_catalog(spark, base))
    q.awaitTermination()
    return stream_ingest.latest_products(spark, out)


def ingest_catalog_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the catalog stream over the landed responses until caught up; return the rows of its tables."""
    from catalogforge.plans import comparison
    from catalogforge.streaming import catalog as stream_catalog

    out, ckpt = _stream_dirs(spark, "catalog")
    q = stream_catalog.start_catalog_stream(
        spark, stream_path(base, "feed_responses"), out, ckpt, _feed(spark, base).schema, load_catalog(spark, base))
    q.awaitTermination()
    return comparison.table_rows(stream_catalog.latest_tables(spark, out))
