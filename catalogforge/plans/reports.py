"""Catalog reports: counts, rankings, category trees, brand coverage, event logs.

Aggregations count before they join: products are reduced to one row per brand,
supplier or category with partial (map-side) aggregation, which also absorbs the
skew of a brand holding a large share of the catalog, and only then meet the
small dimension tables. Rankings with a bounded limit use top-k plans; unbounded
ones use the distributed ``global_rank``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogforge.functions.text import collapse_ws, nfc
from catalogforge.operators.ranking import global_rank, rank_within, top_k
from catalogforge.sources.tables import Catalog


def _check_limit(limit: int, low: int, high: int, what: str = "limit") -> int:
    if not (low <= limit <= high):
        raise ValueError(f"{what} must lie in {low}-{high}, got {limit}")
    return limit


def table_counts(catalog: Catalog) -> DataFrame:
    """Row counts of the products, brands and families tables."""
    parts = [catalog.products.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("products").alias("tbl"), "rows"),
             catalog.brands.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("brands").alias("tbl"), "rows"),
             catalog.families.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("families").alias("tbl"), "rows")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_suppliers(products: DataFrame, k: int = 10) -> DataFrame:
    counts = (products.where(F.col("supplier_name").isNotNull())
              .groupBy("supplier_name").agg(F.count(F.lit(1)).alias("products")))
    ranked = top_k(counts, [F.desc("products"), F.asc("supplier_name")], k)
    return ranked.select("rank", "supplier_name", "products")


def top_brands(catalog: Catalog, k: int = 10) -> DataFrame:
    per_brand = (catalog.products.where(F.col("brand_id").isNotNull())
                 .groupBy("brand_id").agg(F.count(F.lit(1)).alias("products")))
    named = per_brand.join(catalog.brands.select("brand_id", "name"), "brand_id")
    ranked = top_k(named, [F.desc("products"), F.asc("name"), F.asc("brand_id")], k)
    return ranked.select("rank", "brand_id", "name", "products")


# Relevance bands of the stored catalog, from the highest threshold down.
RELEVANCE_BANDS = ((90, "Alta (90-100)"), (70, "Media (70-89)"), (50, "Baja (50-69)"))
UNRATED_BAND = "Sin clasificar"


def relevance_band(relevance) -> F.Column:
    expr = None
    for low, label in RELEVANCE_BANDS:
        cond = relevance >= low
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNRATED_BAND))


def relevance_bands(products: DataFrame) -> DataFrame:
    counts = (products.groupBy(relevance_band(F.col("relevance")).alias("band"))
              .agg(F.count(F.lit(1)).alias("products")))
    ranked = top_k(counts, [F.desc("products"), F.asc("band")], len(RELEVANCE_BANDS) + 1)
    return ranked.select("band", "products", "rank")


def _link_counts(links: DataFrame) -> DataFrame:
    return links.groupBy("category_id").agg(F.count(F.lit(1)).alias("products"))


def root_categories(catalog: Catalog, limit: int = 50) -> DataFrame:
    _check_limit(limit, 1, 200)
    roots = catalog.categories.where(F.col("parent_id").isNull()).select("category_id", "aecoc_id", "name")
    counted = roots.join(_link_counts(catalog.links), "category_id", "left") \
        .withColumn("products", F.coalesce("products", F.lit(0)).cast("bigint"))
    ranked = top_k(counted, [F.desc("products"), F.asc("name"), F.asc("aecoc_id")], limit)
    return ranked.select("rank", "aecoc_id", "name", "products")


def child_categories(catalog: Catalog, limit: int = 50) -> DataFrame:
    """Direct children of every category that has any, ranked within the parent."""
    _check_limit(limit, 1, 200)
    cats = catalog.categories
    parents = cats.select(F.col("category_id").alias("parent_id"), F.col("aecoc_id").alias("parent_code"))
    children = cats.where(F.col("parent_id").isNotNull()).select("category_id", "parent_id", "aecoc_id", "name")
    with_parent = children.join(parents, "parent_id")
    counted = with_parent.join(_link_counts(catalog.links), "category_id", "left") \
        .withColumn("products", F.coalesce("products", F.lit(0)).cast("bigint"))
    ranked = rank_within(counted, ["parent_code"],
                         [F.desc("products"), F.asc("name"), F.asc("aecoc_id")], limit)
    return ranked.select("parent_code", "rank", "aecoc_id", "name", "products")


def searched_brand_names(responses: DataFrame) -> DataFrame:
    """Distinct brand-search terms after NFC, stripping and collapsing white space."""
    terms = responses.where(F.col("strategy") == "brand").select("term").distinct()
    return terms.select(collapse_ws(nfc(F.col("term"))).alias("name")).distinct()


def brand_coverage(catalog: Catalog, responses: DataFrame) -> DataFrame:
    names = searched_brand_names(responses)
    per_brand = catalog.products.where(F.col("brand_id").isNotNull()).groupBy("brand_id").agg(
        F.count(F.lit(1)).alias("products"), F.count("ean").alias("with_ean"))
    brands = catalog.brands.select("brand_id", "name")
    matched = names.join(brands, "name", "left").join(per_brand, "brand_id", "left")
    return matched.groupBy("name").agg(
        F.max(F.col("brand_id").isNotNull()).alias("exists"),
        F.coalesce(F.sum("products"), F.lit(0)).cast("bigint").alias("products"),
        F.coalesce(F.sum("with_ean"), F.lit(0)).cast("bigint").alias("with_ean"))


def recent_products(catalog: Catalog, limit: int = 20) -> DataFrame:
    """Newest inserts by internal id, with brand, parent family and leaf family."""
    from catalogforge.operators.views import product_view

    _check_limit(limit, 1, 200)
    newest = top_k(catalog.products.select("product_id"), [F.desc("product_id")], limit)
    view = product_view(catalog.replace(products=catalog.products.join(newest, "product_id", "left_semi")))
    out = newest.join(view, "product_id")
    return out.select("rank", "product_id", "name", "brand", F.col("parent_family").alias("family"),
                      F.col("family").alias("subfamily"))


def brand_list(brands: DataFrame) -> DataFrame:
    """Every brand name in binary (code point) order with the total number of brands."""
    total = brands.count()
    ranked = global_rank(brands.select("name", "brand_id"), [F.asc("name"), F.asc("brand_id")])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "name", F.lit(total).cast("bigint").alias("total"))


def latest_events(events: DataFrame, limit: int = 50) -> DataFrame:
    _check_limit(limit, 1, 500)
    ranked = top_k(events, [F.desc("ts"), F.desc("event_id")], limit)
    return ranked.select("rank", "event_id", "ts", "strategy", "item_key", "status", "note", "items")


def ingest_progress(catalog: Catalog, events: DataFrame) -> DataFrame:
    """Catalog size with the latest crawl event (greatest ts, then event id)."""
    # The three sizes are single numbers read back to the driver.
    sizes = {r["tbl"]: r["rows"] for r in table_counts(catalog).collect()}
    order = F.struct("ts", "event_id")
    last = events.agg(F.max_by(F.struct("ts", "strategy", "item_key", "status"), order).alias("e"))
    return last.select(
        *[F.lit(sizes.get(t, 0)).cast("bigint").alias(t) for t in ("products", "brands", "families")],
        F.col("e.ts").alias("last_ts"), F.col("e.strategy").alias("last_strategy"),
        F.col("e.item_key").alias("last_key"), F.col("e.status").alias("last_status"))


def count_missing_barcodes(products: DataFrame) -> DataFrame:
    return products.agg(F.count_if(F.col("ean").isNull()).cast("bigint").alias("missing"),
                        F.count(F.lit(1)).alias("total"))


# --- the same reports in plain SQL (DuckDB), over the stored tables -------------------
# Each states what the report above returns with its default parameters; the tests
# compare the Spark result with it.

TABLE_COUNTS_SQL = """
SELECT 'products' AS tbl, count(*) AS rows FROM cat_products
UNION ALL SELECT 'brands', count(*) FROM cat_brands
UNION ALL SELECT 'families', count(*) FROM cat_families
"""

TOP_SUPPLIERS_SQL = """
WITH c AS (SELECT supplier_name, count(*) AS products FROM cat_products
           WHERE supplier_name IS NOT NULL GROUP BY supplier_name),
r AS (SELECT CAST(row_number() OVER (ORDER BY products DESC, supplier_name) AS INTEGER) AS rank, * FROM c)
SELECT rank, supplier_name, products FROM r WHERE rank <= 10
"""

TOP_BRANDS_SQL = """
WITH c AS (SELECT b.brand_id, b.name, count(*) AS products
           FROM cat_products p JOIN cat_brands b ON p.brand_id = b.brand_id GROUP BY b.brand_id, b.name),
r AS (SELECT CAST(row_number() OVER (ORDER BY products DESC, name, brand_id) AS INTEGER) AS rank, * FROM c)
SELECT rank, brand_id, name, products FROM r WHERE rank <= 10
"""

RELEVANCE_BANDS_SQL = """
WITH c AS (SELECT CASE WHEN relevance >= 90 THEN 'Alta (90-100)' WHEN relevance >= 70 THEN 'Media (70-89)'
                       WHEN relevance >= 50 THEN 'Baja (50-69)' ELSE 'Sin clasificar' END AS band,
                  count(*) AS products
           FROM cat_products GROUP BY band)
SELECT band, products, CAST(row_number() OVER (ORDER BY products DESC, band) AS INTEGER) AS rank FROM c
"""

ROOT_CATEGORIES_SQL = """
WITH n AS (SELECT category_id, count(*) AS products FROM cat_product_categories GROUP BY category_id),
c AS (SELECT c.aecoc_id, c.name, COALESCE(n.products, 0) AS products
      FROM cat_categories c LEFT JOIN n ON c.category_id = n.category_id WHERE c.parent_id IS NULL),
r AS (SELECT CAST(row_number() OVER (ORDER BY products DESC, name, aecoc_id) AS INTEGER) AS rank, * FROM c)
SELECT rank, aecoc_id, name, products FROM r WHERE rank <= 50
"""

CHILD_CATEGORIES_SQL = """
WITH n AS (SELECT category_id, count(*) AS products FROM cat_product_categories GROUP BY category_id),
c AS (SELECT p.aecoc_id AS parent_code, ch.aecoc_id, ch.name, COALESCE(n.products, 0) AS products
      FROM cat_categories ch JOIN cat_categories p ON ch.parent_id = p.category_id
      LEFT JOIN n ON ch.category_id = n.category_id),
r AS (SELECT CAST(row_number() OVER (PARTITION BY parent_code ORDER BY products DESC, name, aecoc_id)
                  AS INTEGER) AS rank, * FROM c)
SELECT parent_code, rank, aecoc_id, name, products FROM r WHERE rank <= 50
"""

RECENT_PRODUCTS_SQL = """
WITH r AS (SELECT CAST(row_number() OVER (ORDER BY product_id DESC) AS INTEGER) AS rank, * FROM cat_products)
SELECT r.rank, r.product_id, r.name, b.name AS brand, pf.name AS family, f.name AS subfamily
FROM r LEFT JOIN cat_brands b ON r.brand_id = b.brand_id
LEFT JOIN cat_families f ON r.family_id = f.family_id
LEFT JOIN cat_families pf ON f.parent_id = pf.family_id
WHERE r.rank <= 20
"""

BRAND_LIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS rank, name, count(*) OVER () AS total
FROM cat_brands
"""

LATEST_EVENTS_SQL = """
WITH r AS (SELECT CAST(row_number() OVER (ORDER BY ts DESC, event_id DESC) AS INTEGER) AS rank, *
           FROM ingest_events)
SELECT rank, event_id, ts, strategy, item_key, status, note, items FROM r WHERE rank <= 50
"""

INGEST_PROGRESS_SQL = """
WITH last AS (SELECT ts, strategy, item_key, status FROM ingest_events ORDER BY ts DESC, event_id DESC LIMIT 1)
SELECT (SELECT count(*) FROM cat_products) AS products, (SELECT count(*) FROM cat_brands) AS brands,
       (SELECT count(*) FROM cat_families) AS families,
       last.ts AS last_ts, last.strategy AS last_strategy, last.item_key AS last_key, last.status AS last_status
FROM (SELECT 1) AS one LEFT JOIN last ON true
"""

COUNT_MISSING_BARCODES_SQL = """
SELECT count(*) FILTER (WHERE ean IS NULL) AS missing, count(*) AS total FROM cat_products
"""

# White space as the jobs strip it: Unicode white space plus the ASCII separators
# U+001C-U+001F, written as an RE2 class.
SQL_WS = (r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}"
          r"\x{205f}\x{3000}]")

# Brand-search names: NFC, stripped, inner white space runs collapsed to one space.
SEARCHED_BRANDS_SQL = (
    "SELECT DISTINCT regexp_replace(regexp_replace(nfc_normalize(term), "
    f"'^{SQL_WS}+|{SQL_WS}+$', '', 'g'), '{SQL_WS}+', ' ', 'g') AS name "
    "FROM feed_responses WHERE strategy = 'brand'")

BRAND_COVERAGE_SQL = f"""
WITH names AS ({SEARCHED_BRANDS_SQL}),
per AS (SELECT brand_id, count(*) AS products, count(ean) AS with_ean FROM cat_products GROUP BY brand_id)
SELECT n.name, bool_or(b.brand_id IS NOT NULL) AS "exists",
       CAST(COALESCE(sum(per.products), 0) AS BIGINT) AS products,
       CAST(COALESCE(sum(per.with_ean), 0) AS BIGINT) AS with_ean
FROM names n LEFT JOIN cat_brands b ON b.name = n.name LEFT JOIN per ON per.brand_id = b.brand_id
GROUP BY n.name
"""
