"""Joined views of the stored catalog: names for ids, details, links, lookups.

Dimension tables (brands, families, categories) are joined with plain equi-joins;
Spark broadcasts them when its size estimate is under the broadcast threshold and
adaptive execution re-checks the real size at run time, so no hint is forced on a
table whose size is not bounded. Child rows (images, categories, references) are
aggregated per product *before* they are joined, so each join is one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogforge.functions.text import strip_ws
from catalogforge.sources.tables import Catalog


def public_id(source_id: Column | None = None, product_id: Column | None = None) -> Column:
    """The id shown to users: the feed's source id unless NULL or 0, else the internal id."""
    s = F.col("source_id") if source_id is None else source_id
    p = F.col("product_id") if product_id is None else product_id
    return F.coalesce(F.nullif(s, F.lit(0)), p)


def product_view(catalog: Catalog) -> DataFrame:
    """Products with brand, leaf family and parent family names (NULL when missing)."""
    brands = catalog.brands.select("brand_id", F.col("name").alias("brand"), F.col("logo_url").alias("brand_logo"))
    leaf = catalog.families.select("family_id", F.col("name").alias("family"),
                                   F.col("parent_id").alias("_parent_id"))
    parent = catalog.families.select(F.col("family_id").alias("_parent_id"),
                                     F.col("name").alias("parent_family"))
    view = (catalog.products.join(brands, "brand_id", "left")
            .join(leaf, "family_id", "left")
            .join(parent, "_parent_id", "left"))
    return view.withColumn("family_shown", F.coalesce("parent_family", "family")) \
               .withColumn("subfamily_shown", F.col("family")).drop("_parent_id")


PRODUCT_VIEW_COLUMNS = ("product_id", "source_id", "name", "brand", "family", "parent_family",
                        "family_shown", "subfamily_shown")


def category_paths(catalog: Catalog) -> DataFrame:
    """Per linked product, its distinct category names joined by ' > '.

    Names are ordered by the lowest level at which each appears (unknown levels
    last), then by name.
    """
    cats = catalog.categories.select("category_id", "name", "level")
    per_name = (catalog.links.select("product_id", "category_id").join(cats, "category_id")
                .groupBy("product_id", "name").agg(F.min("level").alias("level")))
    # A name whose level is unknown sorts after every known level.
    key = F.struct(F.col("level").isNull().alias("_unknown"), "level", "name")
    return per_name.groupBy("product_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(key)),
                                 lambda s: s["name"]), " > ").alias("category_path"))


def products_complete(catalog: Catalog) -> DataFrame:
    view = product_view(catalog)
    return (view.join(category_paths(catalog), "product_id", "left")
            .select("product_id", "name", "brand", "family", "parent_family", "category_path"))


def search_link(base: str, name: Column, supplier: Column, brand: Column) -> Column:
    """Web-search URL from the stripped name and supplier (else brand).

    Present parts are joined by one space and spaces become '+'; nothing else is
    escaped. NULL when neither part is present.
    """
    other = F.coalesce(F.nullif(supplier, F.lit("")), brand)
    first = F.when(F.nullif(name, F.lit("")).isNotNull(), strip_ws(name))
    second = F.when(F.nullif(other, F.lit("")).isNotNull(), strip_ws(other))
    joined = F.concat_ws(" ", first, second)
    return F.when(first.isNotNull() | second.isNotNull(),
                  F.concat(F.lit(base), F.regexp_replace(joined, " ", "+")))


DEFAULT_PAGE_BASE = "/producto/"
DEFAULT_SEARCH_BASE = "https://www.google.com/search?q="


def add_links(catalog: Catalog, page_base: str = DEFAULT_PAGE_BASE,
              search_base: str = DEFAULT_SEARCH_BASE) -> DataFrame:
    brands = catalog.brands.select("brand_id", F.col("name").alias("_brand"))
    p = catalog.products.join(brands, "brand_id", "left")
    pid = public_id()
    return p.select("product_id", pid.alias("public_id"),
                    F.concat(F.lit(page_base), pid.cast("string")).alias("page_url"),
                    search_link(search_base, F.col("name"), F.col("supplier_name"),
                                F.col("_brand")).alias("search_url"))


def requested_ids(terms: DataFrame) -> DataFrame:
    """Distinct stripped request terms with the id they ask for (-1 when not numeric)."""
    t = terms.select(strip_ws(F.col("term")).alias("term")).distinct()
    as_id = F.when(F.coalesce(F.col("term").rlike(r"^[0-9]+\z"), F.lit(False)),
                   F.col("term").try_cast("bigint"))
    return t.withColumn("_id", F.coalesce(as_id, F.lit(-1).cast("bigint")))


def lookup_products(products: DataFrame, terms: DataFrame) -> DataFrame:
    """Resolve each requested id to one product: a source-id match wins, then the
    internal id; no match gives a NULL product_id and via 'none'.

    Two equi-joins replace the OR condition, which would otherwise force a
    nested-loop join.
    """
    req = requested_ids(terms)
    # A source id stored on several products (a broken key) resolves to the lowest id.
    sources = (products.where(F.col("source_id").isNotNull())
               .groupBy(F.col("source_id").alias("_id")).agg(F.min("product_id").alias("_by_source")))
    by_source = req.join(sources, "_id", "left")
    by_internal = by_source.join(products.select(F.col("product_id").alias("_id"),
                                                 F.col("product_id").alias("_by_internal")),
                                 "_id", "left")
    pid = F.coalesce("_by_source", "_by_internal")
    via = (F.when(F.col("_by_source").isNotNull(), F.lit("source"))
           .when(F.col("_by_internal").isNotNull(), F.lit("internal")).otherwise(F.lit("none")))
    return by_internal.select("term", pid.alias("product_id"), via.alias("via"))


_IMAGE = T.StructType([T.StructField("url", T.StringType()), T.StructField("is_primary", T.BooleanType())])
_CATEGORY = T.StructType([T.StructField("code", T.StringType()), T.StructField("name", T.StringType()),
                          T.StructField("level", T.IntegerType())])
_REFERENCE = T.StructType([T.StructField("code", T.StringType()), T.StructField("type", T.StringType()),
                           T.StructField("supplier", T.StringType()),
                           T.StructField("is_primary", T.BooleanType())])


def _sorted_children(df: DataFrame, key: str, sort_fields: list[Column], payload: list[Column],
                     alias: str) -> DataFrame:
    """Per ``key``, an array of payload structs in ``sort_fields`` order."""
    packed = df.select(key, F.struct(F.struct(*sort_fields).alias("k"),
                                     F.struct(*payload).alias("v")).alias("_e"))
    agg = packed.groupBy(key).agg(F.array_sort(F.collect_list("_e")).alias("_arr"))
    return agg.select(key, F.transform("_arr", lambda e: e["v"]).alias(alias))


def product_details(catalog: Catalog, *more: str | Column) -> DataFrame:
    """One nested record per product: names, supplier, images, categories, references.

    Images are ordered primary first, then image id; categories by level, then code;
    references primary first, then type (NULLs last), then code. The shown image is
    the product's, else the first image row. Decimals become doubles. ``more`` names
    further columns of the product view to add.
    """
    view = product_view(catalog)
    images = _sorted_children(
        catalog.images, "product_id",
        [(~F.col("is_primary")).alias("a"), F.col("image_id").alias("b")],
        [F.col("url"), F.col("is_primary")], "images")
    cats = catalog.categories.select("category_id", F.col("aecoc_id").alias("code"), "name", "level")
    categories = _sorted_children(
        catalog.links.select("product_id", "category_id").join(cats, "category_id"), "product_id",
        [F.col("level").alias("a"), F.col("code").alias("b")],
        [F.col("code"), F.col("name"), F.col("level")], "categories")
    refs = _sorted_children(
        catalog.references, "product_id",
        [(~F.coalesce(F.col("is_primary"), F.lit(False))).alias("a"),
         F.col("reference_type").isNull().alias("b"), F.col("reference_type").alias("c"),
         F.col("reference_code").alias("d")],
        [F.col("reference_code").alias("code"), F.col("reference_type").alias("type"),
         F.col("supplier_name").alias("supplier"), F.col("is_primary")], "refs")
    joined = (view.join(images, "product_id", "left").join(categories, "product_id", "left")
              .join(refs, "product_id", "left"))
    empty = {"images": _IMAGE, "categories": _CATEGORY, "refs": _REFERENCE}
    return joined.select(
        "product_id", public_id().alias("public_id"), "name", "brand",
        F.col("family_shown").alias("family"),
        F.coalesce(F.col("image_url"), F.get("images", 0)["url"]).alias("image_url"),
        F.col("price").cast("double").alias("price"),
        F.col("relevance").cast("double").alias("relevance"),
        F.when(F.col("supplier_name").isNotNull(),
               F.struct(F.col("supplier_name").alias("name"), F.col("supplier_cif").alias("cif")))
        .alias("supplier"),
        *[F.coalesce(F.col(c), F.array().cast(T.ArrayType(t))).alias(c) for c, t in empty.items()],
        *more,
    )


_JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC",
                 "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                 # Some characters beyond ASCII count as line breaks to some readers.
                 "writeNonAsciiCharacterAsCodePoint": "true"}


def product_details_json(catalog: Catalog) -> DataFrame:
    """The full nested detail of each product as one JSON object, NULL members included."""
    details = product_details(catalog, "source_id", "description", "thumb_url", "catalog_id", "created_at",
                              "brand_logo", F.col("subfamily_shown").alias("subfamily"))
    return details.select("product_id", F.to_json(F.struct("*"), _JSON_OPTIONS).alias("json"))


def export_details(catalog: Catalog, path: str) -> str:
    """Write the product details as JSON lines, one product per line."""
    product_details_json(catalog).select("json").write.mode("errorifexists").text(path)
    return path


# --- the same views in plain SQL (DuckDB), for the tests ------------------------------

PRODUCT_VIEW_SQL = """
SELECT p.product_id, p.source_id, p.name, b.name AS brand, f.name AS family, pf.name AS parent_family,
       COALESCE(pf.name, f.name) AS family_shown, f.name AS subfamily_shown
FROM cat_products p LEFT JOIN cat_brands b ON p.brand_id = b.brand_id
LEFT JOIN cat_families f ON p.family_id = f.family_id
LEFT JOIN cat_families pf ON f.parent_id = pf.family_id
"""

PRODUCTS_COMPLETE_SQL = """
WITH named AS (SELECT l.product_id, c.name, min(c.level) AS level
               FROM cat_product_categories l JOIN cat_categories c ON l.category_id = c.category_id
               GROUP BY l.product_id, c.name),
paths AS (SELECT product_id, string_agg(name, ' > ' ORDER BY level, name) AS category_path
          FROM named GROUP BY product_id)
SELECT p.product_id, p.name, b.name AS brand, f.name AS family, pf.name AS parent_family, paths.category_path
FROM cat_products p LEFT JOIN cat_brands b ON p.brand_id = b.brand_id
LEFT JOIN cat_families f ON p.family_id = f.family_id
LEFT JOIN cat_families pf ON f.parent_id = pf.family_id
LEFT JOIN paths ON paths.product_id = p.product_id
"""

_SQL_WS = (r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}"
           r"\x{205f}\x{3000}]")


def _sql_strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"

ADD_LINKS_SQL = f"""
WITH p AS (SELECT p.product_id, COALESCE(NULLIF(p.source_id, 0), p.product_id) AS public_id,
                  CASE WHEN p.name <> '' THEN {_sql_strip("p.name")} END AS first,
                  CASE WHEN COALESCE(NULLIF(p.supplier_name, ''), b.name) <> ''
                       THEN {_sql_strip("COALESCE(NULLIF(p.supplier_name, ''), b.name)")} END AS second
           FROM cat_products p LEFT JOIN cat_brands b ON p.brand_id = b.brand_id)
SELECT product_id, public_id, '{DEFAULT_PAGE_BASE}' || CAST(public_id AS VARCHAR) AS page_url,
       CASE WHEN first IS NOT NULL OR second IS NOT NULL
            THEN '{DEFAULT_SEARCH_BASE}' || replace(concat_ws(' ', first, second), ' ', '+') END AS search_url
FROM p
"""

LOOKUP_PRODUCTS_SQL = f"""
WITH t AS (SELECT DISTINCT {_sql_strip("term")} AS term FROM feed_responses WHERE strategy = 'ean'),
k AS (SELECT term, CASE WHEN regexp_full_match(term, '[0-9]+') THEN TRY_CAST(term AS BIGINT) ELSE -1 END AS id
      FROM t),
s AS (SELECT source_id, min(product_id) AS product_id FROM cat_products WHERE source_id IS NOT NULL
      GROUP BY source_id)
SELECT k.term, COALESCE(s.product_id, i.product_id) AS product_id,
       CASE WHEN s.product_id IS NOT NULL THEN 'source' WHEN i.product_id IS NOT NULL THEN 'internal'
            ELSE 'none' END AS via
FROM k LEFT JOIN s ON s.source_id = k.id LEFT JOIN cat_products i ON i.product_id = k.id
"""
