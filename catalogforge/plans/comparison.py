"""Two catalogs side by side: what replacing the stored one by a rebuilt one would change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogforge.operators import merge as mg
from catalogforge.plans import ingest
from catalogforge.sources.tables import Catalog

# The one layout for the rows of all tables: each names the columns that hold its values.
LAYOUT = "tbl string, source_id bigint, key string, value string, parent string, number int, is_primary boolean"
PLACES = {
    "brands": {"key": "name", "value": "logo_url"},
    "families": {"key": "name", "parent": "parent_name"},
    "categories": {"key": "aecoc_code", "value": "name", "parent": "parent_code", "number": "level"},
    "images": {"source_id": "source_id", "key": "url", "is_primary": "is_primary"},
    "eans": {"source_id": "source_id", "key": "ean", "value": "packaging_type", "number": "quantity",
             "is_primary": "is_primary"},
    "links": {"source_id": "source_id", "key": "aecoc_code"},
}


def table_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of merged brands, families, categories, images, barcodes and links in one layout."""
    columns = [c.split() for c in LAYOUT.split(", ")]

    def laid_out(table: str) -> DataFrame:
        places = PLACES[table]
        return tables[table].select(F.lit(table).alias("tbl"), *[
            (F.col(places[c]) if c in places else F.lit(None)).cast(kind).alias(c) for c, kind in columns[1:]])

    return reduce(DataFrame.union, [laid_out(t) for t in PLACES])


def product_values(products: DataFrame) -> DataFrame:
    """One row per product with a source id and field that it has, in the layout of ``table_rows``."""
    fields = ("name", *mg.PRODUCT_FIELDS)
    values = F.filter(F.array(*[F.struct(F.lit(f).alias("key"), F.col(f).cast("string").alias("value"))
                                for f in fields]), lambda v: v["value"].isNotNull())
    return products.where("source_id IS NOT NULL").select("source_id", F.inline(values)).selectExpr(
        "'products' AS tbl", "source_id", "key", "value", "CAST(NULL AS string) AS parent",
        "CAST(NULL AS int) AS number", "CAST(NULL AS boolean) AS is_primary")


def stored_rows(catalog: Catalog) -> DataFrame:
    """The stored catalog as it is, with names and codes for ids. Child rows whose product or
    category cannot be named are left out."""
    parents = catalog.families.select(F.col("family_id").alias("parent_id"), F.col("name").alias("parent_name"))
    codes = catalog.categories.select("category_id", F.col("aecoc_id").alias("aecoc_code"))
    above = codes.toDF("parent_id", "parent_code")
    return table_rows({
        "brands": catalog.brands,
        "families": catalog.families.join(parents, "parent_id", "left"),
        "categories": catalog.categories.withColumnRenamed("aecoc_id", "aecoc_code").join(above, "parent_id", "left"),
        "images": mg.stored_by_source(catalog.images, catalog.products.select("product_id", "source_id")),
        "eans": mg.stored_by_source(catalog.eans, catalog.products.select("product_id", "source_id")),
        "links": mg.stored_by_source(catalog.links, catalog.products).join(codes, "category_id"),
    }).union(product_values(mg.stored_products_named(catalog.products, catalog.brands, catalog.families)))


def merged_rows(catalog: Catalog | None, parts: ingest.FeedParts) -> DataFrame:
    """All rows of the catalog that the feed gives when merged into ``catalog`` (None: from scratch)."""
    tables = {"brands": ingest.merge_brands, "families": ingest.merge_families, "categories": ingest.merge_categories,
              "images": ingest.merge_images, "eans": ingest.merge_product_eans, "links": ingest.link_categories}
    return table_rows({name: merge(catalog, parts) for name, merge in tables.items()}).union(
        product_values(ingest.merged_products(catalog, parts)))


def compare_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row that only one side has, marked by ``change``.

    Rows whose key only one side has are 'removed' or 'added'; where both have the key, the
    differing rows are 'before' and 'after'. Both sides meet in a single shuffle by key, with
    repeated rows dropped ahead of it.
    """
    key, values = ["tbl", "source_id", "key"], F.struct("value", "parent", "number", "is_primary")
    sides = old.select(*key, values.alias("old"), F.lit(None).alias("new")).union(
        new.select(*key, F.lit(None).alias("old"), values.alias("new")))
    met = sides.groupBy(*key).agg(F.collect_set("old").alias("old"), F.collect_set("new").alias("new"))

    def only(here: str, there: str, alone: str, differs: str) -> Column:
        label = F.when(F.size(there) == 0, alone).otherwise(differs)
        return F.transform(F.array_except(here, there), lambda v: F.struct(label.alias("change"), v.alias("v")))

    changes = F.concat(only("old", "new", "removed", "before"), only("new", "old", "added", "after"))
    return met.select(*key, F.explode(changes).alias("c")).select("c.change", *key, "c.v.*")


def reconcile_catalog(catalog: Catalog, parts: ingest.FeedParts) -> DataFrame:
    """What replacing the stored catalog by one rebuilt from the feed would remove, add or change."""
    return compare_rows(stored_rows(catalog), merged_rows(None, parts))
