"""The legacy catalog format: master lists and paged product documents.

Master documents (root ``catalogo``) list brands, families and subfamilies; page
documents (root ``resultado``) list products. Both are parsed with ``from_xml``
against declared all-string schemas, lists of one item included. Later rows
replace earlier ones whole, ordered by document and position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogforge.functions.text import blank_to_null, strip_ws
from catalogforge.sources.tables import save_table

S = T.ArrayType(T.StringType())


def _items(fields: tuple[str, ...]) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(f, S) for f in fields]))


MASTER_SCHEMA = T.StructType([
    T.StructField("marcas", T.ArrayType(T.StructType([T.StructField("marca", _items(("id", "nombre")))]))),
    T.StructField("familias", T.ArrayType(T.StructType([T.StructField("familia", _items(("id", "nombre")))]))),
    T.StructField("subfamilias", T.ArrayType(T.StructType([
        T.StructField("subfamilia", _items(("id", "familia_id", "nombre")))]))),
])
PRODUCT_FIELDS = ("id", "nombre", "descripcion_corta", "marca_id", "familia_id", "subfamilia_id", "descripcion")
PAGE_SCHEMA = T.StructType([
    T.StructField("productos", T.ArrayType(T.StructType([T.StructField("producto", _items(PRODUCT_FIELDS))]))),
])
_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}

# Master lists: (output kind, container tag, item tag, item fields).
MASTER_LISTS = (("brand", "marcas", "marca", ("id", "nombre")),
                ("family", "familias", "familia", ("id", "nombre")),
                ("subfamily", "subfamilias", "subfamilia", ("id", "familia_id", "nombre")))


def _first(c):
    return F.get(c, 0)


def _items_of(item: str, fields: tuple[str, ...]):
    empty = F.array().cast(_items(fields))

    def pick(container):
        return F.coalesce(container[item], empty)
    return pick


def read_master_data(docs: DataFrame) -> DataFrame:
    """(kind, id, name, parent_id) from every master document; last one wins per id."""
    masters = docs.where(F.col("kind") == "master").select(
        "doc_id", F.from_xml("body", MASTER_SCHEMA, _OPTIONS).alias("x"))
    parts = []
    for kind, container, item, fields in MASTER_LISTS:
        lists = F.flatten(F.transform(F.col("x")[container], _items_of(item, fields)))
        exploded = masters.select("doc_id", F.posexplode(lists).alias("pos", "e"))
        parent = strip_ws(_first(F.col("e")["familia_id"])) if kind == "subfamily" else F.lit(None).cast("string")
        parts.append(exploded.select(
            F.lit(kind).alias("kind"), "doc_id", "pos",
            blank_to_null(_first(F.col("e")["id"])).alias("id"),
            strip_ws(_first(F.col("e")["nombre"])).alias("name"), parent.alias("parent_id")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.where(F.col("id").isNotNull())
    last = rows.groupBy("kind", "id").agg(F.max_by(F.struct("name", "parent_id"),
                                                   F.struct("doc_id", "pos")).alias("v"))
    return last.select("kind", "id", "v.name", "v.parent_id")


def read_product_pages(docs: DataFrame, max_pages: int = 100) -> DataFrame:
    """Products of pages 1..max_pages read before the first page without products."""
    pages = docs.where((F.col("kind") == "page") & F.col("page_no").between(1, max_pages)).select(
        "page_no", F.from_xml("body", PAGE_SCHEMA, _OPTIONS).alias("x"))
    empty = F.array().cast(_items(PRODUCT_FIELDS))
    items = F.flatten(F.transform(F.col("x")["productos"], lambda c: F.coalesce(c["producto"], empty)))
    with_items = pages.select("page_no", F.coalesce(items, empty).alias("items"))
    # The number of the first page holding no product: one value, read back to the driver.
    stop = with_items.where(F.size("items") == 0).agg(F.min("page_no")).first()[0]
    kept = with_items if stop is None else with_items.where(F.col("page_no") < F.lit(stop))
    rows = kept.select("page_no", F.posexplode("items").alias("pos", "e"))
    e = F.col("e")
    # A blank name falls back to the short description, then to a placeholder.
    name = F.coalesce(blank_to_null(_first(e["nombre"])), blank_to_null(_first(e["descripcion_corta"])),
                      F.lit("(sin nombre)"))
    flat = rows.select(
        "page_no", "pos", blank_to_null(_first(e["id"])).alias("id"), name.alias("name"),
        blank_to_null(_first(e["marca_id"])).alias("brand_id"),
        blank_to_null(_first(e["familia_id"])).alias("family_id"),
        blank_to_null(_first(e["subfamilia_id"])).alias("subfamily_id"),
        strip_ws(_first(e["descripcion"])).alias("description")).where(F.col("id").isNotNull())
    last = flat.groupBy("id").agg(F.max_by(
        F.struct("name", "brand_id", "family_id", "subfamily_id", "description"),
        F.struct("page_no", "pos")).alias("v"))
    return last.select("id", "v.name", "v.brand_id", "v.family_id", "v.subfamily_id", "v.description")


def ingest_legacy(docs: DataFrame, max_pages: int = 100) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Master data first, then products with names for their ids.

    Returns the products, the master rows and the references that point to no
    master row (kind, id, product id).
    """
    master = read_master_data(docs)
    products = read_product_pages(docs, max_pages)

    def names(kind: str, alias: str):
        return master.where(F.col("kind") == kind).select(F.col("id").alias(f"{alias}_id"),
                                                          F.col("name").alias(alias))

    named = (products.join(names("brand", "brand"), "brand_id", "left")
             .join(names("family", "family"), "family_id", "left")
             .join(names("subfamily", "subfamily"), "subfamily_id", "left"))
    out = named.select("id", "name", "brand", "family", "subfamily", "description")
    dangling = None
    for kind, col, alias in (("brand", "brand_id", "brand"), ("family", "family_id", "family"),
                             ("subfamily", "subfamily_id", "subfamily")):
        d = named.where(F.col(col).isNotNull() & F.col(alias).isNull()).select(
            F.lit(kind).alias("kind"), F.col(col).alias("id"), F.col("id").alias("product_id"))
        dangling = d if dangling is None else dangling.unionByName(d)
    return out, master, dangling


def write_legacy(docs: DataFrame, out_dir: str, max_pages: int = 100) -> dict:
    """Write the four legacy tables; master data is resolved before products."""
    products, master, dangling = ingest_legacy(docs, max_pages)
    for kind, table in (("brand", "marcas"), ("family", "familias"), ("subfamily", "subfamilias")):
        save_table(master.where(F.col("kind") == kind).drop("kind"), out_dir, table)
    save_table(read_product_pages(docs, max_pages), out_dir, "productos")
    return {"dangling": dangling.count()}
