"""Upserts of feed records into the stored catalog, as keyed aggregates.

Applying upserts one at a time in arrival order is the same as this: put the
stored rows first, then every new sighting with its order
``struct(origin, response_seq, record_pos, ...)``, and aggregate by the natural
key. "Latest" is ``max_by(c, order)``; "latest non-NULL" is
``max_by(c, when(c is not NULL, order))``. Both are partial aggregates, so a key
seen in every crawl run (a best-selling product, a big brand) is pre-combined on
each task before the shuffle and cannot pile up in one task. The result does not
depend on how the input is split or partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogforge.functions.text import blank_to_null, strip_ws
from catalogforge.operators import records as rec
from catalogforge.sources import feed

STORED, FED = 0, 1


def latest(c: str | Column, order: str | Column = "_ord") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    o = F.col(order) if isinstance(order, str) else order
    return F.max_by(c, o)


def latest_non_null(c: str | Column, order: str | Column = "_ord") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    o = F.col(order) if isinstance(order, str) else order
    return F.max_by(c, F.when(c.isNotNull(), o))


def record_order(*extra: Column) -> Column:
    """Arrival order of a fed row: after every stored row, then by feed position."""
    return F.struct(F.lit(FED).alias("origin"), F.col("response_seq").alias("seq"),
                    F.col("record_pos").alias("pos"), *extra)


def stored_order(*extra: Column, seq: Column | None = None) -> Column:
    """Order of a stored row: before every fed row; among stored rows by ``seq``
    (the row's id, so that stored rows sharing a key merge in insertion order)."""
    seq = F.lit(0) if seq is None else seq
    return F.struct(F.lit(STORED).alias("origin"), seq.cast("bigint").alias("seq"),
                    F.lit(0).alias("pos"), *extra)


# --- per-record product columns ---------------------------------------------------

def clean_family(c: Column) -> Column:
    """Stripped family name; blank or 'otros' (any case) is no family."""
    v = blank_to_null(c)
    return F.when(F.lower(v) != "otros", v)


def product_columns(records: DataFrame) -> DataFrame:
    """The product fields of each accepted record under the full profile."""
    source_id, _ = rec.source_id_and_via(F.col("id"), F.col("catalog_id"))
    description = strip_ws(F.coalesce(F.nullif(F.col("descripcion"), F.lit("")),
                                      F.col("descripcioncorta")))
    first_variant = F.get(F.col("variants"), 0)
    return records.select(
        "response_seq", "record_pos",
        source_id.alias("source_id"),
        strip_ws(F.col("nombre")).alias("name"),
        description.alias("description"),
        blank_to_null("marca").alias("brand"),
        blank_to_null("logo_marca").alias("logo_url"),
        clean_family(F.col("familia")).alias("family_parent"),
        clean_family(F.col("subfamilia")).alias("family_leaf"),
        F.coalesce(clean_family(F.col("subfamilia")), clean_family(F.col("familia"))).alias("family"),
        F.get(rec.mined_codes(), 0).alias("ean"),
        rec.parse_decimal(first_variant["pvp"], 12, 2).alias("price"),
        rec.main_image().alias("image_url"),
        blank_to_null("thumb").alias("thumb_url"),
        blank_to_null("proveedor").alias("supplier_name"),
        blank_to_null("proveedor_cif").alias("supplier_cif"),
        rec.parse_decimal(F.col("relevance_text"), 5, 2).alias("relevance"),
        F.col("catalog_id"),
    )


PRODUCT_FIELDS = ("description", "brand", "family", "ean", "price", "image_url", "thumb_url",
                  "supplier_name", "supplier_cif", "relevance", "catalog_id")
PRODUCT_COLUMNS = ("source_id", "name") + PRODUCT_FIELDS + ("is_new",)


def stored_products_named(products: DataFrame, brands: DataFrame, families: DataFrame) -> DataFrame:
    """Stored products with brand and family ids replaced by names."""
    b = brands.select("brand_id", F.col("name").alias("brand"))
    f = families.select("family_id", F.col("name").alias("family"))
    return products.join(b, "brand_id", "left").join(f, "family_id", "left")


def product_sightings(stored: DataFrame | None, fed: DataFrame) -> DataFrame:
    """Stored and fed product rows with their order, as ``merge_products`` merges them."""
    fed_rows = fed.select(
        "source_id", "name", *PRODUCT_FIELDS,
        F.lit(None).cast("bigint").alias("product_id"),
        F.lit(None).cast("timestamp").alias("created_at"),
        F.struct(F.when(F.col("source_id").isNull(), F.col("response_seq")).alias("seq"),
                 F.when(F.col("source_id").isNull(), F.col("record_pos")).alias("pos"))
        .alias("_own"),
        F.struct(F.col("response_seq").alias("seq"), F.col("record_pos").alias("pos")).alias("_first"),
        record_order().alias("_ord"))
    if stored is None:
        return fed_rows
    return stored.select(
        "source_id", "name", *PRODUCT_FIELDS, "product_id", "created_at",
        F.struct(F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("int").alias("pos"))
        .alias("_own"),
        F.lit(None).cast("struct<seq:bigint,pos:int>").alias("_first"),
        stored_order(seq=F.col("product_id")).alias("_ord")).unionByName(fed_rows)


def merge_products(stored: DataFrame | None, fed: DataFrame) -> DataFrame:
    """Merge fed product rows into stored ones by source id.

    ``stored`` has the product columns with brand and family as names plus
    ``product_id`` and ``created_at``; ``fed`` is ``product_columns``. The name comes
    from the latest row, every other field keeps its latest non-NULL value. A row
    without source id is a product of its own: a stored one is keyed by its
    product id, a fed one by its feed position (so a replayed copy is still one
    product). Returns the merged products with ``product_id``/``created_at`` of
    stored ones, the first fed position and ``is_new``.
    """
    rows = product_sightings(stored, fed)
    # The key: source id, else the stored product id, else the record's position.
    key = F.struct(F.col("source_id").alias("s"),
                   F.when(F.col("source_id").isNull(), F.col("product_id")).alias("p"),
                   F.col("_own").alias("r"))
    merged = rows.groupBy(key.alias("_key")).agg(
        F.first("source_id", ignorenulls=True).alias("source_id"),
        latest("name").alias("name"),
        *[latest_non_null(c).alias(c) for c in PRODUCT_FIELDS],
        F.max("product_id").alias("product_id"),
        F.max("created_at").alias("created_at"),
        F.min("_first").alias("_first"),
    )
    return merged.select(
        "product_id", "source_id", "name", *PRODUCT_FIELDS, "created_at",
        F.when(F.col("product_id").isNull(), F.col("_first.seq")).alias("first_seq"),
        F.when(F.col("product_id").isNull(), F.col("_first.pos")).alias("first_pos"),
        F.col("product_id").isNull().alias("is_new"))


# --- brands, families, categories -------------------------------------------------

def brand_sightings(stored: DataFrame | None, fed: DataFrame) -> DataFrame:
    """Stored and fed brands with their order. ``fed`` has ``response_seq, record_pos, brand, logo_url``."""
    rows = fed.where(F.col("brand").isNotNull()).select(
        F.col("brand").alias("name"), "logo_url", F.lit(None).cast("bigint").alias("source_id"),
        F.lit(None).cast("bigint").alias("brand_id"), F.lit(None).cast("timestamp").alias("created_at"),
        record_order().alias("_ord"))
    if stored is not None:
        rows = stored.select("name", "logo_url", "source_id", "brand_id", "created_at",
                             stored_order(seq=F.col("brand_id")).alias("_ord")).unionByName(rows)
    return rows


def merge_brands(stored: DataFrame | None, fed: DataFrame) -> DataFrame:
    """Upsert brands by exact name; the latest non-NULL logo wins."""
    return brand_sightings(stored, fed).groupBy("name").agg(
        latest_non_null("logo_url").alias("logo_url"),
        F.max("source_id").alias("source_id"),
        F.max("brand_id").alias("brand_id"),
        F.max("created_at").alias("created_at"),
        F.min(F.when(F.col("_ord.origin") == FED, F.struct(F.col("_ord.seq"), F.col("_ord.pos"))))
        .alias("_first"),
    ).withColumn("is_new", F.col("brand_id").isNull())


def family_sightings(stored: DataFrame | None, fed: DataFrame) -> DataFrame:
    """Stored and fed families of both levels with their order. ``fed`` has
    ``response_seq, record_pos, family_parent, family_leaf`` (already cleaned)."""
    fam = fed.where(F.col("family_parent").isNotNull()).select(
        F.col("family_parent").alias("name"), F.lit(None).cast("string").alias("parent_name"),
        record_order(F.lit(0).alias("step")).alias("_ord"))
    sub = fed.where(F.col("family_leaf").isNotNull()).select(
        F.col("family_leaf").alias("name"), F.col("family_parent").alias("parent_name"),
        record_order(F.lit(1).alias("step")).alias("_ord"))
    rows = fam.unionByName(sub).withColumn("family_id", F.lit(None).cast("bigint")) \
        .withColumn("created_at", F.lit(None).cast("timestamp"))
    if stored is not None:
        parents = stored.select(F.col("family_id").alias("parent_id"), F.col("name").alias("parent_name"))
        st = stored.join(parents, "parent_id", "left").select(
            "name", "parent_name", stored_order(F.lit(0).alias("step"), seq=F.col("family_id")).alias("_ord"),
            "family_id", "created_at")
        rows = st.unionByName(rows)
    return rows


def merge_families(stored: DataFrame | None, fed: DataFrame) -> DataFrame:
    """Upsert the two-level family table; names share one namespace.

    Each record upserts its family (no parent), then its subfamily under it. The
    latest non-NULL parent wins and a NULL never clears it.
    """
    return family_sightings(stored, fed).groupBy("name").agg(
        latest_non_null("parent_name").alias("parent_name"),
        F.max("family_id").alias("family_id"),
        F.max("created_at").alias("created_at"),
        F.min(F.when(F.col("_ord.origin") == FED, F.col("_ord"))).alias("_first"),
    ).withColumn("is_new", F.col("family_id").isNull())


def category_sightings(stored: DataFrame | None, steps: DataFrame) -> DataFrame:
    """Stored and fed categories with their order. ``steps`` is ``feed_category_paths``."""
    rows = steps.select(F.col("aecoc_code"), "name", "level", "parent_code",
                        record_order(F.col("step_pos").alias("step")).alias("_ord"),
                        F.lit(None).cast("bigint").alias("category_id"),
                        F.lit(None).cast("timestamp").alias("created_at"))
    if stored is not None:
        parents = stored.select(F.col("category_id").alias("parent_id"),
                                F.col("aecoc_id").alias("parent_code"))
        st = stored.join(parents, "parent_id", "left").select(
            F.col("aecoc_id").alias("aecoc_code"), "name", "level", "parent_code",
            stored_order(F.lit(0).alias("step"), seq=F.col("category_id")).alias("_ord"), "category_id",
            "created_at")
        rows = st.unionByName(rows)
    return rows


def merge_categories(stored: DataFrame | None, steps: DataFrame) -> DataFrame:
    """Upsert category steps by code: name and level from the latest step, parent the
    latest non-NULL one."""
    return category_sightings(stored, steps).groupBy("aecoc_code").agg(
        latest("name").alias("name"), latest("level").alias("level"),
        latest_non_null("parent_code").alias("parent_code"),
        F.max("category_id").alias("category_id"),
        F.max("created_at").alias("created_at"),
        F.min(F.when(F.col("_ord.origin") == FED, F.col("_ord"))).alias("_first"),
    ).withColumn("is_new", F.col("category_id").isNull())


# --- child tables keyed by (source_id, ...) ------------------------------------------

def stored_by_source(child: DataFrame, products: DataFrame) -> DataFrame:
    """Stored child rows with their product's source id (products without one drop out)."""
    ids = products.where(F.col("source_id").isNotNull()).select("product_id", "source_id")
    return child.join(ids, "product_id")


def link_categories(stored_links: DataFrame | None, products: DataFrame | None,
                    categories: DataFrame | None, records: DataFrame) -> DataFrame:
    """Distinct (source_id, aecoc_code) links, stored ones kept, fed ones added."""
    out = rec.feed_category_paths(rec.with_source_id(records), "source_id").select("source_id", "aecoc_code")
    if stored_links is not None:
        codes = categories.select("category_id", F.col("aecoc_id").alias("aecoc_code"))
        out = stored_by_source(stored_links, products).join(codes, "category_id").select(
            "source_id", "aecoc_code").unionByName(out)
    return out.distinct()


def _stored_choices(products: DataFrame, column: str) -> DataFrame:
    """(source_id, value, _chosen): the value each stored product holds now, with its order."""
    return products.where(F.col("source_id").isNotNull() & F.col(column).isNotNull()).select(
        "source_id", F.col(column).alias("value"), stored_order(seq=F.col("product_id")).alias("_chosen"))


def _is_last_choice() -> Column:
    """Whether the row holds the value its product chose last (``_chosen`` is when it did)."""
    last = F.max("_chosen").over(Window.partitionBy("source_id"))
    return F.coalesce(F.col("_chosen") == last, F.lit(False))


def image_sightings(stored_images: DataFrame | None, products: DataFrame | None,
                    records: DataFrame) -> DataFrame:
    """Stored and fed images; ``_chosen`` is when the product took the image as its main one."""
    rows = rec.feed_images(rec.with_source_id(records), "source_id").select(
        "source_id", "url", F.when(F.col("is_primary"), record_order()).alias("_chosen"),
        F.lit(True).alias("listed"))
    if stored_images is not None:
        listed = stored_by_source(stored_images, products).select("source_id", "url", F.lit(True).alias("listed"))
        chosen = _stored_choices(products, "image_url").select(
            "source_id", F.col("value").alias("url"), "_chosen", F.lit(False).alias("listed"))
        rows = rows.unionByName(chosen).unionByName(listed, allowMissingColumns=True)
    return rows


def merge_images(stored_images: DataFrame | None, products: DataFrame | None,
                 records: DataFrame) -> DataFrame:
    """One image row per (source_id, url); primary exactly when it is the product's
    merged main image.

    Every record names its main image, so the latest one is found among the rows
    themselves and the merged products are not needed. A main image that no image row
    lists (``listed``) takes part in that choice only.
    """
    return finish_images(image_sightings(stored_images, products, records).groupBy("source_id", "url").agg(
        F.max("_chosen").alias("_chosen"), F.bool_or("listed").alias("listed")))


def finish_images(merged: DataFrame) -> DataFrame:
    """The image table of rows merged by product and URL."""
    return merged.withColumn("is_primary", _is_last_choice()).where("listed").select("source_id", "url", "is_primary")


def ean_sightings(stored_eans: DataFrame | None, products: DataFrame | None,
                  records: DataFrame) -> DataFrame:
    """Stored and fed barcodes with their order; each record adds the code it offers first
    as one more row, for the choice of the product's own barcode only."""
    none = F.lit(None).cast("string")
    variants = F.transform("variants", lambda v, i: F.struct(i.alias("pos"), v.alias("v"), none.alias("best")))
    offered = F.struct(F.lit(-1).alias("pos"), F.lit(None).cast(feed.FLAT_VARIANT).alias("v"),
                       F.get(rec.mined_codes(), 0).alias("best"))
    entries = rec.with_source_id(records).select(
        "source_id", *rec.KEY, F.explode(F.concat(variants, F.array(offered))).alias("e"))
    tagged = entries.select("source_id", *rec.KEY, "e.pos", "e.best", rec.variant_tags(F.col("e.v")).alias("tags"))
    kind, quantity = rec.packaging_of(F.col("tags"))
    listed = F.col("tags")["ean"].isNotNull()
    rows = tagged.select(
        "source_id", F.coalesce(F.col("tags")["ean"], "best").alias("ean"),
        F.when(listed, kind).alias("packaging_type"), F.when(listed, quantity).alias("quantity"),
        record_order(F.col("pos").alias("step")).alias("_ord"),
        F.when(F.col("best").isNotNull(), record_order()).alias("_chosen"),
        listed.alias("fed"), F.lit(False).alias("is_primary"), listed.alias("listed")) \
        .where(F.col("ean").isNotNull())
    if stored_eans is not None:
        stored = stored_by_source(stored_eans, products).select(
            "source_id", "ean", "packaging_type", "quantity",
            stored_order(F.lit(0).alias("step"), seq=F.col("ean_row_id")).alias("_ord"),
            F.coalesce("is_primary", F.lit(False)).alias("is_primary"), F.lit(True).alias("listed"))
        chosen = _stored_choices(products, "ean").withColumnRenamed("value", "ean")
        rows = rows.unionByName(stored, allowMissingColumns=True).unionByName(chosen, allowMissingColumns=True)
    return rows


def merge_product_eans(stored_eans: DataFrame | None, products: DataFrame | None,
                       records: DataFrame) -> DataFrame:
    """Upsert variant barcodes by (source_id, ean) with their packaging.

    Packaging and quantity keep the latest non-NULL value; once primary, always
    primary. A fed barcode is primary when it equals the product's merged barcode,
    which is the latest that a record offers first.
    """
    return finish_eans(ean_sightings(stored_eans, products, records).groupBy("source_id", "ean").agg(
        latest_non_null("packaging_type").alias("packaging_type"),
        latest_non_null("quantity").alias("quantity"),
        F.max("_chosen").alias("_chosen"),
        *[F.bool_or(c).alias(c) for c in ("fed", "listed", "is_primary")]))


def finish_eans(merged: DataFrame) -> DataFrame:
    """The barcode table of rows merged by product and barcode."""
    fed, listed, kept = (F.coalesce(c, F.lit(False)) for c in ("fed", "listed", "is_primary"))
    return merged.withColumn("is_primary", kept | (fed & _is_last_choice())).where(listed).select(
        "source_id", "ean", "packaging_type", "quantity", "is_primary")
