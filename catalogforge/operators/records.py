"""Per-record projections of shredded feed records.

Each function takes the nested record rows of ``catalogforge.sources.feed`` and
returns a flat table keyed by ``(response_seq, record_pos[, child position])``.
They are narrow transformations (no shuffle): array functions work inside each
record, and ``posexplode`` keeps child positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogforge.functions import barcodes as bc
from catalogforge.functions.text import blank_to_null, strip_ws, tidy_whitespace
from catalogforge.sources.feed import IMAGE_SLOTS, MAIN_IMAGE_PRIORITY, VARIANT_TAGS

KEY = ("response_seq", "record_pos")

# Packaging classes and the words that reveal them, tested in this order by
# substring; the first class with a matching word wins, else 'unit'.
PACKAGING_WORDS = (
    ("unit", ("unidad", "unit", "ud", "individual", "single")),
    ("pack", ("pack", "blister", "blist")),
    ("box", ("caja", "box", "carton")),
    ("pallet", ("pallet", "pale")),
)
# Words that may have a unit count before or after them; the leftmost such count is used.
COUNTED_WORDS = {"pack": ("pack", "blister"), "box": ("caja", "box")}


def source_id_and_via(id_text: Column, catalog_id: Column) -> tuple[Column, Column]:
    """The product id of a record and where it came from ('id', 'catalog', 'none').

    The id tag, stripped, must be a signed decimal integer other than 0; otherwise
    the idcatalogo attribute is used when it is made only of ASCII digits.
    """
    stripped = strip_ws(id_text)
    from_id = F.when(F.coalesce(stripped.rlike(r"^[+-]?[0-9]+\z"), F.lit(False)),
                     stripped.try_cast("bigint"))
    from_id = F.when(from_id != 0, from_id)
    from_catalog = F.when(F.coalesce(catalog_id.rlike(r"^[0-9]+\z"), F.lit(False)),
                          catalog_id.try_cast("bigint"))
    source_id = F.coalesce(from_id, from_catalog)
    via = (F.when(from_id.isNotNull(), F.lit("id"))
           .when(from_catalog.isNotNull(), F.lit("catalog"))
           .otherwise(F.lit("none")))
    return source_id, via


def resolve_source_ids(records: DataFrame) -> DataFrame:
    source_id, via = source_id_and_via(F.col("id"), F.col("catalog_id"))
    return records.select(*KEY, source_id.alias("source_id"), via.alias("via"))


def variant_tags(v: Column) -> Column:
    """Map of a variant's tags to their stripped text; blank tags left out."""
    entries = F.array(*[F.struct(F.lit(t).alias("key"), blank_to_null(v[t]).alias("value"))
                        for t in VARIANT_TAGS])
    return F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))


def with_source_id(records: DataFrame) -> DataFrame:
    """Records that have a source id, with it as a column."""
    source_id, _ = source_id_and_via(F.col("id"), F.col("catalog_id"))
    return records.withColumn("source_id", source_id).where(F.col("source_id").isNotNull())


def feed_variants(records: DataFrame) -> DataFrame:
    """One row per variant with at least one non-blank tag; position among all variants."""
    exploded = records.select(*KEY, F.posexplode("variants").alias("variant_pos", "v"))
    return (exploded.select(*KEY, F.col("variant_pos").cast("int").alias("variant_pos"),
                            variant_tags(F.col("v")).alias("tags"))
            .where(F.size("tags") > 0))


def packaging_of(tags: Column) -> tuple[Column, Column]:
    """Packaging class and unit count of a variant from its text tags."""
    text = F.lower(F.concat_ws(" ", tags["ref"], tags["descripcion"], tags["cantidad"],
                               tags["envase"]))
    kind = None
    for cls, words in PACKAGING_WORDS:
        cond = None
        for w in words:
            c = text.contains(w)
            cond = c if cond is None else (cond | c)
        kind = F.when(cond, F.lit(cls)) if kind is None else kind.when(cond, F.lit(cls))
    kind = kind.otherwise(F.lit("unit"))

    quantity = F.lit(1)
    for cls, counted in COUNTED_WORDS.items():
        word = f"(?:{'|'.join(counted)})"
        beside = F.regexp_substr(text, F.lit(rf"(?U)[0-9]+\s*{word}|{word}\s*[0-9]+"))
        count = F.regexp_substr(beside, F.lit("[0-9]+")).try_cast("int")
        quantity = F.when(kind == cls, F.coalesce(count, F.lit(1))).otherwise(quantity)
    return kind, quantity


def classify_packaging(variants: DataFrame) -> DataFrame:
    kind, quantity = packaging_of(F.col("tags"))
    return variants.select(*KEY, "variant_pos", kind.alias("packaging_type"),
                           quantity.alias("quantity"))


# A plain decimal number: optional sign, digits with an optional point.
_PLAIN_DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"


def parse_decimal(text: Column, precision: int = 12, scale: int = 2) -> Column:
    """Decimal-comma text as an exact decimal; NULL when unparsable or too large.

    Every comma becomes a point, so '1.234,56' (two points) is NULL.
    """
    s = F.regexp_replace(strip_ws(text), ",", ".")
    return F.when(F.coalesce(s.rlike(_PLAIN_DECIMAL), F.lit(False)),
                  s.try_cast(f"decimal({precision},{scale})"))


def parse_prices(variants: DataFrame) -> DataFrame:
    with_pvp = variants.where(F.col("tags")["pvp"].isNotNull())
    pvp = F.col("tags")["pvp"]
    return with_pvp.select(*KEY, "variant_pos", pvp.alias("pvp"), parse_decimal(pvp).alias("price"))


def main_image(rec_cols: dict[str, Column] | None = None) -> Column:
    """First non-blank of img500x500, amp, img280x240, thumb, stripped."""
    return F.coalesce(*[blank_to_null(F.col(t)) for t in MAIN_IMAGE_PRIORITY])


def feed_images(records: DataFrame, *kept: str) -> DataFrame:
    """One row per non-blank image slot of a record; primary when it is the main image.

    The columns ``kept`` of the record are repeated on each row."""
    slots = F.array(*[F.struct(F.lit(t).alias("slot"), blank_to_null(F.col(t)).alias("url"))
                      for t in IMAGE_SLOTS])
    present = F.filter(slots, lambda s: s["url"].isNotNull())
    rows = records.select(*KEY, *kept, main_image().alias("_main"), F.explode(present).alias("s"))
    return rows.select(*KEY, *kept, F.col("s.slot").alias("slot"), F.col("s.url").alias("url"),
                       (F.col("s.url") == F.col("_main")).alias("is_primary"))


def category_steps(steps: Column) -> Column:
    """Kept steps of a route as structs with position, parent code and level."""
    kept = F.filter(steps, lambda s: blank_to_null(s["aecocid"]).isNotNull()
                    & blank_to_null(s["nombre"]).isNotNull())

    def step(s: Column, i: Column) -> Column:
        code = strip_ws(s["aecocid"])
        level = F.when(F.coalesce(code.rlike(r"^[0-9]+\z"), F.lit(False)),
                       F.floor(F.length(code) / 2).cast("int")).otherwise(F.lit(0))
        parent = strip_ws(F.get(kept, i - 1)["aecocid"])
        return F.struct(i.cast("int").alias("step_pos"), code.alias("aecoc_code"),
                        strip_ws(s["nombre"]).alias("name"), parent.alias("parent_code"),
                        level.alias("level"))

    return F.transform(kept, step)


def feed_category_paths(records: DataFrame, *kept: str) -> DataFrame:
    rows = records.select(*KEY, *kept, F.explode(category_steps(F.col("steps"))).alias("s"))
    return rows.select(*KEY, *kept, "s.step_pos", "s.aecoc_code", "s.name", "s.parent_code", "s.level")


def mined_codes(records: DataFrame | None = None) -> Column:
    """Column expression: the valid barcodes of a record, best first."""
    return bc.mine_gtins(F.col("variants"),
                         [F.col("nombre"), F.col("descripcion"), F.col("descripcioncorta")])


def mine_gtins(records: DataFrame) -> DataFrame:
    return records.select(*KEY, mined_codes().alias("codes"))


def tidy_descriptions(records: DataFrame) -> DataFrame:
    return records.where(F.col("descripcion").isNotNull()).select(
        *KEY, tidy_whitespace(F.col("descripcion")).alias("tidy"))
