"""Reading and writing the stored catalog and the landed inputs as Parquet.

Every table lives in its own Parquet dataset ``<base>/<name>.parquet``. A job
never overwrites the snapshot it read: it writes a new snapshot folder, so a
failed or replayed job leaves the previous catalog intact.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

# Names of the stored catalog tables, in the order they are written.
CATALOG_TABLES = (
    "cat_products", "cat_brands", "cat_families", "cat_categories", "cat_images",
    "cat_eans", "cat_references", "cat_product_categories",
)

# Landed inputs that the jobs read.
INPUT_TABLES = ("feed_responses", "ingest_events", "search_requests", "legacy_documents")


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def stream_path(base: str, name: str) -> str:
    """A pattern that only the table matches: a stream takes a single file by pattern, not by path."""
    return os.path.join(base, f"{name}.parque[t]")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


@dataclass(frozen=True)
class Catalog:
    """The stored catalog: one DataFrame per table."""

    products: DataFrame
    brands: DataFrame
    families: DataFrame
    categories: DataFrame
    images: DataFrame
    eans: DataFrame
    references: DataFrame
    links: DataFrame

    def replace(self, **changes: DataFrame) -> "Catalog":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return Catalog(**values)


_FIELD_TO_TABLE = {
    "products": "cat_products", "brands": "cat_brands", "families": "cat_families",
    "categories": "cat_categories", "images": "cat_images", "eans": "cat_eans",
    "references": "cat_references", "links": "cat_product_categories",
}


def load_catalog(spark: SparkSession, base: str) -> Catalog:
    """Scan all stored catalog tables under ``base``."""
    return Catalog(**{f: read_table(spark, base, t) for f, t in _FIELD_TO_TABLE.items()})


def save_catalog(catalog: Catalog, location: str) -> str:
    """Write every table of ``catalog`` as a new snapshot under ``location``.

    The write fails if the snapshot already exists: snapshots are immutable, and a
    job must never overwrite the folder it is reading.
    """
    for field_name, table in _FIELD_TO_TABLE.items():
        getattr(catalog, field_name).write.mode("errorifexists").parquet(table_path(location, table))
    return location


def save_table(df: DataFrame, location: str, name: str, mode: str = "errorifexists") -> str:
    path = table_path(location, name)
    df.write.mode(mode).parquet(path)
    return path


def conform(df: DataFrame, schema) -> DataFrame:
    """``df`` shaped to a declared table schema: missing columns are added as NULL,
    present ones are cast (unparsable values become NULL), extra ones are dropped.

    This is how a table written by an older job, before a column was added, is read
    next to a current one.
    """
    from pyspark.sql import functions as F

    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
