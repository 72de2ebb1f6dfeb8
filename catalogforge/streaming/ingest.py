"""Continuous ingest: merge newly landed feed responses into the catalog as a stream.

The catalog snapshot is the stream's state. Micro-batch n reads snapshot n-1,
merges the batch's records and writes snapshot n into a new folder, then commits
it (see ``commits``); a replayed batch recomputes the same snapshot from the same
inputs. The checkpoint makes a stopped or crashed query resume after the last
committed offsets.

To make the result independent of batch boundaries, the snapshot keeps, for
every product field, the arrival order ``(origin, response_seq, record_pos)`` of
the value it holds, and keyless products keep the position of their record. A
late or replayed row is then merged exactly as the one-shot batch job merges it:
a field takes the value with the greatest order, and a replayed keyless record
finds its own product instead of creating another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogforge.operators import merge as mg
from catalogforge.plans import ingest
from catalogforge.sources.tables import Catalog
from catalogforge.streaming import commits

FIELDS = ("name",) + mg.PRODUCT_FIELDS
_OWN = "struct<seq:bigint,pos:int>"


def initial_state(catalog: Catalog | None, spark: SparkSession) -> DataFrame:
    """The state before any batch: the stored products, all ordered before the feed."""
    cols = ["product_id", "source_id", *FIELDS, "created_at"]
    if catalog is None:
        empty = "product_id bigint, source_id bigint, name string, description string, brand string, " \
                "family string, ean string, price decimal(12,2), image_url string, thumb_url string, " \
                "supplier_name string, supplier_cif string, relevance decimal(5,2), catalog_id string, " \
                "created_at timestamp"
        base = spark.createDataFrame([], empty)
    else:
        base = mg.stored_products_named(catalog.products, catalog.brands, catalog.families).select(*cols)
    return base.select(*cols, F.lit(False).alias("is_new"), F.lit(None).cast(_OWN).alias("_own"),
                       *[mg.stored_order(seq=F.col("product_id")).alias(f"_o_{f}") for f in FIELDS])


def merge_state(prev: DataFrame, fed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Merge fed product rows (``merge.product_columns``) into an order-keeping state."""
    own = F.when(F.col("source_id").isNull(),
                 F.struct(F.col("response_seq").alias("seq"), F.col("record_pos").alias("pos")))
    fed_rows = fed.select(
        "source_id", *FIELDS, F.lit(None).cast("bigint").alias("product_id"),
        F.lit(None).cast("timestamp").alias("created_at"), F.lit(None).cast("boolean").alias("is_new"),
        own.cast(_OWN).alias("_own"),
        F.struct(F.col("response_seq").alias("seq"), F.col("record_pos").alias("pos")).alias("_first"),
        *[mg.record_order().alias(f"_o_{f}") for f in FIELDS])
    prev_rows = prev.withColumn("_first", F.lit(None).cast(_OWN)).select(*fed_rows.columns)
    rows = prev_rows.unionByName(fed_rows)
    key = F.struct(F.col("source_id").alias("s"),
                   F.when(F.col("source_id").isNull() & F.col("_own").isNull(), F.col("product_id")).alias("p"),
                   F.col("_own").alias("r"))
    aggs = [F.first("source_id", ignorenulls=True).alias("source_id"),
            F.max("product_id").alias("product_id"), F.max("created_at").alias("created_at"),
            F.first("is_new", ignorenulls=True).alias("is_new"), F.max("_own").alias("_own"),
            F.min("_first").alias("_first")]
    for f in FIELDS:
        order = F.col(f"_o_{f}") if f == "name" else F.when(F.col(f).isNotNull(), F.col(f"_o_{f}"))
        aggs += [F.max_by(f, order).alias(f), F.max(order).alias(f"_o_{f}")]
    merged = rows.groupBy(key.alias("_key")).agg(*aggs).drop("_key")
    numbered = ingest.assign_ids(merged.withColumn("is_new", F.coalesce("is_new", F.lit(True))), prev,
                                 "product_id", F.col("_first"), run_ts)
    return numbered.drop("_first").select(*prev.columns)


def product_result(state: DataFrame) -> DataFrame:
    return state.select("source_id", *FIELDS, "is_new")


def run_batch(batch: DataFrame, batch_id: int, root: str, catalog: Catalog | None) -> str:
    """Process one micro-batch: read snapshot n-1, merge, write and commit snapshot n."""
    spark = batch.sparkSession
    previous = commits.latest_folder(spark, root, before=batch_id)
    prev = initial_state(catalog, spark) if previous is None else spark.read.parquet(f"{previous[1]}/products")
    parts = ingest.parse_feed(batch)
    run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    state = merge_state(prev, parts.fed, run_ts)
    folder = commits.new_folder(root, batch_id)
    state.write.parquet(f"{folder}/products")
    parts.rejects.write.parquet(f"{folder}/rejects")
    commits.commit(spark, root, batch_id, folder)
    return folder


def start_ingest_stream(spark: SparkSession, landing_dir: str, root: str, checkpoint: str, schema,
                        catalog: Catalog | None = None, file_glob: str = "*.parquet",
                        trigger: str | None = None, max_files_per_trigger: int | None = None,
                        recursive: bool = False):
    """Start merging responses landing in ``landing_dir`` into snapshots under ``root``.

    ``trigger`` None runs until caught up (availableNow); an interval such as
    '1 minute' runs periodically. With ``recursive`` files in sub-folders of the
    landing folder are read too.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(lambda df, bid: run_batch(df, bid, root, catalog)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def latest_products(spark: SparkSession, root: str) -> DataFrame:
    latest = commits.latest_folder(spark, root)
    if latest is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return product_result(spark.read.parquet(f"{latest[1]}/products"))
