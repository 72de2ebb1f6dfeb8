"""Barcode backfill: fill missing product barcodes from landed per-product lookups.

Every candidate is processed in one pass (no per-row requests): candidates are
joined to the latest landed 'ean' response whose term is their source id, the
codes of that response are harvested with native XML and array expressions, and
each candidate gets an outcome. A dry run computes the same outcomes and writes
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogforge.functions import barcodes as bc
from catalogforge.functions.text import strip_ws
from catalogforge.operators import records as rec
from catalogforge.operators.ranking import global_rank, top_k
from catalogforge.sources import feed
from catalogforge.sources.tables import Catalog, save_catalog

# Paths of barcode tags in a response: the variant barcodes, then any barcode tag.
VARIANT_EAN_XPATH = "//referencias/referencia/ean/text()"
ANY_EAN_XPATH = "//ean/text()"
# Preferred barcode lengths when one code must be chosen for a product.
PREFERRED_LENGTHS = (13, 14, 12, 8)
MODES = ("lenient", "strict", "mined")


def _normalizer(mode: str):
    if mode == "lenient":
        return bc.normalize_lenient
    if mode == "strict":
        return bc.normalize_strict
    raise ValueError(f"unknown barcode mode {mode!r}")


def _codes(texts: Column, mode: str) -> Column:
    norm = _normalizer(mode)
    cleaned = F.transform(texts, lambda t: norm(strip_ws(t)))
    return F.array_distinct(F.filter(cleaned, lambda c: c.isNotNull()))


def harvest_barcodes(responses: DataFrame, mode: str = "lenient") -> DataFrame:
    """Distinct normalised barcodes of each parsed 200 response, in document order.

    The codes of variant barcode tags are used; when none survives, those of any
    barcode tag anywhere in the body. Bodies are only handed to the XPath parser
    once they are known to be well-formed.
    """
    shredded = feed.shred_responses(feed.drop_replays(responses), keep_body=True)
    primary = _codes(F.xpath(F.col("body"), F.lit(VARIANT_EAN_XPATH)), mode)
    fallback = _codes(F.xpath(F.col("body"), F.lit(ANY_EAN_XPATH)), mode)
    codes = F.when(F.size(primary) > 0, primary).otherwise(fallback)
    # Accepted responses carry one result, rejected ones none. Keeping the choice in
    # the exploded column (not a filter on ``reason``) stops the optimizer from
    # pushing the test below the parse and parsing every body twice.
    result = F.when(F.col("reason").isNull(), F.array(F.struct(codes.alias("codes"))))
    return (shredded.select("response_seq", "term", F.explode_outer(result).alias("_r"))
            .where(F.col("_r").isNotNull()).select("response_seq", "term", "_r.codes"))


def prefer_barcode(harvested: DataFrame) -> DataFrame:
    """One code per response: the first of length 13, else 14, else 12, else 8."""
    return harvested.select("response_seq",
                            bc.first_by_length(F.col("codes"), PREFERRED_LENGTHS).alias("best"))


def missing_barcodes(products: DataFrame, limit: int | None = None) -> DataFrame:
    """Products without a barcode that can be looked up by source id, by product id."""
    cands = products.where(F.col("ean").isNull() & F.col("source_id").isNotNull()) \
        .select("product_id", "source_id")
    if limit is not None:
        ranked = top_k(cands, [F.asc("product_id")], limit)
    else:
        ranked = global_rank(cands, [F.asc("product_id")])
    return ranked.select("product_id", "source_id", F.col("rank").cast("bigint").alias("rank"))


def backfill_outcomes(products: DataFrame, responses: DataFrame, mode: str = "lenient",
                      limit: int | None = None) -> DataFrame:
    """One row per candidate: its latest lookup response, the outcome and the barcode.

    outcome is 'no-content' without a response or with a rejected one, 'no-ean' when
    no code is found, else 'updated'. The response is not checked to describe the
    product. Extra columns ``has_response`` and ``rejected`` feed the run summary.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    cands = missing_barcodes(products, limit)
    lookups = feed.drop_replays(responses.where(F.col("strategy") == "ean"))
    keyed = lookups.select("response_seq", strip_ws(F.col("term")).alias("_term"))
    latest = (cands.join(keyed, cands["source_id"].cast("string") == keyed["_term"])
              .groupBy("product_id").agg(F.max("response_seq").alias("response_seq")))
    shredded = feed.shred_responses(lookups.join(latest.select("response_seq").distinct(),
                                                 "response_seq", "left_semi"), keep_body=True)
    if mode == "mined":
        first_records = shredded.select("response_seq", "reason", F.get("fichas", 0).alias("f")) \
            .select("response_seq", "reason", *feed.record_fields(F.col("f")))
        found = first_records.select("response_seq", "reason", F.get(rec.mined_codes(), 0).alias("_code"))
    else:
        primary = _codes(F.xpath(F.col("body"), F.lit(VARIANT_EAN_XPATH)), mode)
        fallback = _codes(F.xpath(F.col("body"), F.lit(ANY_EAN_XPATH)), mode)
        codes = F.when(F.size(primary) > 0, primary).otherwise(fallback)
        # Only bodies known to be well-formed reach the XPath parser.
        best = F.when(F.col("reason").isNull(), bc.first_by_length(codes, PREFERRED_LENGTHS))
        found = shredded.select("response_seq", "reason", best.alias("_code"))
    joined = cands.join(latest, "product_id", "left").join(found, "response_seq", "left")
    has_response = F.col("response_seq").isNotNull()
    rejected = has_response & F.col("reason").isNotNull()
    outcome = (F.when(~has_response | rejected, F.lit("no-content"))
               .when(F.col("_code").isNull(), F.lit("no-ean"))
               .otherwise(F.lit("updated")))
    return joined.select("product_id", "source_id", outcome.alias("outcome"),
                         F.when(outcome == "updated", F.col("_code")).alias("ean"),
                         has_response.alias("has_response"), rejected.alias("rejected"))


def backfill_summary(outcomes: DataFrame, limit: int | None = None) -> DataFrame:
    """Counters of one run: scanned, tried, updated, errors and whether more remain."""
    agg = outcomes.agg(
        F.count(F.lit(1)).alias("scanned"),
        F.count_if("has_response").cast("bigint").alias("tried"),
        F.count_if(F.col("outcome") == "updated").cast("bigint").alias("updated"),
        F.count_if((F.col("outcome") == "no-content") & F.col("rejected")).cast("bigint").alias("errors"))
    more = F.lit(limit is not None) & (F.col("scanned") == F.lit(limit if limit is not None else -1))
    return agg.select("scanned", "tried", "updated", "errors", more.alias("more"))


def backfill_details(outcomes: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` outcomes by product id."""
    return outcomes.orderBy("product_id").limit(n).select("product_id", "source_id", "outcome", "ean")


def apply_barcodes(products: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Products with the found barcodes filled in (a keyed update)."""
    patch = outcomes.where(F.col("outcome") == "updated").select("product_id", F.col("ean").alias("_new"))
    return products.join(patch, "product_id", "left") \
        .withColumn("ean", F.coalesce("_new", "ean")).drop("_new")


def run_backfill(catalog: Catalog, responses: DataFrame, out_dir: str | None, mode: str = "lenient",
                 limit: int | None = None, dry_run: bool = False) -> dict:
    """Compute outcomes, write the catalog with filled barcodes (unless a dry run) and
    report the counters and the first details."""
    outcomes = backfill_outcomes(catalog.products, responses, mode, limit)
    summary = backfill_summary(outcomes, limit).first().asDict()
    details = [r.asDict() for r in backfill_details(outcomes).collect()]
    if not dry_run:
        if out_dir is None:
            raise ValueError("out_dir is required unless dry_run")
        save_catalog(catalog.replace(products=apply_barcodes(catalog.products, outcomes)), out_dir)
    return {"summary": summary, "details": details, "written": not dry_run}


# The candidate list in plain SQL (DuckDB), for the tests.
MISSING_BARCODES_SQL = """
SELECT product_id, source_id, row_number() OVER (ORDER BY product_id) AS rank
FROM cat_products WHERE ean IS NULL AND source_id IS NOT NULL
"""
