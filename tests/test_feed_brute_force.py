"""The XML feed jobs against plain-Python versions that parse each body with the
standard library (``brute_feed``), over the smallest tables and the odd rows."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute_feed as bf
from catalogforge import jobs

FEED_JOBS = ("parse_feed_records", "split_rejects", "resolve_source_ids", "feed_variants", "feed_images",
             "feed_category_paths", "mine_gtins", "classify_packaging", "parse_decimals",
             "rebuild_catalog", "harvest_barcodes", "prefer_barcode", "ingest_summary")
CATALOG_JOBS = ("ingest_feed", "merge_brands", "merge_families", "merge_categories", "link_categories",
                "merge_images", "merge_product_eans", "backfill_barcodes")
LEGACY_JOBS = ("read_master_data", "read_product_pages", "ingest_legacy")
CATALOG_TABLES = ("cat_products", "cat_brands", "cat_families", "cat_categories", "cat_images", "cat_eans",
                  "cat_product_categories")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _rows(table) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in table)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def _read(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_job(spark, folder, name):
    got = _rows(getattr(jobs, name)(spark, folder).collect())
    want = _rows(getattr(bf, name)(_read(folder, "feed_responses")))
    assert got == want, f"{name}: {list((got - want).elements())[:2]} vs {list((want - got).elements())[:2]}"


@pytest.mark.parametrize("name", CATALOG_JOBS)
def test_catalog_merge(spark, folder, name):
    cat = {t: _read(folder, t) for t in CATALOG_TABLES}
    got = _rows(getattr(jobs, name)(spark, folder).collect())
    want = _rows(getattr(bf, name)(_read(folder, "feed_responses"), cat))
    assert got == want, f"{name}: {list((got - want).elements())[:2]} vs {list((want - got).elements())[:2]}"


@pytest.mark.parametrize("name", LEGACY_JOBS)
def test_legacy_reader(spark, folder, name):
    got = _rows(getattr(jobs, name)(spark, folder).collect())
    want = _rows(getattr(bf, name)(_read(folder, "legacy_documents")))
    assert got == want


def test_strict_harvest(spark, folder):
    got = _rows(jobs.harvest_barcodes(spark, folder, "strict").collect())
    assert got == _rows(bf.harvest_barcodes(_read(folder, "feed_responses"), "strict"))


def test_new_ids_follow_first_sighting(spark, folder):
    ids = jobs.assign_ids(spark, folder).collect()
    top = max(p["product_id"] for p in _read(folder, "cat_products"))
    new = sorted((r for r in ids if r["first_seq"] is not None), key=lambda r: (r["first_seq"], r["first_pos"]))
    assert all(r["product_id"] > top for r in new)
    assert [r["product_id"] for r in new] == sorted(r["product_id"] for r in new)
    assert len({r["product_id"] for r in ids}) == len(ids)
