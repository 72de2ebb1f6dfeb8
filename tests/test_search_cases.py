"""Hand-written cases for the full-text and ranked searches, the backfill counters and text repair."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
import pytest
from catalogforge.plans import backfill
from catalogforge.sources.tables import load_catalog


def requests(spark, *queries):
    return spark.createDataFrame(
        [(i, q, None, None, None, None) for i, q in enumerate(queries)],
        "query_id long, q string, brand string, family string, supplier string, min_relevance double")


@pytest.fixture(scope="module")
def stored(spark, small):
    return load_catalog(spark, small)


def products(spark, stored, columns, rows):
    made = spark.createDataFrame(rows, columns)
    return stored.products.limit(0).unionByName(made, allowMissingColumns=True)


def test_backfill_counters(spark):
    outcomes = spark.createDataFrame(
        [("updated", True, False), ("no-ean", True, False), ("no-content", True, True), ("no-content", False, False)],
        "outcome string, has_response boolean, rejected boolean")
    assert tuple(backfill.backfill_summary(outcomes, 4).first()) == (4, 3, 1, 1, True)
    assert tuple(backfill.backfill_summary(outcomes).first()) == (4, 3, 1, 1, False)
