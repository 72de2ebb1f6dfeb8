"""The stored search index, fuzzy search and the review of vanished products."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from catalogforge import jobs
from catalogforge.plans import feed_reviews

VIEW = "product_id long, name string, description string, brand string, supplier_name string"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def view(spark):
    return spark.createDataFrame([
        (1, "Tornillo M8", "Caja de 100", "Ferrolux", None),
        (2, "Tuerca", None, None, "Suministros Ñ"),
        (3, "x", "", "Ferrolux", "ab"),
        (4, "Taco 😀 gris", "Taco", "Taco", "Taco"),
    ], VIEW)


def live(index):
    return rows(index.live().drop("generation").select("gram", "field", "product_id"))


def test_a_higher_threshold_only_removes_rows(spark, small):
    loose, strict = (rows(jobs.search_fuzzy(spark, small, t)) for t in (0.2, 0.5))
    assert len(loose) > len(strict) and not strict - loose
    with pytest.raises(ValueError):
        jobs.search_fuzzy(spark, small, 0)


def test_products_vanish_with_their_last_key(spark):
    def body(*ids):  # made-up replies
        return "<r><resultados>" + "".join(f"<ficha><id>{i}</id><nombre>n</nombre></ficha>" for i in ids) + "</resultados></r>"

    day = [dt.datetime(2030, 1, d) for d in range(1, 9)]
    responses = spark.createDataFrame([
        (1, "r", "s", "a", 200, body(1, 2, 3), day[0]), (1, "r", "s", "a", 200, body(1, 2, 3), day[0]),
        (2, "r", "s", "b", 200, body(2, 4, 6), day[1]),
        (3, "r", "s", "a", 200, body(1), day[2]),
        (4, "r", "s", "a", 500, None, day[3]),  # a failed fetch changes nothing
        (5, "r", "s", "c", 200, body(5, 3), day[4]),
        (6, "r", "s", "c", 200, body(), day[5]),  # an empty reply does
        (7, "r", "s", "b", 200, body(7), day[0]),  # landed late
    ], "response_seq long, run_id string, strategy string, term string, status int, body string, fetched_at timestamp")
    products = spark.createDataFrame([(3,), (3,), (1,), (9,), (None,)], "source_id long")
    found = {tuple(r) for r in feed_reviews.vanished_products(responses, products).collect()}
    assert found == {(3, day[4], 2, True), (5, day[4], 1, False), (7, day[0], 1, False)}
