"""The stream of all catalog tables, and the comparison of two catalogs."""

from __future__ import annotations

import os
from collections import Counter

from catalogforge import jobs
from catalogforge.plans import comparison, ingest
from catalogforge.sources.tables import load_catalog, read_table


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_comparison_marks_what_one_side_lacks(spark):
    old = [("brands", None, "A", "x", None, None, None), ("brands", None, "A", "x", None, None, None),
           ("brands", None, "B", None, None, None, None), ("images", 1, "u", None, None, None, True),
           ("links", 1, "10", None, None, None, None)]
    new = [("brands", None, "A", "x ", None, None, None), ("brands", None, "B", None, None, None, None),
           ("images", 2, "u", None, None, None, True), ("images", 1, "u", None, None, None, None)]
    got = comparison.compare_rows(*[spark.createDataFrame(t, comparison.LAYOUT) for t in (old, new)])
    assert rows(got) == Counter([
        ("before", *old[0]), ("after", *new[0]), ("before", *old[3]), ("after", *new[3]),
        ("removed", *old[4]), ("added", *new[2])])


def test_reconciling_equals_plain_set_differences(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        base = os.path.join(data_dir, folder)
        parts = ingest.parse_feed(read_table(spark, base, "feed_responses"), persist=True)
        old = set(rows(comparison.stored_rows(load_catalog(spark, base))))
        new = set(rows(comparison.merged_rows(None, parts)))
        old_keys, new_keys = {r[:3] for r in old}, {r[:3] for r in new}
        want = {("before" if r[:3] in new_keys else "removed", *r) for r in old - new} \
            | {("after" if r[:3] in old_keys else "added", *r) for r in new - old}
        assert rows(jobs.reconcile_catalog(spark, base)) == Counter(want), folder
