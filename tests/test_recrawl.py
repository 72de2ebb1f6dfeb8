"""The plan for crawling again, against choosing one key at a time."""

from __future__ import annotations

import os
from collections import defaultdict

from catalogforge import jobs
from catalogforge.operators import records as rec
from catalogforge.sources import feed


def one_at_a_time(pairs):
    returned = defaultdict(set)
    for strategy, term, source_id in pairs:
        returned[strategy, term].add(source_id)
    left, plan = {k: set(v) for k, v in returned.items()}, []
    while any(left.values()):
        key = min(left, key=lambda k: (-len(left[k]), [part.encode() for part in k]))
        gained = left[key].copy()
        plan.append((len(plan) + 1, *key, len(gained), len(returned[key])))
        for products in left.values():
            products -= gained
    return plan


def test_plan_equals_one_key_at_a_time(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        base = os.path.join(data_dir, folder)
        responses = spark.read.parquet(os.path.join(base, "feed_responses.parquet"))
        keys = {r["response_seq"]: (r["strategy"], r["term"]) for r in responses.collect()}
        ids = rec.resolve_source_ids(feed.accepted_records(responses)).where("source_id IS NOT NULL").collect()
        assert sorted(map(tuple, jobs.plan_recrawl(spark, base).collect())) == \
            one_at_a_time((*keys[r["response_seq"]], r["source_id"]) for r in ids), folder
