"""The text jobs over folders of small tables, against plain-Python versions of their results."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest

from catalogforge.llm import queries

ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(f"{pick.choice(['Alpha', 'beta', 'gamma', 'été'])}{pick.randint(0, 40)}" for _ in range(n))


def save(spark, base, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(base, f"{name}.parquet"))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Documents with invented insults, symbols for bad quality and passages of the items."""
    base = str(tmp_path_factory.mktemp("texts"))
    items = [(f"i{k}", prose(1000 + k, n)) for k, n in enumerate((10, 14, 3, 30))] + [("none", None), ("i0b", prose(1000, 10))]
    texts = [prose(i, 40) + (" zonk blargh" if i % 5 == 0 else "") + (" ### $$$ %%%" * 9 if i % 3 == 0 else "")
             for i in range(300)]
    texts[7] += " " + items[0][1].upper().replace("ÉTÉ", "été")
    texts[8] = f"{items[3][1]} {items[2][1]}; {items[1][1]}"
    texts += [None, "", " \n", "?!", items[2][1]]
    save(spark, base, "documents", [(i, t, "s", "fr" if i % 2 else "en", "x") for i, t in enumerate(texts)],
         "doc_id long, text string, source string, lang string, score string")
    save(spark, base, "labels", [(i, int(i % 3 > 0), int(i % 5 == 0)) for i in range(300)],
         "doc_id long, quality int, toxic int")
    save(spark, base, "benchmark", items, "item_id string, text string")
    return base


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory, base):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{base}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job, label, threshold", [("score_quality", lambda i: i % 3 > 0, 0.5),
                                                   ("score_toxicity", lambda i: i % 5 == 0, 0.7)])
def test_scores_hold_for_documents_kept_from_learning(spark, base, empty, job, label, threshold):
    rows = {r["doc_id"]: r for r in getattr(queries, job)(spark, base).collect()}
    assert sorted(rows) == list(range(305))
    for i, row in rows.items():
        assert row["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= threshold)
    judged = [rows[i]["predicted"] == label(i) for i in range(300) if rows[i]["held_out"] and i != 8]
    assert sum(judged) >= 0.95 * len(judged)
    assert getattr(queries, job)(spark, empty).collect() == []


def test_leaks_equal_a_search_for_every_window(spark, base, empty):
    docs = spark.read.parquet(f"{base}/documents.parquet").collect()
    items = {r["item_id"]: ITEM_WORD.findall(lower(r["text"])) for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()}
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.find_benchmark_leaks(spark, base).collect()}
    assert len(got) == len(docs)
    for doc in docs:
        words, hit, found = ITEM_WORD.findall(lower(doc["text"])), set(), set()
        for item, text in items.items():
            size = min(10, len(text))
            windows = {tuple(text[i:i + size]) for i in range(len(text) - size + 1)} if text else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    found.add(item)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert got[doc["doc_id"]] == (len(words), len(hit), len(found), digest, bool(hit)), doc["doc_id"]
    assert sum(row[-1] for row in got.values()) >= 3
    assert queries.find_benchmark_leaks(spark, empty).collect() == []
