"""The n-gram join, ranked search and the trie of openings against plain-Python versions.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest

from catalogforge.llm import ngram_join, prefix_trie, ranked_search


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def variants(seed: int, groups: int, members: int, words: int, changes: int) -> list[str]:
    """Groups of texts that differ from one another in a few words."""
    rng = random.Random(seed)
    out = []
    for _ in range(groups):
        base = [f"w{rng.randrange(500)}" for _ in range(words)]
        for _ in range(members):
            text = list(base)
            for _ in range(rng.randrange(changes)):
                text[rng.randrange(words)] = f"w{rng.randrange(500)}"
            out.append(" ".join(text))
    return out


def joined(rows, size, percent):
    """Compare every pair of documents."""
    sets = []
    for _, text in rows:
        words = lower(text).split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root, links = list(range(len(rows))), Counter()

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, left in enumerate(sets):
        for b in range(a):
            if left and sets[b] and 100 * len(left & sets[b]) >= percent * len(left | sets[b]):
                links.update((a, b))
                root[find(a)] = find(b)
    least = {}
    for k, (name, _) in enumerate(rows):
        if name is not None:
            least[find(k)] = min(name, least.get(find(k), name))
    return Counter((name, len(sets[k]), least.get(find(k)), links[k]) for k, (name, _) in enumerate(rows))


@pytest.mark.parametrize("sets, parts", [(1024, 32), (8, 32), (8, 1)])
def test_every_similar_pair_is_joined_once(spark, monkeypatch, sets, parts):
    # Small blocks make the same groups meet in several blocks, or at each of their n-grams.
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", sets)
    monkeypatch.setattr(ngram_join, "MOST_PARTS", parts)
    texts = variants(1, 12, 4, 40, 5) + variants(2, 1, 40, 60, 6) + variants(3, 6, 3, 5, 2)
    texts += ["", None, " \n", "one", "ONE", "one two", "Ünico", "ünico", *texts[:5]]
    rows = [(k, t) for k, t in enumerate(texts)] + [(3, "shared id"), (None, texts[0]), (None, "alone without an id")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ngrams string")
    for size, percent in ((4, 85), (5, 80)):
        found = ngram_join.ngram_join(docs, size, percent)
        assert Counter(tuple(r) for r in found.collect()) == joined(rows, size, percent)
    assert ngram_join.ngram_join(docs.limit(0)).count() == 0


def terms(text):
    out = "".join(c if c.isascii() and c.isalnum() or ord(c) > 127 else " " for c in lower(text))
    return out.split(" ")


def test_ranked_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    monkeypatch.setattr(ranked_search, "AT_ONCE", 2)
    texts = variants(4, 30, 5, 30, 9) + ["", None, "...", "Ñandú ñandú w1", "w1", "W1", "w1 w1 w1"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "w1 w2")], "doc_id long, text string").repartition(3)
    asked = [("a", "w1 w2 w3, w4; w5"), ("b", "ñandú"), ("c", ""), ("d", None), ("e", "nowhere"), ("f", texts[7])]
    bags = {k: Counter(w for w in terms(t) if w) for k, t in [*enumerate(texts), (math.inf, "w1 w2")]}
    bags = {k: bag for k, bag in bags.items() if bag}
    total = sum(sum(bag.values()) for bag in bags.values())
    expected = set()
    for item, text in asked:
        scores = Counter()
        for term in {w for w in terms(text) if w}:
            holding = [k for k, bag in bags.items() if term in bag]
            weight = math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * len(holding) + 1)))
            for k in holding:
                length = 50 + 50 * sum(bags[k].values()) * len(bags) // total
                scores[k] += weight * (1_000_000_000 * bags[k][term] // (1000 * bags[k][term] + 20 * length))
        best = sorted((-s, k) for k, s in scores.items() if s > 0)[:7]
        expected |= {(item, n + 1, None if k == math.inf else k, -s) for n, (s, k) in enumerate(best)}
    items = spark.createDataFrame(asked, "item_id string, text string")
    for block in (1, 1 << 20):  # one query at a time, then all at once
        found = ranked_search.ranked_search(docs, items, k=7, query_chars=block)
        assert {tuple(r) for r in found.collect()} == expected
    assert ranked_search.ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_search(docs, items.limit(0)).count() == 0


def test_trie_equals_listing_every_opening(spark):
    rng = random.Random(5)
    talks = {k: [(rng.choice(["user", "bot"]), rng.choice(["a", "bb", "ñ😀", ""])) for _ in range(rng.choice([0, 1, 2, 3, 5, 9, 17]))]
             for k in range(60)}
    talks[60] = talks[59]
    turns = [(k, n, role, text or None) for k, talk in talks.items() for n, (role, text) in enumerate(talk)]
    trie = prefix_trie.prefix_trie(spark.createDataFrame(turns, "conv_id long, position long, role string, text string"),
                                   spark.createDataFrame([(k,) for k in talks], "conv_id long"))
    members = defaultdict(list)
    for k, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(k)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for opening, who in members.items():
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += not children[opening]
            saved[opening[:depth]] += (len(who) - 1) * len(opening[-1][1]) if opening else 0
    expected = {(min(who), len(p), min(members[p[:-1]]) if p else None, len(who), children[p], leaves[p], saved[p])
                for p, who in members.items()}
    assert {tuple(r) for r in trie.nodes.collect()} == expected
    ends = defaultdict(list)
    for k, talk in talks.items():
        ends[min(members[tuple(talk)]), len(talk)].append(str(k))
    assert {tuple(r) for r in prefix_trie.digest_ends(trie.ends).collect()} == {
        (*node, hashlib.sha256(",".join(who).encode()).hexdigest()) for node, who in ends.items()}


def test_turns_are_numbered_and_no_conversation_gives_no_node(spark):
    turns = spark.createDataFrame([(1, 5, "u", "b"), (1, None, None, "a"), (1, 5, "u", "a"), (2, 3, "u", None)],
                                  "conv_id long, turn long, role string, text string")
    assert {tuple(r) for r in prefix_trie.number_turns(turns).collect()} == {
        (1, 0, "", "a"), (1, 1, "u", "a"), (1, 2, "u", "b"), (2, 0, "u", "")}
    nothing = prefix_trie.number_turns(turns.limit(0))
    assert prefix_trie.prefix_trie(nothing, nothing).nodes.count() == 0
