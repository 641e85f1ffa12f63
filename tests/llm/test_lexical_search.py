"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tunestar.llm import lexical_search

DOCS = "doc_id long, text string, item_id string, score string, n int, rank int"
ITEMS = "item_id long, text string, doc_id int"
WORDS = "alpha Bravo charlie delta echo2 foxtrot ünï 日本 É a the of".split()


def plain_terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lowered))


def plain_search(docs, items, most=10):
    bags = [(doc_id, plain_terms(text)) for doc_id, text in docs]
    with_terms = [bag for _, bag in bags if bag]
    total = sum(bag.total() for bag in with_terms)
    found = []
    for item_id, text in set(items):
        scores = []
        for doc_id, bag in bags:
            score = 0
            for term in plain_terms(text):
                if bag[term]:
                    df = sum(term in other for other in with_terms)
                    weight = math.floor(1000 * math.log((2 * len(with_terms) + 2) / (2 * df + 1)))
                    m = 10 + 90 * bag.total() * len(with_terms) // total
                    score += weight * (10**9 * bag[term] // (1000 * bag[term] + 8 * m))
            if score > 0:
                scores.append((-score, -math.inf if doc_id is None else doc_id, doc_id))
        found += [(item_id, i, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(WORDS, rng.integers(1, 30))) for _ in range(60)]
    texts += ["alpha bravo, Charlie!"] * 25 + ["x" * 50_000 + " alpha", "delta " * 20_000, "", None, " ... "]
    docs = [(i * 7 % 101, text) for i, text in enumerate(texts)] + [(None, "alpha bravo"), (3, "echo2"), (3, "echo2")]
    items = [(1, "Alpha alpha bravo; CHARLIE"), (1, "Alpha alpha bravo; CHARLIE"), (1, "delta"), (2, "ünï É 日本"),
             (3, None), (4, ""), (5, "nowhere"), (None, "echo2 the the of")]
    return docs, items


@pytest.mark.parametrize("item_bytes", [1 << 20, 20])
def test_results_equal_scoring_everything(spark, rows, item_bytes):
    docs, items = rows
    frame = spark.createDataFrame([(*doc, "i", "s", 1, 2) for doc in docs], DOCS).repartition(3)
    sought = spark.createDataFrame([(*item, 9) for item in items], ITEMS)
    found = lexical_search.search_documents(frame, sought, item_bytes=item_bytes).collect()
    assert sorted(map(tuple, found), key=repr) == plain_search(docs, items)


def test_nothing_to_search_gives_no_results(spark, rows):
    docs = spark.createDataFrame([(1, "alpha", "i", "s", 1, 2)], DOCS)
    items = spark.createDataFrame([(1, "alpha", 9)], ITEMS)
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0


def test_best_of_many_batches_are_kept(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "CLASSES_PER_BATCH", 4)
    docs = [(100 - i, "alpha " * (i % 9 + 1) + "bravo " * (i % 5)) for i in range(100)]
    frame = spark.createDataFrame([(*doc, "i", "s", 1, 2) for doc in docs], DOCS).coalesce(1)
    items = [(1, "alpha"), (2, "bravo")]
    found = lexical_search.search_documents(frame, spark.createDataFrame([(*i, 9) for i in items], ITEMS))
    assert sorted(map(tuple, found.collect()), key=repr) == plain_search(docs, items)
