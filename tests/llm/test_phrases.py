"""Phrase mining and its compact counters against plain counting."""

import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tunestar.llm import collocations, counting_filter
from tunestar.llm.counting_filter import QuotientFilter

SCHEMA = "doc_id long, text string, lang string, score string, n int, word string"


def plain_phrases(rows, least=10, most=2000):
    """All rules applied to counters that hold every phrase."""
    counts, sizes = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        scored = []
        for phrase, a in own.items():
            if len(phrase) < 2 or a < least:
                continue
            longer = [b for p, b in own.items() if len(p) == 3 > len(phrase) and phrase in (p[:2], p[1:]) and b >= least]
            if any(100 * b >= 50 * a for b in longer):
                continue
            cuts = [(own[phrase[:k]], own[phrase[k:]], k) for k in range(1, len(phrase))]
            score, _, left, right = min((Fraction(10**6 * a * a, x * y).__floor__(), k, x, y) for x, y, k in cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    words = ["the", "The", "of", "new", "york", "city", "é", "日本", "ÄB", "a-b", "x\xa0y", "it's"]
    texts = [
        "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\v"]) for w in rng.choice(words, 300))
        for _ in range(12)
    ]
    texts += ["new york city " * 40, "no break " * 5000, "", None, " . ,\n", "one", "fix!ed"] + ["same text here"] * 11
    langs = ["en", "fr", None, "und"]
    return [(text, langs[i % 4]) for i, text in enumerate(texts)]


@pytest.mark.parametrize("chunk_bytes, most", [(1 << 24, 2000), (500, 5)])
def test_phrases_equal_plain_counting(spark, rows, chunk_bytes, most):
    docs = spark.createDataFrame([(i, t, lang, "s", 1, "w") for i, (t, lang) in enumerate(rows)], SCHEMA)
    found = collocations.mine_phrases(docs.repartition(3), most=most, chunk_bytes=chunk_bytes)
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, most=most)


def test_no_words_give_no_phrases(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert collocations.mine_phrases(empty).count() == 0
    silent = spark.createDataFrame([(1, None, "en", "s", 1, "w"), (2, " ., ", None, "s", 1, "w")], SCHEMA)
    assert collocations.mine_phrases(silent).count() == 0


def test_words_beyond_one_digit_stay_apart():
    numbers = np.array([1, 3, 4, 9, 0, 27, 2, 28, 3])
    pages, keys = collocations.pack_phrases(numbers, digits=3)
    found = []
    for page in np.unique(pages).tolist():
        words = collocations.unpack_phrases(page, keys[pages == np.uint64(page)], digits=3)
        found += zip(*(w.tolist() for w in words))
    pairs = [(1, 3, 0), (3, 4, 0), (4, 9, 0), (27, 2, 0), (2, 28, 0), (28, 3, 0)]
    assert sorted(found) == sorted([*pairs, (1, 3, 4), (3, 4, 9), (27, 2, 28), (2, 28, 3)])


@pytest.mark.parametrize("bits", [20, 63])
def test_filters_give_back_every_key_and_count(bits):
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 1 << bits, 5000, np.uint64)
    keys[:2000] = keys[0]
    parts = [counting_filter.add_up(part) for part in np.array_split(keys, 7)]
    merged = counting_filter.merge([QuotientFilter.of(*part, bits) for part in parts])
    assert dict(zip(*(x.tolist() for x in merged))) == Counter(keys.tolist())
    mixed = counting_filter.permute(keys)
    assert (counting_filter.restore(mixed) == keys).all() and len(np.unique(mixed)) == len(np.unique(keys))
    nothing = QuotientFilter.of(keys[:0], np.zeros(0, np.int64), bits)
    assert len(counting_filter.merge([nothing])[0]) == 0
