"""Neighbours, components, toxicity and URL verdicts on small rows."""

import numpy as np

from tunestar.llm import neighbours, toxicity, url_filter
from tunestar.llm.url_filter import filter_urls
from tunestar.operators.components import connected_components


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTORS_PER_TASK", 60)
    rng = np.random.default_rng(0)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 16)) + 2 * rng.normal(size=(5, 16))[np.arange(300) % 5])]
    rows += [(i, rows[10][1]) for i in range(300, 330)]
    odd = [(400, None), (401, []), (402, [0.0] * 16), (403, [float("nan")] * 16), (404, [None] * 16), (405, [1.0, 2.0])]
    kind = "vec_id long, embedding array<double>"
    frame = spark.createDataFrame(rows + odd + rows[:3], kind)
    found = {}
    for r in neighbours.nearest_vectors(frame, frame.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    shared = 0
    for i in range(0, 330, 10):
        scores = (units @ units[i]).round(12)
        want = [int(j) for j in np.lexsort((ids, -scores)) if j != i][:5]
        shared += len(set(want) & set(found[i]))
    assert set(found) == set(range(0, 330, 10)) and shared >= 0.9 * 5 * len(found)
    assert found[10] == [300, 301, 302, 303, 304] and found[320] == [10, 300, 301, 302, 303]
    assert neighbours.nearest_vectors(frame.limit(0), frame.limit(0)).count() == 0


def test_repeated_rows_hide_no_neighbour(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(3).normal(size=(40, 16)))]
    once, often = (spark.createDataFrame(rows * n, "vec_id long, embedding array<double>") for n in (1, 7))
    want, got = (sorted(map(tuple, neighbours.nearest_vectors(x, once).collect())) for x in (once, often))
    assert len(want) == 5 * len(rows) and [x[:3] for x in got] == [x[:3] for x in want]


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (3, 4)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)}


def test_segments_join_only_where_that_raises_the_score():
    assert toxicity.maximal_segments(np.array([3, -1, 2, -5, 1, -2, 4.0])) == [(0, 3, 4.0), (4, 5, 1.0), (6, 7, 4.0)]


def test_toxic_documents_score_higher_also_unseen_ones(spark):
    rng = np.random.default_rng(1)
    clean = [f"{a}{b}" for a in ("ta", "mo", "li", "ser") for b in ("n", "ra", "kel", "st", "vo")]
    texts = {i: rng.choice(clean, 80).tolist() for i in range(300)}
    for i in range(0, 300, 3):
        for at in rng.choice(80, 5):
            texts[i][at] = "vexu" + str(rng.choice(["r", "lo", "min"]))  # invented insults
    rows = [(i, " ".join(t), "x") for i, t in texts.items()] + [(900, None, "x"), (901, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs.select("doc_id", "text"), model).collect()}
    unseen = [(scores[i] >= toxicity.THRESHOLD) == (i % 3 == 0) for i in range(200, 300)]
    assert np.mean(unseen) > 0.95 and scores[900] < toxicity.THRESHOLD and scores[901] == scores[900]
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() < 210
    blank = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.drop_toxic(docs, blank).count() == len(rows)


def test_a_word_that_only_toxic_documents_use_can_be_very_common(spark):
    # Made-up texts; every fifth one is clean.
    docs = spark.range(10_000).selectExpr("id as doc_id", "if(id % 5 = 0, 'good morning', 'horrible') as text")
    model = toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 5 > 0) as toxic"))
    assert model.scores["horrible"] == toxicity.MOST_SCORE > 0 > model.scores["morning"]
    assert model.probability(model.evidence("horrible " * 3)) > model.probability(model.evidence("good morning"))


def test_urls_follow_the_longest_rule_then_the_list(spark):
    urls = [
        "http://A.com/x", "https://example.com/en/1", "https://www.Example.com/en/1#a", "http://b.net/es/2",
        "http://other.org/p/5.html?utm_source=f", "http://m.other.org/p/5/", "http://other.org/p/6", "no address", None,
        "http://notexample.com/en/", "http://b.com",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = spark.createDataFrame([("https://www.other.org/p/5",), (None,), ("https://www.other.org/p/5",)], "url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, blocked).collect()}
    assert found == {
        0: ("a.com", "/x", "com/", "allow"), 1: ("example.com", "/en/1", "example.com/en/", "block"),
        2: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 3: ("b.net", "/es/2", "net/es/", "block"),
        4: ("other.org", "/p/5.html", None, "block"), 5: ("m.other.org", "/p/5/", None, "block"),
        6: ("other.org", "/p/6", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("notexample.com", "/en/", "com/", "allow"), 10: ("b.com", "", None, "allow"),
    }
    assert filter_urls(pages.limit(0), blocked.limit(0)).count() == 0


def test_a_full_filter_changes_no_verdict(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MOST_BLOCKS", 1)
    hosts = ["a.com", "example.com", "www.example.com", "b.net", "c.org", "d.io"]
    urls = [f"https://{h}{p}{i}" for h in hosts for p in ("/en/", "/es/", "/fr/", "/") for i in range(40)]
    urls += urls[:9] + [None, "", "://", "no host"]
    listed = [u for u in urls[::3] if u] * 2
    schema = "page_id long, url string, host string, verdict int, page string, block int"
    pages = spark.createDataFrame([(i, u, "h", 1, "p", 2) for i, u in enumerate(urls)], schema)
    found = filter_urls(pages, spark.createDataFrame([(u,) for u in listed], "url string")).collect()

    def verdict(url):
        host, _, path = (url or "").partition("://")[2].partition("/")
        fits = [
            (len(h + p), v) for h, p, v in url_filter.RULES
            if (host == h or host.endswith(f".{h}")) and f"/{path}".startswith(p)
        ]
        bare = (url or "").replace("www.", "")
        on_list = bool(host) and bare in {u.replace("www.", "") for u in listed}
        return max(fits)[1] if fits else "block" if on_list else "allow"

    assert {r.page_id: r.verdict for r in found} == {i: verdict(u) for i, u in enumerate(urls)}
