"""Similar titles against comparing every title with every other."""

import random

from tunestar.operators.similarity import similar_texts
from tunestar.plans.inputs import CATALOG_TABLE
from tunestar.plans.matching import suggest_catalog_rows


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _titles(seed, n):
    rng = random.Random(seed)
    base = ["".join(rng.choice("abé ") for _ in range(rng.randint(0, 9))) for _ in range(n)]
    return base + [t[:2] + rng.choice("xa") + t[3:] for t in base]


def test_pairs_equal_comparing_everything(spark):
    left, right = _titles(1, 60), _titles(2, 80)  # one artist with very many titles
    frames = [
        spark.createDataFrame([(name, t) for t in texts for name in names] + [("A", None), (None, "ab")], "artist string, title string")
        for texts, names in ((left, "AB"), (right, "AC"))
    ]
    for most in (1, 2, 3):
        found = {tuple(r) for r in similar_texts(*frames, "title", ["artist"], most).collect()}
        assert found == {("A", a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= most}


def test_the_best_candidate_wins(spark):
    rows = [("SO3", "AR1", "Hello", 101.0), ("SO2", "AR1", "Helo", 100.0), ("SO1", "AR2", "HELLO ", 103.0),
            ("SO4", None, "Hello", 101.0), (None, "AR1", "Hello!", 100.0), ("SO5", "AR1", "Hi", None), ("SO0", "AR1", None, 1.0)]
    catalog = spark.createDataFrame([
        tuple({"song_id": s, "artist_id": a, "artist_name": " The  Band", "title": t, "duration": d}.get(f.name)
              for f in CATALOG_TABLE.fields) for s, a, t, d in rows
    ], CATALOG_TABLE)
    plays = spark.createDataFrame([
        ("hello", "the band", 100.0, 3), ("hello", "the band", None, 1), ("Help", "THE BAND", 100.0, 2),
        ("nothing", "the band", 1.0, 1), (None, "the band", 1.0, 1), ("hello", None, 1.0, 1), ("hi", "the band", 5.0, 1),
    ], "song string, artist string, length double, plays long")
    found = {(r.song, r.length): (r.song_id, r.artist_id, r.title_edits, r.length_diff)
             for r in suggest_catalog_rows(plays, catalog).collect()}
    assert found == {
        ("hello", 100.0): ("SO3", "AR1", 0, 1.0), ("hello", None): ("SO1", "AR2", 0, None),
        ("Help", 100.0): ("SO2", "AR1", 1, 0.0), ("hi", 5.0): ("SO5", "AR1", 0, None),
    }
