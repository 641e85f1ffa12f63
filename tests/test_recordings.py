"""Ids of one recording, where a title has very many entries or forms a long chain."""

from tunestar.plans.recordings import canonical_ids

SCHEMA = "song_id string, title string, artist_name string, duration double"


def test_chains_cells_and_odd_rows(spark):
    chain = [(f"C{i:03}", "Long  Song" if i % 2 else " long song ", "Band", 100 + i * 0.004) for i in range(200)]
    rows = chain + [("D1", "long song", "band", 105.0), ("D2", "Long Song", "Other", 100.0), ("D3", None, "Band", 100.0),
                    ("D4", "long song", "Band", float("nan")), (None, "long song", "Band", 105.002), ("D2", "x", "y", 1.0),
                    ("E1", "x", "Y", 1.0049), ("E2", "x", "y", 1.011)]
    found = {r.song_id: (r.canonical_id, r.group_size) for r in canonical_ids(spark.createDataFrame(rows * 2, SCHEMA)).collect()}
    want = {song: ("C000", 200) for song, *_ in chain}
    assert found == want | {"D1": ("D1", 1), "D2": ("D2", 2), "E1": ("D2", 2), "D3": ("D3", 1), "D4": ("D4", 1), "E2": ("E2", 1)}
