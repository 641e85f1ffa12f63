"""Repairing a stored fact touches only the days that gain a match, and only once."""

import glob
import os

from tunestar.plans import fact_repair
from tunestar.plans.inputs import load_catalog, load_log


def test_a_second_repair_changes_nothing(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    hits = fact_repair.catalog_hits(load_catalog(spark, root))
    late = hits.selectExpr("song", "artist", "length", "transform(hits, h -> struct(h.song_id, h.artist_id, date'2019-01-05' as arrived)) as hits")
    fact = f"{scratch}/fact"
    for day in ("2019-01-03", "2019-01-06"):
        fact_repair.load_fact_day(load_log(spark, root), late, day, fact)

    def files():
        return {f: os.path.getmtime(f) for f in glob.glob(f"{fact}/*/*.parquet")}

    before = {str(r.file_day): r for r in fact_repair.match_report(fact_repair.read_fact(spark, fact)).collect()}
    assert before["2019-01-03"].matched_at_load == 0 < before["2019-01-06"].matched_at_load
    kept = {f: t for f, t in files().items() if "2019-01-06" in f}
    assert fact_repair.repair_fact(spark, fact, late, f"{scratch}/one") == ["2019-01-03"]
    after = {str(r.file_day): r for r in fact_repair.match_report(fact_repair.read_fact(spark, fact)).collect()}
    assert after["2019-01-03"].repaired > 0 and after["2019-01-03"].plays == before["2019-01-03"].plays
    assert after["2019-01-06"] == before["2019-01-06"] and kept.items() <= files().items()
    stored = files()
    assert fact_repair.repair_fact(spark, fact, late, f"{scratch}/two") == [] and files() == stored
