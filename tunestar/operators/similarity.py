"""Find pairs of texts that differ by a few edits, without comparing every text with every other.

If one text is cut into one part more than there are edits, at least one part survives in the other text,
moved by no more places than there are edits.  So pairs meet on a part, and only those are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _part(text: Column, size: Column, parts: int, i: int, shift: int = 0) -> Column:
    """The i-th of ``parts`` nearly equal parts of a text of ``size`` characters, ``shift`` places further on."""
    start, end = (F.floor(size * k / parts).cast("int") for k in (i, i + 1))
    inside = (start + shift >= 0) & (end + shift <= F.length(text))
    return F.when(inside, F.substring(text, start + shift + 1, end - start))


def _parts(text: Column, parts: int) -> Column:
    """All parts of a text, each with the text's length and its number."""
    size = F.length(text)
    return F.array(*[
        F.struct(size.alias("size"), F.lit(i).alias("place"), _part(text, size, parts, i).alias("part"))
        for i in range(parts)
    ])


def _probes(text: Column, parts: int) -> Column:
    """Where the parts of any text within ``parts - 1`` edits may lie in this one.

    If the text is ``longer`` characters longer, a part moved by ``shift`` needs that many edits in front of
    it and the rest of the difference behind it.
    """
    edits = parts - 1
    wanted = []
    for longer in range(-edits, edits + 1):
        size = F.length(text) - longer
        for shift in range(-edits, edits + 1):
            if abs(shift) + abs(longer - shift) <= edits:
                wanted += [
                    F.struct(size.alias("size"), F.lit(i).alias("place"), _part(text, size, parts, i, shift).alias("part"))
                    for i in range(parts)
                ]
    return F.array_distinct(F.filter(F.array(*wanted), lambda x: x["part"].isNotNull() & (x["size"] >= 0)))


def similar_texts(left: DataFrame, right: DataFrame, text: str, within: Sequence[str], edits: int = 2) -> DataFrame:
    """Pairs of distinct texts at most ``edits`` edits apart that agree in all columns ``within``.

    Returns ``within``, the text of each side (``text`` and ``other_text``) and ``edits``.  An edit inserts,
    deletes or replaces one character.  NULL is similar to nothing.  A group of any size is spread over many
    tasks by its texts' parts; only texts with fewer characters than parts share an empty part and meet
    directly, and there are few distinct ones.
    """
    keys = [*within, "size", "place", "part"]

    def dealt(df: DataFrame, parts: Column) -> DataFrame:
        rows = df.select(*within, text).dropna().distinct()
        return rows.select(*within, text, F.inline(parts))

    titles = dealt(right, _parts(F.col(text), edits + 1)).withColumnRenamed(text, "other_text")
    pairs = dealt(left, _probes(F.col(text), edits + 1)).join(titles, keys).select(*within, text, "other_text")
    distance = F.levenshtein(text, "other_text", edits)
    return pairs.withColumn("edits", distance).where(F.col("edits") >= 0).distinct()
