"""Find the fixed phrases of each language: word sequences far more frequent than their parts suggest.

Texts are split into words once and kept as codes.  Frequent words get a number for the whole corpus, so
that a phrase of up to three words packs into one 63-bit key.  Every task counts its phrases in counting
quotient filters, one for each range of permuted keys, and the filters of a range are merged into exact
totals.  A phrase can't be more frequent than its words, so rare words need no number.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.llm import arrow
from tunestar.llm.counting_filter import (
    FILTER_SCHEMA,
    KEY_BITS,
    add_up,
    filter_rows,
    merge_rows,
    permute,
    restore,
)
from tunestar.llm.steps import stored
from tunestar.operators.numbering import dense_row_numbers
from tunestar.session import read_table, work_dir

LEAST_COUNT = 10
PHRASES_PER_LANGUAGE = 2000
#: A phrase goes if a longer one with at least this share of its count holds it.
PERCENT_INSIDE = 50

BREAK = rb".,;:!?\n-\r"
_BREAKS = re.compile(rb"[" + BREAK + rb"]+")
_GAPS = re.compile(rb"[ \t" + BREAK + rb"]")

#: Text bytes in one row of codes; phrases counted by a task before it hands them on; phrases for each
#: merging task.
CHUNK_BYTES = 8 << 20
HELD_PHRASES = 2 << 20
PHRASES_PER_RANGE = 4 << 20
#: A key has room for three digits; words with larger numbers are told apart by pages.
DIGIT_BITS = KEY_BITS // 3
MOST_DIGITS = (1 << DIGIT_BITS) - 1
#: The most frequent words occur in a large share of all phrases; their rows are dealt to so many tasks.
COMMON_WORDS = 4096
SHARES = 32

CHUNK_SCHEMA = "chunk long, lang string, n long, words array<string>, counts array<long>, codes binary"
PHRASE_SCHEMA = "word1 long, word2 long, word3 long, a long"


class _Chunk:
    """The texts of one language as codes; 0 stands where a phrase can't go on."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.numbers[b"."]
        self.codes: list[np.ndarray] = [np.zeros(1, np.uint32)]

    def add(self, text: bytes) -> None:
        for part in arrow.slices(text, _GAPS):
            words = _BREAKS.sub(b" . ", part.lower()).split()
            self.codes.append(np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words)))
        self.codes.append(np.zeros(1, np.uint32))

    def row(self, chunk: int, lang: str) -> dict:
        codes = np.concatenate(self.codes)
        counts = np.bincount(codes, minlength=len(self.numbers))[1:]
        return {
            "chunk": chunk, "lang": lang, "n": int(counts.sum()), "words": list(self.numbers)[1:],
            "counts": counts, "codes": codes.astype("<u4").tobytes(),
        }


def encode_words(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Lower-cased words of all texts as codes, with each chunk's own list of words and their counts."""
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.binary()]
    names = [part.split()[0] for part in CHUNK_SCHEMA.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        chunks: dict[str, _Chunk] = defaultdict(_Chunk)

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, chunk in chunks.items():
                row = chunk.row(next(numbers), lang)
                columns = [pa.array([row[name]], kind) for name, kind in zip(names, kinds)]
                columns[3] = columns[3].cast(pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=names)
            chunks.clear()

        held = 0
        for batch in arrow.bounded(batches, "text"):
            texts = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), arrow.byte_texts(batch["text"])):
                texts[lang].append(text)
                held += len(text)
            for lang, own in texts.items():
                chunks[lang].add(b".".join(own))
            if held >= chunk_bytes:
                yield from rows()
                held = 0
        yield from rows()

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(encode, CHUNK_SCHEMA)


def pack_phrases(numbers: np.ndarray, digits: int = MOST_DIGITS) -> tuple[np.ndarray, np.ndarray]:
    """Page and key of every phrase of two and three words in a row of word numbers; 0 ends a phrase."""
    pages, keys = [], []
    page, digit = np.divmod(numbers - 1, digits)
    page, digit = page.astype(np.uint64), (digit + 1).astype(np.uint64)
    for size in (2, 3):
        n = max(len(numbers) - size + 1, 0)
        whole = np.logical_and.reduce([numbers[i : i + n] > 0 for i in range(size)])
        for parts, out in ((page, pages), (digit, keys)):
            packed = np.zeros(int(whole.sum()), np.uint64)
            for i in range(3):
                packed <<= np.uint64(DIGIT_BITS)
                if i < size:
                    packed |= parts[i : i + n][whole]
            out.append(packed)
    return np.concatenate(pages), np.concatenate(keys)


def unpack_phrases(page: int, keys: np.ndarray, digits: int = MOST_DIGITS) -> list[np.ndarray]:
    """The three word numbers of each key of a page; 0 where a phrase has only two words."""
    shifts = [i * DIGIT_BITS for i in (2, 1, 0)]
    parts = [(keys >> np.uint64(s)).astype(np.int64) & MOST_DIGITS for s in shifts]
    return [np.where(p > 0, p + (page >> s & MOST_DIGITS) * digits, 0) for p, s in zip(parts, shifts)]


def count_phrases(chunks: DataFrame, numbers: DataFrame, least: int, digits: int = MOST_DIGITS) -> DataFrame:
    """Phrases of two and three numbered words that occur at least ``least`` times, and how often.

    ``chunks`` comes from ``encode_words``; ``numbers`` has the number of each word of a chunk, by its
    position in the chunk's list.
    """
    total = chunks.agg(F.sum("n")).first()[0] or 0
    range_bits = (2 * total // PHRASES_PER_RANGE).bit_length()

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)

        def out() -> Iterator[pa.RecordBatch]:
            for page, own in held.items():
                rows = filter_rows(*(own[0] if len(own) == 1 else add_up(*map(np.concatenate, zip(*own)))), range_bits)
                yield rows.add_column(0, "page", pa.array([page] * rows.num_rows, pa.int64()))
            held.clear()

        size = 0
        for batch in batches:
            for i in range(batch.num_rows):
                codes = np.frombuffer(batch["codes"][i].as_py(), "<u4")
                own = batch["numbers"][i].values
                word = np.zeros(int(codes.max()) + 1, np.int64)
                word[own.field(0).to_numpy() + 1] = own.field(1).to_numpy()
                pages, keys = pack_phrases(word[codes], digits)
                for page in np.unique(pages).tolist():
                    found = add_up(permute(keys[pages == np.uint64(page)]))
                    held[page].append(found)
                    size += len(found[0])
                if size >= HELD_PHRASES:
                    yield from out()
                    size = 0
        yield from out()

    def total_counts(table: pa.Table) -> pa.Table:
        keys, counts = merge_rows(table)
        often = counts >= least
        words = unpack_phrases(table["page"][0].as_py(), restore(keys[often]), digits)
        return pa.table([*words, counts[often]], names=["word1", "word2", "word3", "a"])

    numbered = numbers.groupBy("chunk").agg(F.collect_list(F.struct("at", "number")).alias("numbers"))
    counted = chunks.select("chunk", "codes").join(numbered, "chunk").select("codes", "numbers")
    return counted.mapInArrow(count_chunks, f"page long, {FILTER_SCHEMA}").groupBy("page", "part").applyInArrow(
        total_counts, PHRASE_SCHEMA
    )


def _word(phrases: DataFrame, words: DataFrame, i: int) -> DataFrame:
    """Add text and count of the i-th word; rows of one of the most frequent words go to several tasks."""
    column = F.col(f"word{i}")
    share = F.when(column <= COMMON_WORDS, F.pmod(F.xxhash64("word1", "word2", "word3"), F.lit(SHARES)))
    shares = F.when(F.col("number") <= COMMON_WORDS, F.sequence(F.lit(0), F.lit(SHARES - 1)))
    own = words.select(
        F.col("number").alias(f"word{i}"), F.col("word").alias(f"text{i}"), F.col("f").alias(f"f{i}"),
        *(["lang"] if i == 1 else []),
        F.explode(F.coalesce(shares, F.array(F.lit(0)))).alias("share"),
    )
    shared = phrases.withColumn("share", F.coalesce(share, F.lit(0)).cast("int"))
    return shared.join(own, [f"word{i}", "share"], "left").drop("share")


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts below 10**15."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), left * right)


def mine_phrases(
    docs: DataFrame, least: int = LEAST_COUNT, most: int = PHRASES_PER_LANGUAGE, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """The ``most`` best phrases of two and three words of each ``lang``.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the weakest cut, ``n`` all words of the language;
    ``score`` compares ``a * a`` with ``l * r`` at that cut, in millionths.  A phrase that mostly occurs
    inside one longer phrase is left out.  Words end at spaces and tabs, phrases also at punctuation and
    line ends, and nothing spans two documents.

    Null texts are empty, a null language is ``und``, repeated rows count each time, and other columns
    are ignored.  No words give no rows.
    """
    folder = work_dir(docs.sparkSession, "phrases")
    chunks = stored(encode_words(docs, chunk_bytes), f"{folder}/chunks")
    listed = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "own")).select(
        "chunk", "lang", "at", "own.words", "own.counts"
    ).withColumnRenamed("words", "word")
    frequent = listed.groupBy("lang", "word").agg(F.sum("counts").alias("f")).where(F.col("f") >= least)
    words = stored(dense_row_numbers(frequent, [-F.col("f")], "number"), f"{folder}/words")
    numbers = listed.join(words, ["lang", "word"]).select("chunk", "at", "number")
    found = stored(count_phrases(chunks, numbers, least), f"{folder}/counts")

    pairs = found.where("word3 = 0").select("word1", "word2", "a")
    triples = found.where("word3 > 0")
    heads = pairs.withColumnRenamed("a", "head")
    tails = pairs.toDF("word2", "word3", "tail")
    inside = triples.select("word1", "word2", "a").union(triples.select("word2", "word3", "a"))
    longest = inside.groupBy("word1", "word2").agg(F.max("a").alias("longer"))
    kept = pairs.join(longest, ["word1", "word2"], "left").where(
        f"longer is null or 100 * longer < {PERCENT_INSIDE} * a"
    )
    candidates = triples.join(heads, ["word1", "word2"]).join(tails, ["word2", "word3"]).unionByName(
        kept.drop("longer").withColumn("word3", F.lit(0).cast("long")), allowMissingColumns=True
    )
    for i in (1, 2, 3):
        candidates = _word(candidates, words, i)

    a = F.col("a")
    last = F.coalesce("tail", "f2")
    cuts = [F.struct(_score(a, F.col("f1"), last).alias("score"), F.lit(1).alias("k"), F.col("f1").alias("l"), last.alias("r"))]
    second = F.struct(_score(a, F.col("head"), F.col("f3")).alias("score"), F.lit(2).alias("k"), F.col("head").alias("l"), F.col("f3").alias("r"))
    weakest = F.when(F.col("head").isNull(), cuts[0]).otherwise(F.least(cuts[0], second))
    scored = candidates.select(
        "lang", F.concat_ws(" ", "text1", "text2", "text3").alias("phrase"), "a", weakest.alias("cut")
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    sizes = chunks.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of each language of the documents."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
