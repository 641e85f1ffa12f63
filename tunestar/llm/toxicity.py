"""Score texts for toxicity by their most telling passages.

Every word gets log-odds of standing in a toxic text, with a Dirichlet prior: a rare word leans on the
words that share its first letters, those on the words that share fewer, and so on up to all words.  A linear scan finds all maximal-scoring
passages.
Extreme-value statistics say how unlikely such a passage is in a clean text of the same length, and a
logistic curve turns that into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import arrow
from tunestar.llm.words import words_of
from tunestar.session import read_table

#: Labelled documents that the model is fitted on, at most, of each label.
SAMPLE_PER_LABEL = 8_000
#: Lengths of the beginnings that are counted.
STEM_LETTERS = (4, 5, 6, 7)
#: Uses that the prior stands for.
PRIOR = 2.0
#: Taken off every word's log-odds, so that only telling words raise a passage's score.
DRIFT = 1.5
#: No single word scores higher, or its copies would outweigh everything else.
MOST_SCORE = 4.0
#: A passage counts if fewer than so many like it are expected in a clean text.
SIGNIFICANCE = 0.05
THRESHOLD = 0.3


class _Scores(dict):
    """Word scores; an unknown word scores as its longest known beginning."""

    def __init__(self, words: dict[str, float], stems: dict[str, float], other: float) -> None:
        super().__init__(words)
        self.stems, self.other = stems, other

    def __missing__(self, word: str) -> float:
        for letters in reversed(STEM_LETTERS):
            if word[:letters] in self.stems:
                return self.stems[word[:letters]]
        return self.other

    def __reduce__(self):
        return _Scores, (dict(self), self.stems, self.other)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Start, end and score of every maximal-scoring run, in one pass over the positive scores."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    held: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum after
    for i in np.flatnonzero(scores > 0).tolist():
        start, left, right = i, float(sums[i]), float(sums[i + 1])
        below = len(held) - 1
        while True:
            while below >= 0 and held[below][2] >= left:
                below -= 1
            if below < 0 or held[below][3] >= right:
                break
            start, left = held[below][0], held[below][2]
            del held[below:]
            below -= 1
        held.append((start, i + 1, left, right))
    return [(start, end, right - left) for start, end, left, right in held]


@dataclass
class ToxicityModel:
    """Word scores, the decay rate of chance scores, and the curve from evidence to probability."""

    scores: _Scores
    decay: float = 1.0
    curve: tuple[float, float] = (-2.0, 1.0)
    examples: int = field(default=0)

    def _segments(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        words = words_of(text.lower())
        scores = np.fromiter(map(self.scores.__getitem__, words), np.float64, len(words))
        return len(words), maximal_segments(scores)

    def passages(self, text: str) -> list[tuple[int, int, float]]:
        """First word, end and score of each passage that a clean text of this length hardly has."""
        n, found = self._segments(text)
        least = math.log(max(n, 1) / SIGNIFICANCE) / self.decay
        return [x for x in found if x[2] >= least]

    def evidence(self, text: str) -> float:
        """How unlikely the best passages are in a clean text of this length, in nats.

        Scores of chance passages fall off exponentially, so the number that reach the r-th best score is
        Poisson distributed; the least probable r counts.
        """
        n, found = self._segments(text)
        if not found:
            return 0.0
        scores = np.sort([x[2] for x in found])[::-1]
        rank = np.arange(1, len(scores) + 1)
        log_expected = math.log(n) - self.decay * scores
        surprise = np.exp(log_expected) + np.cumsum(np.log(rank)) - rank * log_expected
        return math.log1p(max(surprise[log_expected < np.log(rank)], default=0.0))

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.curve[0] + self.curve[1] * evidence))))


def decay_rate(scores: np.ndarray, weights: np.ndarray) -> float:
    """The positive rate at which the mean of exp(rate * score) over clean words is one."""
    weights = weights / weights.sum()
    low, high = 0.0, 1.0
    if scores.max() <= 0:
        return high
    while (weights * np.exp(np.minimum(high * scores, 500))).sum() < 1 and high < 64:
        low, high = high, high * 2
    for _ in range(50):
        middle = (low + high) / 2
        if (weights * np.exp(np.minimum(middle * scores, 500))).sum() < 1:
            low = middle
        else:
            high = middle
    return low


def fit_curve(evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one feature, slightly drawn towards (0, 1)."""
    x, beta = np.stack([np.ones_like(evidence), evidence], 1), np.array([0.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weights * (p - labels)) + 0.5 * (beta - [0, 1])
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(2), slope)
        beta = beta - np.clip(step, -3, 3)
    return float(beta[0]), max(float(beta[1]), 1e-3)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from labelled documents: three quarters of a bounded sample for words, the rest for the curve.

    ``labels`` holds ``doc_id`` and ``toxic``.  Null labels are left out; if rows disagree about a document,
    it counts as toxic.  Repeated documents count each time.  Without labels every text scores alike and
    low.  The model holds every word that two documents of the sample use.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        (F.max("toxic") > 0).cast("int").alias("toxic")
    )
    totals = dict(known.groupBy("toxic").count().collect())
    order = (F.xxhash64("doc_id"), "doc_id")
    picked = [known.where(F.col("toxic") == t).orderBy(*order).limit(SAMPLE_PER_LABEL) for t in (0, 1)]
    sample = F.broadcast(picked[0].union(picked[1]).withColumn("tune", F.pmod(F.xxhash64("doc_id", "toxic"), F.lit(4)) == 0))
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("text", "toxic", "tune")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.bounded(batches, "text"):
            found = (Counter(), Counter())
            for text, toxic in zip(arrow.texts(batch["text"]), batch["toxic"].to_pylist()):
                found[toxic].update(set(words_of(text.lower())))  # once a text: some repeat a word for pages
            words = list(found[0] | found[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in found)],
                names=["word", "clean", "toxic"],
            )

    counted = (
        rows.where("not tune").mapInArrow(count, "word string, clean long, toxic long")
        .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).checkpoint()
    )
    letters = F.explode(F.array(*map(F.lit, STEM_LETTERS))).alias("letters")
    stems = (
        counted.select("*", letters).where("length(word) > letters")
        .groupBy(F.expr("left(word, letters)").alias("stem"))
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )

    all_clean, all_toxic = counted.agg(F.sum("clean"), F.sum("toxic")).first()
    model = ToxicityModel(_Scores({}, {}, -DRIFT), examples=totals.get(1, 0))
    if not all_clean or not all_toxic:
        return model
    base = all_toxic / (all_clean + all_toxic), all_clean / (all_clean + all_toxic)

    def log_odds(share: tuple[float, float]) -> float:
        return min(math.log(share[0] / share[1]) - math.log(base[0] / base[1]) - DRIFT, MOST_SCORE)

    shares, scores, weights = {}, [], []

    def share(word: str, clean: int, toxic: int) -> tuple[float, float]:
        """Toxic and clean share of a word's uses; one minus the first would round to zero for a telling word."""
        known = (shares[word[:n]] for n in reversed(STEM_LETTERS) if n < len(word) and word[:n] in shares)
        prior, uses = next(known, base), toxic + clean + PRIOR
        return (toxic + PRIOR * prior[0]) / uses, (clean + PRIOR * prior[1]) / uses

    for stem, clean, toxic in stems.where("clean + toxic > 1").orderBy(F.length("stem")).toLocalIterator():
        shares[stem] = share(stem, clean, toxic)
    words = {}
    for word, clean, toxic in counted.where("clean + toxic > 1").toLocalIterator():
        words[word] = log_odds(share(word, clean, toxic))
        scores.append(words[word])
        weights.append(clean)
    model.scores = _Scores(words, {s: log_odds(x) for s, x in shares.items()}, -DRIFT)
    # Clean words that never raise a score are as common as the corpus says; half a use stands for the unseen.
    model.decay = decay_rate(np.array(scores), np.array(weights) + 0.5 * (np.array(scores) > 0))

    tuning = score_texts(rows.where("tune"), model).select("evidence", "toxic").collect()
    evidence, toxic = (np.array([row[i] for row in tuning], float) for i in (0, 1))
    if 0 < toxic.sum() < len(toxic):
        share = np.array([totals[int(t)] / (toxic == t).sum() for t in toxic])
        model.curve = fit_curve(evidence, toxic, share * len(toxic) / share.sum())
    return model


def score_texts(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` by ``evidence`` and ``score``, the probability that the text is toxic.

    Columns that had these names before give way.
    """
    others = [c for c in rows.columns if c not in ("text", "evidence", "score")]
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow.bounded(batches, "text"):
            evidence = [shared.value.evidence(text) for text in arrow.texts(batch["text"])]
            columns = [pa.array(evidence, pa.float64()), pa.array(map(shared.value.probability, evidence), pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in others), *columns], names=[*others, "evidence", "score"]
            )

    zero = F.lit(0.0)
    return rows.mapInArrow(score, rows.drop("text", "evidence", "score").withColumns({"evidence": zero, "score": zero}).schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probability, evidence = shared.value.probability, shared.value.evidence
        for batch in arrow.bounded(batches, "text"):
            yield batch.filter(pa.array([probability(evidence(x)) < threshold for x in arrow.texts(batch["text"])]))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id):
    """Whether a document's label is kept for testing: one in four, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels that are not held out."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(~held_out("doc_id")).select("doc_id", "toxic"))
    scored = score_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model)
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
