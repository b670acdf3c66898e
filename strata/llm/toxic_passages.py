"""Toxic passages by maximum-scoring segments.

A word's score is the log-odds of seeing it in toxic rather than in clean
text.  Both rates are smoothed by Dirichlet priors: a word's prior follows its
stem's rate, and a stem's prior follows the overall rate, so new forms of a
known insult still count.  A passage is a run of words whose scores add up to
more than any shorter or longer run around it; one pass over the text finds
all of them.  How high a sum chance reaches in a text of that length follows
an extreme-value distribution, which turns the sums into evidence that can be
compared between short and long texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged

WORD = re.compile(r"\w+")
STEM = 4
COST = 1.0  # what every further word of a passage has to make up for
SAMPLE = 10_000  # labelled documents of each class that the model is fitted on, at most
STEM_PRIOR, WORD_PRIOR = 10.0, 5.0  # weights of the priors, in words seen
REMEMBERED = 300_000  # words whose score a task keeps
SIGNIFICANT = 0.05  # expected number of chance passages of that sum in a text


@dataclass
class ToxicityModel:
    words: dict[str, float]
    stems: dict[str, float]
    decay: float = 1.0  # of the extreme-value distribution
    weight: float = 1.0
    bias: float = -2.0
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def score(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            found = self.known[word] = self.words.get(word, self.stems.get(word[:STEM], -COST))
        return found

    def evidence(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Summed evidence and the significant passages (first word, end, sum)."""
        words = WORD.findall((text or "").lower())
        scores = np.fromiter(map(self.score, words), np.float64, len(words))
        limit = math.log(max(len(words), 1) / SIGNIFICANT)
        found = [s for s in best_segments(scores) if self.decay * s[2] > limit]
        return sum(self.decay * s - math.log(len(words)) for _, _, s in found), found

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.weight * math.log1p(evidence) + self.bias))))


def best_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring runs (start, end, sum), in linear time.

    Only words with a positive score can start or end a run, so the scan steps
    from one to the next and takes what lies between from running totals.
    Every run remembers the last earlier one with a lower total before it, so
    none is passed twice.
    """
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    runs: list[tuple[int, int, float, float, int]] = []  # start, end, total before the start, total at the end, last lower run
    for at in np.flatnonzero(scores > 0).tolist():
        start, end, low, high = at, at + 1, float(totals[at]), float(totals[at + 1])
        lower = len(runs) - 1
        while lower >= 0:
            if runs[lower][2] >= low:
                lower = runs[lower][4]
            elif runs[lower][3] < high:
                start, _, low, _, before = runs[lower]
                del runs[lower:]
                lower = before
            else:
                break
        runs.append((start, end, low, high, lower))
    return [(a, b, high - low) for a, b, low, high, _ in runs]


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on labelled documents (``toxic`` 0 or 1), at most ``SAMPLE`` of each class, chosen by a hash of the id."""
    spark = docs.sparkSession
    chosen = [tuple(r) for y in (0, 1) for r in labels.where(F.col("toxic") == y).select(F.col("doc_id").cast("long"), F.lit(y))
              .distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).collect()]
    sample = F.broadcast(spark.createDataFrame(chosen, "doc_id long, toxic int"))
    texts = staged(docs.select("doc_id", "text").join(sample, "doc_id"), "labelled-texts")
    words = texts.select("toxic", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)(\w+)"))).alias("word"))
    counts = staged(words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("seen"))
                    .withColumn("stem", F.substring("word", 1, STEM)), "word-counts")
    toxic, seen = counts.agg(F.sum("toxic"), F.sum("seen")).first()
    if not toxic or toxic == seen:
        return ToxicityModel({}, {})
    overall = toxic / seen
    share = lambda weight, prior: (F.col("toxic") + weight * prior) / (F.col("seen") + weight)
    score = lambda p: F.log(p / (1 - p)) - math.log(overall / (1 - overall)) - COST
    stems = (counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
             .select("stem", share(STEM_PRIOR, F.lit(overall)).alias("stem_share")).withColumn("stem_score", score(F.col("stem_share"))))
    scored = staged(counts.join(stems, "stem").withColumn("score", score(share(WORD_PRIOR, F.col("stem_share")))), "word-scores")
    # all words that matter; the size of the labelled sample bounds them
    telling = scored.where("score > 0 or stem_score > 0")
    of_stems = stems.where("stem_score > 0")
    model = ToxicityModel({r["word"]: r["score"] for r in telling.select("word", "score").collect()},
                          {r["stem"]: r["stem_score"] for r in of_stems.select("stem", "stem_score").collect()})
    clean = scored.groupBy(F.round(F.when((F.col("score") > 0) | (F.col("stem_score") > 0), F.col("score")).otherwise(-COST), 1).alias("score")
                           ).agg(F.sum(F.col("seen") - F.col("toxic")).alias("n")).collect()
    model.decay = decay_rate(np.array([r["score"] for r in clean]), np.array([float(r["n"]) for r in clean]))
    points = evidence_of(texts, model).select("toxic", "evidence").toPandas()
    model.weight, model.bias = logistic(np.log1p(points["evidence"].to_numpy()), points["toxic"].to_numpy())
    return model


def decay_rate(scores: np.ndarray, counts: np.ndarray) -> float:
    """How fast high sums get rare in clean text: the positive root of E[exp(rate * score)] = 1."""
    low, high = 0.0, 20.0
    for _ in range(60):
        rate = (low + high) / 2
        low, high = (low, rate) if (np.exp(rate * scores) * counts).sum() > counts.sum() else (rate, high)
    return low


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly damped logistic regression on one feature."""
    design, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), design.T @ (y - p) - 0.1 * beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def evidence_of(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replaces ``text`` by ``evidence``, ``probability`` and the ``passages`` (first word, end, sum)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keys = [c for c in docs.columns if c != "text"]
    passage = "array<struct<start:int,end:int,sum:double>>"
    schema = docs.select(*keys, F.lit(0.0).alias("evidence"), F.lit(0.0).alias("probability"), F.array().cast(passage).alias("passages")).schema
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("sum", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            found = [own.evidence(t) for t in batch["text"].to_pylist()]
            passages = [[{"start": a, "end": b, "sum": s} for a, b, s in x] for _, x in found]
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in keys], pa.array([e for e, _ in found], pa.float64()),
                 pa.array([own.probability(e) for e, _ in found], pa.float64()), pa.array(passages, kind)],
                [*keys, "evidence", "probability", "passages"])

    return docs.select(*keys, "text").mapInArrow(scan, schema)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, evidence, probability, passages) of every document.

    ``labels`` (doc_id, toxic) trains the model and never enters a score.
    Null and empty texts have no evidence and get the score of a text without
    toxic passages.  Repeated rows are scored each by its own text.  Without
    labels of both classes every score is below one half.
    """
    return evidence_of(docs.select("doc_id", "text"), fit(docs, labels))
