"""Toxic passages by maximum-scoring segment search, and a calibrated toxicity
score for each document."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.texts import hash_split, read_table

#: What stands around the letters and digits of a word.
EDGES = re.compile(r"^\W+|\W+$")
#: Letters at a word's start that stand for its stem, so that inflected and
#: compound words count together.
STEM = 4
#: Labelled documents the weights are learned from, at most.
TRAINING_DOCS = 20_000
#: Dirichlet prior of each word on either side, in documents.
PRIOR_DOCS = 0.5
#: Standard errors taken off a word's log-odds to get its weight.
CERTAINTY = 1.645
#: Weight from which a word is listed.
MIN_WEIGHT = 1.6
#: Chance passages a document may be expected to hold for a score of one half.
EXPECTED_BY_CHANCE = 0.03
#: Karlin-Altschul constant K of the extreme-value law.
SEARCH_SPACE = 0.05
FOLDS = 5
#: Log-odds of a word without weight; it ends a passage after some dozens.
OTHER_WORD = -0.05
#: Distinct words that a document of the sample is taken to have.
TYPICAL_WORDS = 200
#: Distinct words a worker remembers the weights of.
MAX_WORDS = 1_000_000


def _entries(word: str) -> tuple[str, ...]:
    """How a raw word is looked up: whole, and by its stem marked with '-'."""
    word = EDGES.sub("", word)
    return (word, word[:STEM] + "-") if len(word) > STEM else (word,) if word else ()


def _count_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for toxic, texts in batch.groupby("toxic")["text"]:
            counts: Counter = Counter()
            for text in texts.dropna():
                counts.update({entry for word in set(text.lower().split()) for entry in _entries(word)})
            yield pd.DataFrame({"entry": list(counts), "toxic": int(toxic), "n": list(counts.values())})


def fit_weights(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> dict:
    """Log-odds of the words tied to toxic documents, and of any other word.

    The sample is the labelled documents first in hash order. The result has
    `words` (word or stem to a cautious log-odds), `other` (what any other word adds) and
    `rate` (the decay of chance scores). It is bounded by the sample's words.
    """
    sample = (
        labels.filter("toxic is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_docs)
    )
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad_docs, good_docs = sizes.get(1, 0), sizes.get(0, 0)
    if not bad_docs or not good_docs:
        return {"words": {}, "other": -0.01, "rate": 1.0}
    found = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("toxic", "text")
        .mapInPandas(_count_documents, "entry string, toxic int, n long")
        .groupBy("entry")
        .agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good"))
    )
    bad, good = F.col("bad") + PRIOR_DOCS, F.col("good") + PRIOR_DOCS
    odds = F.log(bad / (bad_docs + 2 * PRIOR_DOCS - bad)) - F.log(good / (good_docs + 2 * PRIOR_DOCS - good))
    error = F.sqrt(1 / bad + 1 / good)
    weight = odds - CERTAINTY * error
    listed = found.filter(weight >= MIN_WEIGHT).select("entry", "good", weight.alias("weight")).toPandas()
    chance = ((listed["good"] + PRIOR_DOCS) / (good_docs * TYPICAL_WORDS)).tolist()
    return {
        "words": dict(zip(listed["entry"], listed["weight"])),
        "other": OTHER_WORD,
        "rate": _decay(chance, listed["weight"].tolist(), 1 - min(0.999, sum(chance)), OTHER_WORD),
    }


def _decay(chance: list[float], odds: list[float], rest: float, other: float) -> float:
    """The positive root x of sum(p * exp(x * s)) = 1 over the word scores s."""
    low, high = 1e-3, 10.0
    for _ in range(60):
        x = (low + high) / 2
        if sum(p * math.exp(x * s) for p, s in zip(chance, odds)) + rest * math.exp(x * other) > 1:
            high = x
        else:
            low = x
    return low


def segments(hits: list[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring runs of a text in one pass over its scored words.

    `hits` are (position, score > 0) in order; every word between them adds
    `other` < 0. Returns (first, last, score); runs never overlap.
    """
    total, last = 0.0, -1
    open_runs: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum after
    lower: list[int] = []  # for each open run, the last one before it that starts from a lower sum, or -1
    for position, score in hits:
        before = total + other * (position - last - 1)
        total, last = before + score, position
        run = (position, position, before, total)
        below = len(open_runs) - 1
        while True:
            while below >= 0 and open_runs[below][2] >= run[2]:
                below = lower[below]
            if below < 0 or open_runs[below][3] >= run[3]:
                open_runs.append(run)
                lower.append(below)
                break
            joined, below = below, lower[below]
            run = (open_runs[joined][0], run[1], open_runs[joined][2], run[3])
            del open_runs[joined:], lower[joined:]
    return [(first, end, after - before) for first, end, before, after in open_runs]


class Weights(dict):
    """The weight of raw words, zero for most; remembers those it has seen."""

    def __init__(self, model: dict):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        listed = self.model["words"]
        weight = max((listed.get(entry, 0.0) for entry in _entries(word)), default=0.0)
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = weight
        return weight


def toxic_passages(text: str | None, weights: Weights) -> tuple[float, list[tuple[int, int, float]]]:
    """A text's score from 0 to 1, and its significant passages as (first word,
    last word, log-odds). Without words or passages the score is near 0."""
    words = (text or "").lower().split()
    model = weights.model
    hits = [(i, w) for i, w in enumerate(map(weights.__getitem__, words)) if w]
    chance = math.log(SEARCH_SPACE * max(len(words), 10))
    limit = math.log(EXPECTED_BY_CHANCE)
    found = [(a, b, s) for a, b, s in segments(hits, model["other"]) if chance - model["rate"] * s < limit]
    if found:
        evidence = sum(model["rate"] * s - chance + limit for _, _, s in found)
    else:
        best = max((s for _, _, s in segments(hits, model["other"])), default=0.0)
        evidence = min(model["rate"] * best - chance + limit, -1e-6)
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, evidence)))), found


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """Per row of `docs` (repeated ones too): doc_id, score and passages."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = Weights(shared.value)
        for batch in batches:
            results = [toxic_passages(text, weights) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "score": [r[0] for r in results],
                    "passages": [[{"first_word": a, "last_word": b, "log_odds": s} for a, b, s in r[1]] for r in results],
                }
            )

    schema = "doc_id long, score double, passages array<struct<first_word:int,last_word:int,log_odds:double>>"
    return docs.select("doc_id", "text").mapInPandas(score, schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = hash_split(F.col("doc_id"), FOLDS) == 0
    scored = score_toxicity(docs, fit_weights(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
