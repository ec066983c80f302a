"""Importance resampling towards a target distribution of hashed n-grams. Words
are looked up by an Aho-Corasick automaton that carries their CRC-32 and length;
the CRC of two neighbours follows from theirs, without hashing them again."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.texts import read_table
from tripcast.llm.vocabulary import blocks

BUCKETS = 10_000
SEED = 7
PERCENT = 25
MIN_WORDS = 20
#: Words in a worker's dictionary at most. Others are hashed one by one.
MAX_WORDS = 100_000
#: Maps A-Z to lower case and every other ASCII character that no word has to a space.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def _advance(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def _zero_tables(steps: int = 31) -> list[np.ndarray]:
    """Tables that move a CRC past 1, 2, 4, ... zero bytes. The move is linear,
    so the four bytes of a CRC are looked up apart and joined by XOR."""
    one = np.array([zlib.crc32(bytes((b,)), 0) ^ zlib.crc32(b"\0", 0) for b in range(256)], dtype=np.uint32)
    crc = (np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], dtype=np.uint32)).astype(np.uint32)
    tables = [one[crc & 255] ^ (crc >> 8)]
    for _ in range(steps):
        tables.append(_advance(tables[-1], tables[-1]))
    return tables


_ZEROS = _zero_tables()
_SPACE = np.uint32(zlib.crc32(b" "))


def joined_crc(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings in a row, from theirs and the length of the second."""
    moved = left.copy()
    for power in range(int(right_bytes.max(initial=0)).bit_length()):
        rows = np.flatnonzero(right_bytes >> power & 1)
        moved[rows] = _advance(_ZEROS[power], moved[rows])
    return moved ^ right


class WordScanner:
    """Finds all words of a text with their CRC-32 and length. The automaton holds
    words with a space on either side, so it only ever finds whole ones; it learns
    from the words it missed and is compiled anew when they have doubled."""

    def __init__(self):
        self.automaton = None
        self.learned: dict[bytes, int] = {}
        self.compiled = 0
        self.crc = np.zeros(1024, dtype=np.uint32)
        self.bytes = np.zeros(1024, dtype=np.int64)

    def _compile(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for word, number in self.learned.items():
            self.automaton.add_word(f" {word.decode('latin-1')} ", number)
        self.automaton.make_automaton()
        self.compiled = len(self.learned)

    def _learn(self, word: bytes, crc: int) -> None:
        number = len(self.learned)
        if number == len(self.crc):
            self.crc, self.bytes = (np.concatenate([a, np.zeros_like(a)]) for a in (self.crc, self.bytes))
        self.learned[word] = number
        self.crc[number], self.bytes[number] = crc, len(word)

    def scan(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The end, CRC and length of every word of `data`: bytes that are folded
        and begin and end with a space."""
        is_space = np.frombuffer(data, np.uint8) == 32
        turns = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts, ends = turns[::2], turns[1::2]
        crc, known = np.zeros(len(ends), dtype=np.uint32), np.zeros(len(ends), dtype=bool)
        if self.automaton is not None and len(ends):
            found = np.array(list(self.automaton.iter(data.decode("latin-1"))), dtype=np.int64).reshape(-1, 2)
            at = np.searchsorted(ends, found[:, 0])
            crc[at], known[at] = self.crc[found[:, 1]], True
        for i in np.flatnonzero(~known).tolist():
            word = data[starts[i] : ends[i]]
            number = self.learned.get(word)
            crc[i] = value = zlib.crc32(word) if number is None else self.crc[number]
            if number is None and len(self.learned) < MAX_WORDS:
                self._learn(word, int(value))
        if len(self.learned) > 2 * self.compiled or self.compiled < len(self.learned) == MAX_WORDS:
            self._compile()
        return ends, crc, ends - starts


#: The scanner of a worker, kept while it lives.
_scanner = WordScanner()


def feature_buckets(texts: Sequence[str | None], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and pairs of neighbours, the text each belongs to, and
    the number of words of every text. A null text has none."""
    folded = [(text or "").encode("utf-8", "surrogatepass").translate(_FOLD) for text in texts]
    limits = np.cumsum([len(text) + 1 for text in folded])
    ends, crc, size = _scanner.scan(b" " + b" ".join(folded) + b" ")
    owner = np.searchsorted(limits, ends)
    near = np.flatnonzero(owner[1:] == owner[:-1])
    first = joined_crc(crc[near], np.full(len(near), _SPACE), np.ones(len(near), dtype=np.int64))
    pairs = joined_crc(first, crc[near + 1], size[near + 1])
    return (
        np.concatenate([crc, pairs]) % np.uint32(buckets),
        np.concatenate([owner, owner[near]]),
        np.bincount(owner, minlength=len(texts)),
    )


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows (text) lie in every bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            rows = batch.column(0).to_pylist()
            for first, last in blocks(rows):
                total += np.bincount(feature_buckets(rows[first:last], buckets)[0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), pa.array(total)], ["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of target over source share, smoothed by one count
    a bucket and rounded down."""
    s, t, buckets = int(source.sum()), int(target.sum()), len(source)
    ratio = lambda a, b: (b + 1) * (s + buckets) / ((a + 1) * (t + buckets))
    return np.array([math.floor(1000 * math.log(ratio(a, b))) for a, b in zip(source.tolist(), target.tolist())])


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """n_words, n_features and weight (the mean gain, rounded down; 0 without
    features) of every row of `docs` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gains = shared.value
        for batch in batches:
            texts = batch["text"].tolist()
            for first, last in blocks(texts):
                found, owner, words = feature_buckets(texts[first:last], len(gains))
                features = np.bincount(owner, minlength=last - first)
                # Whole numbers far below 2 ** 53, so the sums are exact.
                total = np.bincount(owner, gains[found], last - first).astype(np.int64)
                weight = total // np.maximum(features, 1)
                yield pd.DataFrame({"doc_id": batch["doc_id"][first:last], "n_words": words, "n_features": features, "weight": weight})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        score, "doc_id long, n_words long, n_features long, weight long"
    )


def draw(weighed: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Adds score and rank. Weights with Gumbel noise of the id, from the top down,
    are a draw without replacement by weight. Only rows of `min_words` words take
    part, and `percent` of those get a rank.

    Scores are whole thousandths, so there are some ten thousand different ones at
    any size: their counts say how many rows rank above each.
    """
    spark = weighed.sparkSession
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))
    takes_part = F.col("n_words") >= min_words
    scored = weighed.withColumn("score", F.col("weight") + F.coalesce(noise, F.lit(0)))
    counts = scored.filter(takes_part).groupBy("score").count().orderBy(F.desc("score")).collect()
    above, total = [], 0
    for row in counts:
        above.append((row["score"], total))
        total += row["count"]
    above = F.broadcast(spark.createDataFrame(above, "score long, __above long"))
    tied = Window.partitionBy("score", "__takes_part").orderBy("doc_id")
    place = F.col("__above") + F.row_number().over(tied)
    return (
        scored.withColumn("__takes_part", takes_part)
        .join(above, "score", "left")
        .withColumn("rank", F.when(F.col("__takes_part") & (place <= total * percent // 100), place))
        .select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long"), "n_words")
    )


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Draws `percent` of `docs` (doc_id, text) so that they resemble the texts of
    `target`: doc_id, n_features, weight, score, rank (null if not drawn), n_words.

    A null or empty text has no features and weight 0. Repeated rows are drawn
    each on its own; without target texts only rare words weigh more.
    """
    return draw(weigh(docs, bucket_gains(bucket_counts(docs), bucket_counts(target))), percent, min_words, seed)


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
