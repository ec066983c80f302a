"""Removal of long passages that occur more than once, to the byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.hashing import Substrings
from tripcast.llm.texts import read_table
from tripcast.sources.staging import discard, materialize

#: Bytes of a passage that may occur only once.
LENGTH = 400
#: Words of a passage that may occur only once in training texts.
WORDS = 51
#: Part of a passage, in percent, whose hash marks where passages are compared.
MARK = 60
_IS_BREAK = np.zeros(256, dtype=bool)
_IS_BREAK[[9, 10, 11, 12, 13, 32]] = True


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), dtype=np.uint8)


def _units(data: np.ndarray, by_word: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What passages of a text are counted in, its bytes or the hashes of its
    words, and where each begins and ends."""
    if not by_word:
        places = np.arange(len(data) + 1)
        return data, places[:-1], places[1:]
    inside = np.concatenate(([False], ~_IS_BREAK[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return Substrings(data).hash(edges[::2], edges[1::2]), edges[::2], edges[1::2]


def lowest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring values, in linear time."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, ~np.uint64(0))
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def stretches(units: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Cuts the strings of `length` units of a text into stretches of neighbours
    that hold the same least mark: (first, last, mark, hash of all their units,
    whether two strings of the stretch may be equal). Equal strings hold equal
    marks, wherever they are, so only stretches of one mark need comparing."""
    if len(units) < length:
        return (np.empty(0, np.int64),) * 5
    size = max(1, length * MARK // 100)
    width = length - size + 1
    substrings = Substrings(units)
    marks = substrings.windows(size)
    least = lowest_ahead(marks, width)
    first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    last = np.concatenate((first[1:] - 1, [len(least) - 1]))
    again = [np.count_nonzero(marks[a : b + width] == least[a]) > 1 for a, b in zip(first.tolist(), last.tolist())]
    return first, last, least[first], substrings.hash(first, last + length), np.array(again)


def _mark(length: int, by_word: bool):
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [stretches(_units(_bytes(text), by_word)[0], length) for text in batch["text"]]
            columns = zip(*found) if found else [[]] * 5
            names = ("first", "last", "mark", "whole", "again")
            rows = dict(zip(names, columns))
            rows["mark"] = [m.view(np.int64) for m in rows["mark"]]
            rows["whole"] = [m.view(np.int64) for m in rows["whole"]]
            yield pd.DataFrame({"key": batch["key"], **rows})

    return mark


def _strings(length: int, by_word: bool):
    """Start and hash of each string in the open stretches of a text."""

    def strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            starts, hashes = [], []
            for text, open_ in zip(batch["text"], batch["open"]):
                at = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in open_])
                starts.append(at)
                hashes.append(Substrings(_units(_bytes(text), by_word)[0]).windows(length)[at].view(np.int64))
            yield pd.DataFrame({"key": batch["key"], "starts": starts, "hashes": hashes})

    return strings


def covered(size: int, ranges: list[tuple[int, int]]) -> np.ndarray:
    """Which of `size` bytes lie in any of the ranges (start, end)."""
    change = np.zeros(size + 1, dtype=np.int64)
    for start, end in ranges:
        change[start] += 1
        change[end] -= 1
    return np.cumsum(change[:-1]) > 0


def _cut(length: int, by_word: bool):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch["text"], batch["ranges"]):
                data = _bytes(text)
                _, starts, ends = _units(data, by_word)
                gone = covered(len(data), [(starts[r["first"]], ends[r["last"] + length - 1]) for r in ranges])
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].any())
                rows.append((len(data), int(gone.sum()), int(spans), data[~gone].tobytes()))
            yield pd.concat([batch[["key"]].reset_index(drop=True), pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])], axis=1)

    return cut


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows equal in id and text share a key: what holds for one holds for all."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "text")


def repeated_ranges(docs: DataFrame, length: int = LENGTH, by_word: bool = False) -> DataFrame:
    """(key, ranges) of the texts with repeats: where the strings of `length`
    bytes or words that also start elsewhere begin.

    A stretch whose bytes occur twice as a whole repeats throughout. Of the
    others that share a mark, mostly the ends of repeated passages, each string
    is counted by itself. All counts are sums by hash, so a passage in any
    number of texts is never gathered.
    """
    keyed = _keyed(docs)
    schema = "key long, first array<int>, last array<int>, mark array<long>, whole array<long>, again array<boolean>"
    marked = materialize(keyed.mapInPandas(_mark(length, by_word), schema))
    parts = marked.select("key", F.inline(F.arrays_zip("first", "last", "mark", "whole", "again")))
    marks = parts.groupBy("mark").agg(F.count("*").alias("n"), F.max("again").alias("again")).filter("n > 1 or again").select("mark")
    shared = materialize(parts.join(marks, "mark", "left_semi").select("key", "first", "last", "mark", "whole"))
    discard(marked)
    twice = shared.groupBy("whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "first")).alias("lead")).filter("n > 1").drop("n")
    judged = materialize(shared.join(twice, "whole", "left").drop("whole"))
    discard(shared)

    # Open stretches, and one of each repeated kind that open ones may partly equal.
    unsure = judged.filter("lead is null").select("mark").distinct()
    leads = judged.filter(F.struct("key", "first") == F.col("lead")).join(unsure, "mark", "left_semi")
    open_ = judged.filter("lead is null").unionByName(leads).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("open"))
    texts = keyed.filter(F.octet_length("text") >= length).join(open_, "key")
    strings = materialize(texts.mapInPandas(_strings(length, by_word), "key long, starts array<int>, hashes array<long>"))
    single = strings.select("key", F.inline(F.arrays_zip("starts", "hashes")))
    times = F.count("*").over(Window.partitionBy("hashes"))
    found = single.withColumn("times", times).filter("times > 1").select("key", F.col("starts").alias("first"), F.col("starts").alias("last"))
    every = judged.filter("lead is not null").select("key", "first", "last").union(found)
    return every.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))


def cut_repeats(docs: DataFrame, length: int = LENGTH, by_word: bool = False) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept) of the texts that lose bytes;
    `kept` has the others in order. Null and short texts never do."""
    cut = _keyed(docs).filter(F.octet_length("text") >= length).dropDuplicates(["key"]).join(repeated_ranges(docs, length, by_word), "key")
    return cut.mapInPandas(_cut(length, by_word), "key long, n_bytes long, n_removed long, n_spans long, kept binary")


def drop_repeats(docs: DataFrame, length: int = LENGTH, by_word: bool = False) -> DataFrame:
    """`docs` with repeated passages of `length` bytes, or words, and more taken
    out of the texts, other columns as they are. A character
    that a cut splits goes with it. Null and empty texts stay."""
    cut = cut_repeats(docs, length, by_word).select(F.col("key").alias("__key"), F.col("kept").cast("string").alias("__kept"))
    whole = F.coalesce(F.try_validate_utf8("__kept"), F.regexp_replace(F.make_valid_utf8("__kept"), "�", ""))
    text = F.when(F.col("__key").isNull(), F.col("text")).otherwise(whole)
    joined = docs.withColumn("__row", F.xxhash64("doc_id", "text")).join(cut, F.col("__row") == F.col("__key"), "left")
    return joined.select(*(text.alias("text") if c == "text" else docs[c] for c in docs.columns))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when repeated passages are removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    data = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.octet_length(data).cast("long").alias("size"), F.sha2(data, 256).alias("digest"))
    cut = cut_repeats(docs).select("key", "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_digest"))
    return rows.join(cut, "key", "left").select(
        "doc_id",
        F.col("size").alias("n_bytes"),
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("cut_digest", "digest").alias("kept_sha256"),
    )
