"""Benchmark items in documents, also lightly edited ones: shared character
q-grams are counted along diagonals and what can be a match is aligned."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.texts import read_table

#: Characters in a q-gram.
Q = 10
#: Edits allowed in a copy of an item, as a share of its characters.
EDIT_SHARE = 0.08
#: Shared q-grams a match must at least imply; short items may have fewer edits.
MIN_SHARED = 8
#: Characters of benchmark text in one index sent to the executors. A larger
#: benchmark is searched for in several passes.
INDEX_CHARS = 20_000_000
#: Characters of documents looked at in one go.
CHUNK_CHARS = 1_000_000
_SIEVE_BITS = 22


def codes(text: str) -> np.ndarray:
    """A text's characters, lower-cased one by one, white space all alike."""
    lowered = text.lower()
    if len(lowered) != len(text):
        lowered = "".join(c.lower()[0] for c in text)
    points = np.frombuffer(lowered.encode("utf-32-le", "replace"), dtype=np.uint32).copy()
    points[((points >= 9) & (points <= 13)) | (points == 0xA0)] = 32
    return points


def grams(points: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram at each position."""
    count = len(points) - Q + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    mixed = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(Q):
        out *= np.uint64(0x100000001B3)
        out += mixed[i : i + count]
    return out ^ (out >> np.uint64(29))


@dataclass
class Index:
    """The q-grams of a set of items, sorted, with where each one occurs."""

    ids: list[int]
    texts: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    position: np.ndarray
    sieve: np.ndarray


def build_index(items: list[tuple[int, str | None]]) -> Index:
    """Repeated items count once; ones with fewer than Q + MIN_SHARED - 1
    characters, or none, are too short to be told from chance and are left out."""
    kept: dict[bytes, tuple[int, np.ndarray]] = {}
    for item_id, text in sorted((i, t) for i, t in items if i is not None and t):
        points = codes(text.strip())
        if len(points) >= Q + MIN_SHARED - 1:
            kept.setdefault(points.tobytes(), (item_id, points))
    ids, texts = [i for i, _ in kept.values()], [t for _, t in kept.values()]
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    edits = np.minimum((lengths * EDIT_SHARE).astype(np.int64), (lengths - Q + 1 - MIN_SHARED) // Q)
    found = [grams(t) for t in texts]
    hashes = np.concatenate(found) if found else np.empty(0, dtype=np.uint64)
    order = np.argsort(hashes, kind="stable")
    item = np.repeat(np.arange(len(texts)), [len(g) for g in found])
    position = np.concatenate([np.arange(len(g)) for g in found]) if found else np.empty(0, dtype=np.int64)
    sieve = np.zeros(1 << _SIEVE_BITS, dtype=bool)
    sieve[hashes >> np.uint64(64 - _SIEVE_BITS)] = True
    return Index(ids, texts, edits, lengths - Q + 1 - Q * edits, hashes[order], item[order], position[order], sieve)


def candidates(points: np.ndarray, index: Index) -> Iterator[tuple[int, int, int]]:
    """(item, first diagonal, last diagonal) of the bands that share enough
    q-grams with an item. Bands overlap by half, and a half is as wide as the
    diagonals that a match within the edit budget can touch."""
    text_grams = grams(points)
    at = np.flatnonzero(index.sieve[text_grams >> np.uint64(64 - _SIEVE_BITS)])
    low = np.searchsorted(index.hashes, text_grams[at], "left")
    high = np.searchsorted(index.hashes, text_grams[at], "right")
    times = high - low
    at, low, times = at[times > 0], low[times > 0], times[times > 0]
    if not len(at):
        return
    within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    entry = np.repeat(low, times) + within
    item = index.item[entry]
    width = 2 * index.edits + 1
    longest = max(len(t) for t in index.texts)
    half = (np.repeat(at, times) - index.position[entry] + longest) // width[item]
    span = len(points) + longest + 2
    keys, shared = np.unique(item * span + half, return_counts=True)
    beside = np.zeros(len(keys), dtype=np.int64)
    joined = keys[1:] == keys[:-1] + 1
    beside[:-1][joined] = shared[1:][joined]
    hit = keys[shared + beside >= index.needed[keys // span]]
    for key in hit:
        which, start = divmod(int(key), span)
        first = start * int(width[which]) - longest
        yield which, first, first + 2 * int(width[which]) - 1


def align(item: np.ndarray, points: np.ndarray, first: int, last: int) -> tuple[int, int]:
    """Fewest edits that turn `item` into some stretch of `points` between two
    diagonals, and where the stretch ends. Row by row over the band only."""
    width = last - first + 1
    padded = np.zeros(len(item) + width, dtype=np.uint32)
    low, high = max(first, 0), min(len(points), first + len(padded))
    if high > low:
        padded[low - first : high - first] = points[low:high]
    steps = np.arange(width)
    row = np.zeros(width, dtype=np.int64)
    for i, char in enumerate(item):
        new = row + (padded[i : i + width] != char)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
    best = int(row.argmin())
    return int(row[best]), first + best + len(item)


def find_items(texts: list[str], index: Index) -> list[tuple[int, int, int, int]]:
    """(text, item, end, edits) of the best match of each item in each text."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    gap = np.zeros(Q, dtype=np.uint32)
    start = 0
    while start < len(texts) and index.ids:
        parts, begins, size, stop = [], [], 0, start
        while stop < len(texts) and (stop == start or size + len(texts[stop]) <= CHUNK_CHARS):
            begins.append(size)
            parts += [codes(texts[stop]), gap]
            size += len(texts[stop]) + Q
            stop += 1
        points = np.concatenate(parts)
        for item, first, last in candidates(points, index):
            edits, end = align(index.texts[item], points, first, last)
            if edits <= index.edits[item]:
                which = int(np.searchsorted(begins, end - 1, "right")) - 1
                key = (start + which, item)
                best[key] = min(best.get(key, (edits, end - begins[which])), (edits, end - begins[which]))
        start = stop
    return [(text, item, end, edits) for (text, item), (edits, end) in sorted(best.items())]


def _indexes(benchmark: DataFrame) -> Iterator[Index]:
    """Indexes of bounded size that together hold every item."""
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // INDEX_CHARS + 1
    for block in range(blocks):
        part = benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        yield build_index([tuple(row) for row in part.select("item_id", "text").collect()])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each benchmark item found in each row of `docs`: doc_id, item_id, the
    end of its best match in characters, and the edits. Clean, empty and null
    texts give no rows; equal items are reported under their smallest id."""
    found = None
    for index in _indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids = batch["doc_id"].tolist()
                leaks = find_items(batch["text"].fillna("").tolist(), shared.value)
                rows = [(ids[text], shared.value.ids[item], end, edits) for text, item, end, edits in leaks]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "match_end", "edits"])

        part = docs.select("doc_id", "text").mapInPandas(search, "doc_id long, item_id long, match_end long, edits int")
        found = part if found is None else found.union(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the rows whose text holds a benchmark item. All columns
    stay as they are; nothing is shuffled."""
    for index in _indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [text or "" for text in batch.column("text").to_pylist()]
                leaks = {text for text, *_ in find_items(texts, shared.value)}
                yield batch.filter(pa.array([i not in leaks for i in range(len(texts))]))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
