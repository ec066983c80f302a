"""Packing of documents into token sequences of one size. Patterns of a few
lengths are fitted to the histogram of lengths by non-negative least squares; the
rest goes where it fits best. All planning is on the histogram, whose size does
not depend on the corpus; Spark numbers the pieces and looks up their places."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.texts import read_table
from tripcast.llm.vocabulary import WORDS, blocks, chunk_encoder
from tripcast.sources.staging import materialize

SEQUENCE_TOKENS = 2048
#: Ends every document.
END_ID = 0
#: Length classes that patterns are made of, and documents in a pattern at most.
CLASSES = 128
PATTERN_DOCS = 3
#: Pieces are numbered in groups of at most one in so many, whatever lengths are common.
GROUPS = 2000

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def patterns(total: int, parts: int, largest: int | None = None) -> Iterator[tuple[int, ...]]:
    """All falling runs of at most `parts` whole numbers that add up to `total`."""
    largest = min(total, largest or total)
    if total <= largest:
        yield (total,)
    if parts > 1:
        for first in range(min(largest, total - 1), 0, -1):
            if first * parts < total:
                break
            for rest in patterns(total - first, parts - 1, first):
                yield first, *rest


def least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """x >= 0 with the smallest |matrix @ x - target|, by an active set: the
    column that lowers the error fastest comes in, columns that fall to 0 go out."""
    x = np.zeros(matrix.shape[1])
    used = np.zeros(len(x), dtype=bool)
    tiny = 1e-9 * max(1.0, float(np.abs(target).max(initial=0.0)))
    for _ in range(3 * len(x)):
        slope = matrix.T @ (target - matrix @ x)
        slope[used] = -np.inf
        entering = int(np.argmax(slope))
        if slope[entering] <= tiny:
            break
        used[entering] = True
        while True:
            best = np.zeros(len(x))
            best[used] = np.linalg.lstsq(matrix[:, used], target, rcond=None)[0]
            falling = used & (best <= tiny)
            if not falling.any():
                x = best
                break
            step = np.min(x[falling] / np.maximum(x[falling] - best[falling], 1e-300))
            x = x + min(1.0, step) * (best - x)
            used &= x > tiny
            x[~used] = 0.0
            if not used.any():
                break
    return x


class Plan:
    """Where the documents of every length go, as runs: from its document number
    `first` on, a length fills sequences from `start` on, `each` at a time."""

    def __init__(self, histogram: dict[int, int], size: int):
        self.size = size
        self.left = {length: n for length, n in histogram.items() if n}
        self.has_left = bytearray(length in self.left for length in range(size + 1))
        self.placed = dict.fromkeys(self.left, 0)
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.has_open = bytearray(size + 1)
        self.sequences = 0

    def _new(self, count: int) -> tuple[int, int]:
        self.sequences += count
        return self.sequences - count, count

    def _keep(self, space: int, start: int, count: int) -> None:
        if count and space:
            self.open[space].append((start, count))
            self.has_open[space] = 1

    def _put(self, length: int, space: int, start: int, count: int, each: int) -> int:
        """Puts `each` documents into each of `count` sequences, or as many of
        them as there are documents for, and returns that number."""
        filled = min(count, self.left[length] // each)
        self.runs.append((length, self.placed[length], start, self.size - space, each))
        self.placed[length] += filled * each
        self.left[length] -= filled * each
        self.has_left[length] = self.left[length] > 0
        return filled

    def follow(self, classes: tuple[int, ...], times: int, width: int) -> None:
        """Opens `times` sequences with one document of each length class. The
        last one is the longest that still fits, which classes tell only roughly."""
        groups = [(self.size, *self._new(times))] if times else []
        for part, of_class in enumerate(classes, 1):
            waiting, groups = groups, []
            while waiting:
                space, start, count = waiting.pop()
                shortest, longest = (of_class - 1) * width + 1, min(space, of_class * width)
                if 1 < part == len(classes):
                    shortest, longest = 1, space
                length = self.has_left.rfind(1, shortest, longest + 1)
                if length < 0:
                    self._keep(space, start, count)
                    continue
                filled = self._put(length, space, start, count, 1)
                groups.append((space - length, start, filled))
                if filled < count:
                    waiting.append((space, start + filled, count - filled))
        for group in groups:
            self._keep(*group)

    def fit_best(self) -> None:
        """Longest first, each where it leaves the least space."""
        for length in sorted(self.left, reverse=True):
            while left := self.left[length]:
                space = self.has_open.find(1, length)
                if space < 0:
                    space = self.size
                    start, count = self._new(-(-left // (space // length)))
                else:
                    start, count = self.open[space].pop()
                    self.has_open[space] = bool(self.open[space])
                each = min(space // length, left)
                filled = self._put(length, space, start, count, each)
                self._keep(space - each * length, start, filled)
                self._keep(space, start + filled, count - filled)


def plan(histogram: dict[int, int], size: int = SEQUENCE_TOKENS, classes: int = CLASSES) -> Plan:
    """Places all documents of a histogram {length: documents}; no length may
    exceed `size`. Without documents there are no sequences."""
    made = Plan(histogram, size)
    width = -(-size // classes)
    target = np.zeros(size // width)
    for length, n in histogram.items():
        if length <= len(target) * width:
            target[-(-length // width) - 1] += n
    found = list(patterns(len(target), PATTERN_DOCS))
    matrix = np.zeros((len(target), len(found)))
    for i, pattern in enumerate(found):
        np.add.at(matrix[:, i], np.array(pattern) - 1, 1)
    times = np.floor(least_squares(matrix, target) + 1e-6).astype(int)
    for i in np.argsort(-times, kind="stable"):
        uses = matrix[:, i]
        made_of = uses > 0
        repeats = int(min(times[i], (target[made_of] // uses[made_of]).min()))
        target -= repeats * uses
        made.follow(found[i], repeats, width)
    made.fit_best()
    return made


def cut_texts(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token counts of every row of `docs` (doc_id, text), cut into pieces of
    `size`: doc_id, piece, start, length, ids_crc32. A null text counts as an
    empty one and has the end token alone."""
    end = np.array([END_ID], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer, WORDS)
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, last in blocks(texts):
                rows = []
                for doc_id, ids in zip(doc_ids[first:last], encoder.encode([t or "" for t in texts[first:last]])):
                    ids += end
                    for number, at in enumerate(range(0, len(ids), 4 * size)):
                        part = ids[at : at + 4 * size]
                        rows.append((doc_id, number, at // 4, len(part) // 4, zlib.crc32(part)))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def numbered(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Numbers the pieces of every length from 0, as `number`. A common length is
    split by hash into groups, numbered side by side."""
    total = sum(histogram.values())
    spread = [(length, -(-n * GROUPS // total)) for length, n in histogram.items()]
    groups = pieces.sparkSession.createDataFrame(spread or [(0, 1)], "length long, __groups long")
    dealt = pieces.join(F.broadcast(groups), "length").withColumn(
        "__group", F.pmod(F.xxhash64("doc_id", "piece"), "__groups")
    )
    # At most two rows for each length and group on average: some thousands in all.
    counts = dealt.groupBy("length", "__group").count().orderBy("length", "__group").collect()
    offsets, before = [], defaultdict(int)
    for row in counts:
        offsets.append((row["length"], row["__group"], before[row["length"]]))
        before[row["length"]] += row["count"]
    offsets = pieces.sparkSession.createDataFrame(offsets, "length long, __group long, __offset long")
    order = Window.partitionBy("length", "__group").orderBy("doc_id", "piece")
    return (
        dealt.withColumn("__row", F.row_number().over(order) - 1)
        .join(F.broadcast(offsets), ["length", "__group"])
        .withColumn("number", F.col("__offset") + F.col("__row"))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "number")
    )


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Gives every piece (doc_id, piece, start, length, ids_crc32) its
    sequence_id and offset. Rows that are equal are packed each on its own."""
    pieces = materialize(pieces)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = sorted(plan(histogram, size).runs)
    # A length and a document number as one key; runs begin at theirs.
    shift = 44
    keys = np.array([(length << shift) + first for length, first, *_ in runs], dtype=np.int64)
    table = np.array(runs, dtype=np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast((keys, table))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, table = shared.value
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            _, first, start, offset, each = table[np.searchsorted(keys, (length << shift) + number, "right") - 1].T
            after = number - first
            places = [pa.array(start + after // each), pa.array(offset + after % each * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *places], [*batch.schema.names[:5], "sequence_id", "offset"])

    return numbered(pieces, histogram).mapInArrow(place, PIECE_SCHEMA + ", sequence_id long, offset long")


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens.
    The tokenizer is read from `tokenizer_dir`, by default the folder
    $TOKENIZER_DIR names."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(cut_texts(read_table(spark, tables_dir, "documents"), tokenizer))
