"""A smoothed trigram model in Elias-Fano tries, split by context, and the
log-probability it gives every document.

The score of a text is a sum over its n-grams: each adds what it gains over the
shorter ones. So every share of the contexts scores its own part of all texts, and
no process holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.elias_fano import Monotone
from tripcast.llm.hashing import Substrings, mix
from tripcast.llm.texts import hash_split, read_table
from tripcast.sources.staging import materialize

#: An n-gram is in the model if the training texts hold it so many times, at any
#: corpus size.
MIN_COUNT = 2
DISCOUNT = 0.75
#: Added to the count of every word, and of one unseen word.
PRIOR = 0.1
FOLDS = 10
LEAST_LOG = -24.0
#: The most frequent words are numbered from 1 and every worker knows them. All
#: others go by their hash, a negative number, and are looked up by join.
USUAL_WORDS = 1 << 20
#: Ends every text, and stands before its first word.
END = 0
#: Stands after the last token of a text, and for words too rare for the model.
NOTHING = 2 * USUAL_WORDS - 1
#: Tokens of a share of the contexts on average, and tokens dealt out at a time.
SHARE_TOKENS = 1 << 20
#: Bytes of text that are split into words at a time.
PART_BYTES = 1 << 20
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

GRAM_SCHEMA = "share int, first long, second long, third long, n long, pair_n long, backoff double"
SPREAD_SCHEMA = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
    "rare array<long>, share int, size int, tokens binary"
)


def split_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of several texts in a row, words as negative hashes of their
    UTF-8 with A to Z lower-cased, and where each text starts."""
    kind = pa.large_string()
    joined = pc.binary_join_element_wise(texts.cast(kind).fill_null(""), pa.scalar("", kind), pa.scalar("\n", kind))
    ends = np.frombuffer(joined.buffers()[1], np.int64)[1 : len(texts) + 1]
    data = _LOWER[np.frombuffer(joined.buffers()[2], np.uint8)[: ends[-1]]]
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False, append=False))
    first, last = edges[::2], edges[1::2]
    text = np.searchsorted(ends, first, "right")
    ids = np.full(len(first) + len(texts), END)
    ids[np.arange(len(first)) + text] = Substrings(data).hash(first, last).view(np.int64) | np.iinfo(np.int64).min
    return ids, np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(texts)) + 1)[:-1]))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in groups of about PART_BYTES of text."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PART_BYTES)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                yield batch.slice(start, end - start)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(split_tokens(part.column("text"))[0], return_counts=True))], ["word", "n"])


def quantise(logs: np.ndarray) -> np.ndarray:
    """Log10 values from LEAST_LOG to 0 in 16 bits, at most 0.0002 off."""
    return np.round(np.clip(logs, LEAST_LOG, 0) * (65535 / LEAST_LOG)).astype(np.int64)


def _quantised(probability: Column) -> Column:
    return F.rint(F.greatest(F.log10(F.least(probability, F.lit(1.0))), F.lit(LEAST_LOG)) * (65535 / LEAST_LOG)).cast("long")


@dataclass
class Words:
    """Counts of the training words: of `usual` ones by number, and of all in the
    table `counts` (word, n), by number or hash."""

    hashes: np.ndarray
    numbers: np.ndarray
    usual: np.ndarray
    total: int
    scale: float
    #: Whether all words that are in the model are usual ones.
    complete: bool

    def number(self, ids: np.ndarray) -> np.ndarray:
        """Usual words by their numbers, everything else as it was."""
        asked, back = np.unique(ids, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, asked), len(self.hashes) - 1)
        return np.where(self.hashes[at] == asked, self.numbers[at], asked)[back]


def count_words(training: DataFrame) -> tuple[Words, DataFrame]:
    """The usual words, and the counts of all words as a table (word, n)."""
    counts = materialize(training.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    is_end = F.col("word") == END
    total, distinct, frequent, texts = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)),
        F.count("*"),
        F.count_if(~is_end & (F.col("n") >= MIN_COUNT)),
        F.coalesce(F.sum(F.when(is_end, F.col("n"))), F.lit(0)),
    ).first()
    top = counts.filter(~is_end).orderBy(F.desc("n"), "word").limit(USUAL_WORDS).toArrow()
    hashes = np.append(top["word"].to_numpy(), END)
    order = np.argsort(hashes)
    numbers = np.append(np.arange(1, len(hashes)), END)
    usual = np.concatenate(([texts], top["n"].to_numpy()))
    words = Words(hashes[order], numbers[order], usual, total, total + PRIOR * (distinct + 1), frequent <= USUAL_WORDS)
    shared = training.sparkSession.sparkContext.broadcast(words)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(shared.value.number(batch.column("word").to_numpy())), batch.column("n")], ["word", "n"])

    return words, counts.mapInArrow(number, "word long, n long")


def _pack(*columns: np.ndarray) -> bytes:
    """Numbers byte by byte in order of weight, compressed."""
    planes = [column.view(np.uint8).reshape(len(column), -1).T.tobytes() for column in columns]
    return pa.compress(b"".join(planes), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int, *kinds: type) -> list[np.ndarray]:
    widths = [np.dtype(kind).itemsize for kind in kinds]
    planes = np.frombuffer(pa.decompress(packed, size * sum(widths), "zstd"), np.uint8).reshape(-1, size)
    parts = np.split(planes, np.cumsum(widths)[:-1])
    return [np.ascontiguousarray(part.T).view(kind).ravel() for part, kind in zip(parts, kinds)]


def _batch(schema: pa.Schema, rows: int, /, **columns) -> pa.RecordBatch:
    """A batch with the given columns, the others null."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema], schema=schema)


def spread_tokens(docs: DataFrame, words: Words, shares: int) -> DataFrame:
    """Two kinds of rows. One for every text, with its counts and the sums over its
    usual words, and its other words in `rare`. And the tokens of many texts, with
    the token before and after each, packed for each share of the contexts (the
    token before and the token itself); `row` is the first of these texts."""
    shared = docs.sparkSession.sparkContext.broadcast(words)
    kinds = {"row": pa.int64(), "doc_id": pa.int64(), "held_out": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64()}
    kinds |= {"base_score": pa.float64(), "score": pa.float64(), "rare": pa.list_(pa.int64())}
    schema = pa.schema(kinds | {"share": pa.int32(), "size": pa.int32(), "tokens": pa.binary()})

    def deal(held: list[tuple[np.ndarray, ...]], row: int) -> pa.RecordBatch:
        text, before, token, after = map(np.concatenate, zip(*held))
        share = (mix(before.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + token.view(np.uint64)) % np.uint64(shares)).astype(np.int32)
        order = np.argsort(share, kind="stable")
        found, starts = np.unique(share[order], return_index=True)
        ends = np.append(starts[1:], len(order))
        columns = [column[order] for column in (text, before, token, after)]
        packed = [_pack(*[column[a:b] for column in columns]) for a, b in zip(starts, ends)]
        return _batch(schema, len(found), row=np.full(len(found), row), share=found, size=ends - starts, tokens=packed)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        exact = np.log10((words.usual + PRIOR) / words.scale)
        frequent = words.usual >= MIN_COUNT
        frequent[END] = True
        rough = np.where(frequent, quantise(exact) * (LEAST_LOG / 65535), exact)
        row = first_row = TaskContext.get().partitionId() << 33
        held, waiting = [], 0
        for part in _parts(batches):
            ids, starts = split_tokens(part.column("text"))
            ids = words.number(ids)
            lengths = np.diff(starts, append=len(ids))
            usual = ids >= 0
            at = np.where(usual, ids, 0)
            rare = np.concatenate(([0], np.cumsum(np.add.reduceat(~usual, starts, dtype=np.int64))))
            yield _batch(
                schema,
                len(starts),
                row=row + np.arange(len(starts)),
                doc_id=part.column("doc_id"),
                held_out=part.column("held_out"),
                n_tokens=lengths,
                n_known=np.add.reduceat(usual & (words.usual[at] > 0), starts, dtype=np.int64),
                base_score=np.add.reduceat(np.where(usual, exact[at], 0.0), starts),
                score=np.add.reduceat(np.where(usual, rough[at], 0.0), starts),
                rare=pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(ids[~usual])),
            )
            ids = np.where(np.where(usual, frequent[at], not words.complete), ids, NOTHING)
            before, after = np.roll(ids, 1), np.roll(ids, -1)
            before[starts], after[starts - 1] = END, NOTHING
            after[ids == NOTHING] = NOTHING
            # The lowest bit tells texts that are held out.
            text = (row - first_row + np.arange(len(starts))) * 2 + part.column("held_out").to_numpy(zero_copy_only=False)
            # Nothing in the model follows a word that is not in it.
            told = before != NOTHING
            held.append(tuple(column[told] for column in (np.repeat(text.astype(np.uint32), lengths), before, ids, after)))
            row, waiting = row + len(starts), waiting + len(ids)
            if waiting >= SHARE_TOKENS:
                yield deal(held, first_row)
                held, waiting, first_row = [], 0, row
        if held:
            yield deal(held, first_row)

    return docs.select("doc_id", "text", "held_out").mapInArrow(spread, SPREAD_SCHEMA)


def _texts_and_tokens(batch: pa.RecordBatch) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Of every packed row its first text, and text, token before, token, token after."""
    for row, size, tokens in zip(*(batch.column(name).to_pylist() for name in ("row", "size", "tokens"))):
        yield row, _unpack(tokens, size, np.uint32, np.int64, np.int64, np.int64)


def _sum_equal(grams: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Sorted trigrams, each once, with their counts."""
    *tokens, n = (np.concatenate(column) for column in zip(*grams))
    if all(column.min(initial=0) >= 0 for column in tokens):  # usual words: three fit one number
        first, second, third = tokens
        order = np.argsort((first * (NOTHING + 1) + second) * (NOTHING + 1) + third)
    else:
        order = np.lexsort(tokens[::-1])
    tokens = [column[order] for column in tokens]
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in tokens])
    return [*(column[new] for column in tokens), np.add.reduceat(n[order], np.flatnonzero(new))]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs and trigrams of a share that are frequent enough, from its tokens
    in training texts. Pairs have no third token. `backoff` is what the trigrams
    of a pair leave of it, and `pair_n` the count of a trigram's first two."""
    held, waiting, limit, share = [], 0, SHARE_TOKENS, None
    for batch in batches:
        for _, (text, *tokens) in _texts_and_tokens(batch):
            share = batch.column("share")[0].as_py()
            learned = (text & 1 == 0) & (tokens[1] != NOTHING)
            held.append([*(column[learned] for column in tokens), np.ones(learned.sum(), dtype=np.int64)])
            waiting += len(held[-1][0])
            if waiting >= limit:
                held = [_sum_equal(held)]
                waiting = len(held[0][0])
                limit = waiting + SHARE_TOKENS
    if not waiting:
        return
    first, second, third, n = _sum_equal(held)
    new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])))
    pair = np.repeat(np.arange(len(new)), np.diff(new, append=len(n)))
    pair_n = np.add.reduceat(n, new)
    kept = (n >= MIN_COUNT) & (third != NOTHING)
    taken = np.bincount(pair[kept], n[kept] - DISCOUNT, len(new))
    backoff = np.clip(1 - taken / pair_n, 1e-9, 1)
    schema = pa.schema({"share": pa.int32(), "first": pa.int64(), "second": pa.int64(), "third": pa.int64(), "n": pa.int64(), "pair_n": pa.int64(), "backoff": pa.float64()})
    often = pair_n >= MIN_COUNT
    pairs = {"first": first[new][often], "second": second[new][often], "n": pair_n[often], "backoff": backoff[often]}
    parents = pair[kept]
    triples = {"first": first[kept], "second": second[kept], "third": third[kept], "n": n[kept]}
    triples |= {"pair_n": pair_n[parents], "backoff": backoff[parents]}
    for found in (pairs, triples):
        size = len(found["n"])
        yield _batch(schema, size, share=np.full(size, share), **found)


def fit(tokens: DataFrame, words: Words, counts: DataFrame, shares: int) -> tuple[DataFrame, DataFrame]:
    """The model as two tables. Words (word, n, backoff) that are in it, and longer
    n-grams (share, first, second, third, gain): what each adds to the quantised
    log-probability of a text beside its shorter parts."""
    grams = materialize(tokens.repartitionById(shares, F.col("share")).mapInArrow(_count_grams, GRAM_SCHEMA))
    pairs = grams.filter("third is null")
    taken = pairs.groupBy(F.col("first").alias("word")).agg(F.sum(F.col("n") - DISCOUNT).alias("taken"))
    left = F.least(F.greatest(1 - F.coalesce("taken", F.lit(0.0)) / F.col("n"), F.lit(1e-9)), F.lit(1.0))
    known = counts.filter((F.col("n") >= MIN_COUNT) | (F.col("word") == END))
    singles = materialize(known.join(taken, "word", "left").select("word", "n", left.alias("backoff")))
    before = singles.select(F.col("word").alias("first"), F.col("n").alias("first_n"), F.col("backoff").alias("first_backoff"))
    own = singles.select(F.col("word").alias("second"), ((F.col("n") + PRIOR) / words.scale).alias("single"))
    probability = (F.col("n") - DISCOUNT) / F.col("first_n") + F.col("first_backoff") * F.col("single")
    rated = pairs.join(before, "first").join(own, "second").withColumn("probability", probability)
    gain = _quantised(F.col("probability")) - _quantised(F.col("single")) - _quantised(F.col("first_backoff")) + _quantised(F.col("backoff"))
    rated = materialize(rated.select("share", "first", "second", "third", "probability", gain.alias("gain")))
    # A trigram's last two words are as frequent as it is, so they are a pair of the model.
    shorter = rated.select(F.col("first").alias("second"), F.col("second").alias("third"), "probability")
    probability = (F.col("n") - DISCOUNT) / F.col("pair_n") + F.col("backoff") * F.col("probability")
    gain = _quantised(probability) - _quantised(F.col("backoff")) - _quantised(F.col("probability"))
    triples = grams.filter("third is not null").join(shorter, ["second", "third"])
    columns = ["share", "first", "second", "third"]
    return singles, rated.select(*columns, "gain").unionByName(triples.select(*columns, gain.alias("gain")))


class Trie:
    """The n-grams of a share by their words in reading order.

    `levels[n]` has, for n-grams of n + 2 words: the monotone start of every
    shorter n-gram's children, the children's last words made monotone by
    adding the last number before their range, and the gain of each. `words`
    are those of the share, numbered by place.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray, third: np.ndarray, gains: np.ndarray):
        """n-grams in order; pairs have NOTHING as third word and come before their trigrams."""
        self.words = np.unique(np.concatenate([first, second, third]))
        self.usual = np.full(NOTHING + 1, -1, dtype=np.int32)
        self.usual[self.words[self.words >= 0]] = np.flatnonzero(self.words >= 0)
        self.levels: list[tuple[Monotone, Monotone, np.ndarray]] = []
        is_pair = third == NOTHING
        self._add_level(len(self.words), self._places(first[is_pair]), self._places(second[is_pair]), gains[is_pair])
        self._add_level(int(is_pair.sum()), (np.cumsum(is_pair) - 1)[~is_pair], self._places(third[~is_pair]), gains[~is_pair])

    def _places(self, ids: np.ndarray) -> np.ndarray:
        """The place of each word, or -1."""
        out = self.usual[np.maximum(ids, 0)].astype(np.int64)
        others = np.flatnonzero(ids < 0)
        if len(others):
            at = np.minimum(np.searchsorted(self.words, ids[others]), max(len(self.words) - 1, 0))
            out[others] = np.where(self.words[at] == ids[others], at, -1) if len(self.words) else -1
        return out

    def _add_level(self, size: int, parents: np.ndarray, last: np.ndarray, gains: np.ndarray) -> None:
        starts = np.searchsorted(parents, np.arange(size + 1))
        final = np.append(last, 0)[starts[1:] - 1] + 1
        bases = np.concatenate(([0], np.cumsum(np.where(starts[1:] > starts[:-1], final, 0))))
        self.levels.append((Monotone.of(starts), Monotone.of(last + bases[parents]), gains))

    def find(self, level: int, parents: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Index of each child, or -1: a successor search from the number
        before the parent's range. A parent of -1 has no children."""
        starts, keys, _ = self.levels[level]
        out = np.full(len(parents), -1)
        known = np.flatnonzero((parents >= 0) & (last >= 0))
        if not keys.size or not len(known):
            return out
        asked, back = np.unique(parents[known] * len(self.words) + last[known], return_inverse=True)
        parents, last = np.divmod(asked, len(self.words))
        low, high = starts[parents], starts[parents + 1]
        wanted = np.where(low > 0, keys[np.maximum(low - 1, 0)] + 1, 0) + last
        at = keys.successor(wanted)
        found = (at < high) & (keys[np.minimum(at, keys.size - 1)] == wanted)
        out[known] = np.where(found, at, -1)[back]
        return out

    def gains(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        """What the pair and the trigram at each place add."""
        pairs = self.find(0, self._places(first), self._places(second))
        known = np.flatnonzero(pairs >= 0)
        triples = self.find(1, pairs[known], self._places(third[known]))
        out = np.zeros(len(first), dtype=np.int64)
        out[known] = self.levels[0][2][pairs[known]]
        out[known[triples >= 0]] += self.levels[1][2][triples[triples >= 0]]
        return out


def sum_gains(tokens: DataFrame, singles: DataFrame, grams: DataFrame, usual: int, shares: int) -> DataFrame:
    """What the n-grams of every text add to its score, and the back-off weights
    of its usual words: (row, gain), where it is not 0."""
    weights = np.zeros(usual, dtype=np.int64)
    found = singles.filter("word >= 0").select("word", _quantised(F.col("backoff")).alias("w")).toArrow()
    weights[found["word"].to_numpy()] = found["w"].to_numpy()
    shared = tokens.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, trie = [[np.empty(0, dtype=np.int64)] * 4], None
        for batch in batches:
            entries = batch.filter(pc.is_null(batch.column("row")))
            if entries.num_rows:
                held.append([entries.column(c).fill_null(NOTHING).to_numpy() for c in ("first", "second", "third", "gain")])
            if entries.num_rows == batch.num_rows:
                continue
            if trie is None:
                trie = Trie(*map(np.concatenate, zip(*held)))
                held.clear()
            for row, (text, *words) in _texts_and_tokens(batch.slice(entries.num_rows)):
                before = words[0]
                gains = trie.gains(*words) + np.where(before >= 0, shared.value[np.maximum(before, 0)], 0)
                starts = np.flatnonzero(np.diff(text, prepend=text[0] + 1))
                sums = np.add.reduceat(gains, starts).astype(np.int32)
                packed = _pack(text[starts] >> 1, sums)
                yield pa.RecordBatch.from_arrays([pa.array([row]), pa.array([len(sums)], pa.int32()), pa.array([packed])], ["row", "size", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(row: int, total: np.ndarray) -> pa.RecordBatch:
            some = np.flatnonzero(total)
            return pa.RecordBatch.from_arrays([pa.array(row + some), pa.array(total[some])], ["row", "gain"])

        row, total = None, np.zeros(0, dtype=np.int64)
        for batch in batches:
            for next_row, size, sums in zip(*(column.to_pylist() for column in batch.columns)):
                if next_row != row:
                    if row is not None:
                        yield finish(row, total)
                    row, total = next_row, np.zeros(0, dtype=np.int64)
                text, gains = _unpack(sums, size, np.uint32, np.int32)
                if text[-1] >= len(total):
                    total = np.append(total, np.zeros(text[-1] + 1 - len(total), dtype=np.int64))
                total[text] += gains
        if row is not None:
            yield finish(row, total)

    both = grams.unionByName(tokens.select("share", "row", "size", "tokens"), allowMissingColumns=True)
    # The n-grams of a share come first, in order.
    laid_out = both.repartitionById(shares, F.col("share")).sortWithinPartitions("row", "first", "second", F.col("third").asc_nulls_first())
    sums = laid_out.mapInArrow(score, "row long, size int, sums binary")
    return sums.repartition("row").sortWithinPartitions("row").mapInArrow(add, "row long, gain long")


def score_texts(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score for
    every row of `docs` (doc_id, text, held_out), by a model of those not held out.

    Null and empty texts have one token, their end. Words are told apart by 63 bits
    of their hashes.
    """
    words, counts = count_words(docs.filter("not held_out"))
    shares = max(1, -(-words.total // SHARE_TOKENS))
    spread = materialize(spread_tokens(docs, words, shares))
    tokens, texts = spread.filter("tokens is not null"), spread.filter("tokens is null")
    singles, grams = fit(tokens, words, counts, shares)
    gains = sum_gains(tokens, singles, grams, len(words.usual), shares)

    unit = LEAST_LOG / 65535
    rare = texts.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    exact = F.log10((F.coalesce("n", F.lit(0)) + PRIOR) / words.scale)
    quantised = (_quantised((F.col("n") + PRIOR) / words.scale) + _quantised(F.col("backoff"))) * unit
    rough = F.when(F.col("backoff").isNotNull(), quantised).otherwise(exact)
    looked_up = rare.join(counts.filter("word < 0"), "word", "left").join(singles.filter("word < 0").select("word", "backoff"), "word", "left")
    more = looked_up.groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * exact).alias("more_base"),
        F.sum(F.col("times") * rough).alias("more"),
    )
    or_none = lambda name: F.coalesce(name, F.lit(0))
    return texts.join(more, "row", "left").join(gains, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + or_none("more_known")).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + or_none("more_base")).alias("base_score"),
        (F.col("score") + or_none("more") + or_none("gain") * unit).alias("score"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document, by a model of nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs.withColumn("held_out", hash_split(F.col("doc_id"), FOLDS) == 0))
