"""Alignment of two tokenizers over the same texts: which tokens cover the same
bytes, and in how many documents each pair of tokens does. Inside a task all
columns stay in Arrow; Spark adds the partial counts up."""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.texts import read_table
from tripcast.llm.vocabulary import MAX_CHUNKS, SPACED_WORDS, blocks, chunk_encoder
from tripcast.sources.staging import materialize

#: A token pair found in at least one of so many documents is common. There are at
#: most so many times more common pairs than a document has pairs on average, so
#: their counts are broadcast; those of all other pairs are joined.
COMMON = 500

ALIGNED_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<int>, times array<int>"
)


def byte_characters() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a byte-level vocabulary:
    printable Latin-1 for itself, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordPieces(dict):
    """Ids of the words met so far, as the piece tokenizer gives them. No piece
    holds a blank after another character, so words between single blanks can be
    encoded apart; other texts are encoded whole."""

    def __init__(self, path: str):
        super().__init__()
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.by_word = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [text.split(" ") if self.by_word and "▁" not in text else [""] for text in texts]
        split = [None if "" in words else words for words in split]
        new = list(set().union(*filter(None, split)).difference(self))
        for word, ids in zip(new, self.model.encode(new, num_threads=1)):
            self[word] = array("I", ids).tobytes()
        whole = iter(self.model.encode([t for t, words in zip(texts, split) if not words], num_threads=1))
        found = [b"".join(map(self.__getitem__, words)) if words else array("I", next(whole)).tobytes() for words in split]
        if len(self) > MAX_CHUNKS:
            self.clear()
        return [np.frombuffer(ids, "<u4") for ids in found]


class Tokenizers:
    """Two tokenizers: ids of whole texts, and every id's bytes."""

    def __init__(self, byte_level: str, pieces: str):
        self.a = chunk_encoder(byte_level, SPACED_WORDS, special_as_text=True)
        self.words = WordPieces(pieces)
        self.b = self.words.model
        code = byte_characters()
        names = {number: name for name, number in self.a.tokenizer.get_vocab(with_added_tokens=True).items()}
        tokens = [names.get(i, "") for i in range(max(names) + 1)]
        self.bytes_a = pa.array([bytes(map(code.__getitem__, t)) if set(t) <= code.keys() else t.encode() for t in tokens])
        self.bytes_b = pa.array([self._piece(i) for i in range(self.b.get_piece_size())])
        # An id in decimal with what follows it: a comma, or the end of its side.
        decimals = [f"{i}{end}" for n, ends in ((len(tokens), ",|"), (len(self.bytes_b), ",;")) for end in ends for i in range(n)]
        self.decimals = pa.array(decimals)

    def _piece(self, number: int) -> bytes:
        piece = self.b.id_to_piece(number)
        return bytes.fromhex(piece[3:5]) if self.b.is_byte(number) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        a = [np.frombuffer(ids, "<u4") for ids in self.a.encode([" " + text for text in texts])]
        return a, self.words.encode(texts)


#: The tokenizers in use, kept while a worker lives.
_loaded: dict[tuple[str, str], Tokenizers] = {}


def _tokenizers(*paths: str) -> Tokenizers:
    if paths not in _loaded:
        _loaded.clear()
        _loaded[paths] = Tokenizers(*paths)
    return _loaded[paths]


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    limits = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(np.concatenate(parts).astype(np.int64)))


def _spelt(tokens: pa.ListArray, spelling: pa.Array, texts: list[bytes]) -> list[bool]:
    """Whether the bytes of each list of tokens are those of its text."""
    spelt = spelling.take(tokens.flatten())
    limits = np.frombuffer(spelt.buffers()[1], np.int32)[spelt.offset :][tokens.offsets.to_numpy()]
    data = memoryview(spelt.buffers()[2] or b"").cast("B")
    return [data[a:b] == text for a, b, text in zip(limits, limits[1:], texts)]


def _ends(tokens: pa.ListArray, spelling: pa.Array) -> pa.Table:
    """Every token with its text and the byte it ends at, as one key."""
    text = pc.list_parent_indices(tokens)
    size = pc.binary_length(spelling).take(tokens.flatten()).cast(pa.int64())
    total = pc.cumulative_sum(size)
    before = pa.array(np.concatenate([[0], total.to_numpy()])[tokens.offsets.to_numpy()[:-1]])
    key = pc.add(pc.shift_left(text.cast(pa.int64()), 32), pc.subtract(total, before.take(text)))
    return pa.table({"key": key, "at": pa.array(np.arange(len(key)))})


def _groups(cuts: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, and whether it is the last of its group."""
    last = np.zeros(tokens, dtype=np.int64)
    last[cuts] = 1
    return np.cumsum(last) - last, last


def align_block(tokenizers: Tokenizers, texts: list[str | None]) -> dict[str, list | pa.Array]:
    """The columns of ALIGNED_SCHEMA but doc_id for some texts."""
    texts = [text or "" for text in texts]
    tokens = [_lists(side) for side in tokenizers.encode(texts)]
    spelling = tokenizers.bytes_a, tokenizers.bytes_b
    wanted = [b" " + text.encode() for text in texts]
    good = [bool(t) and a and b for t, a, b in zip(texts, *(_spelt(t, s, wanted) for t, s in zip(tokens, spelling)))]
    rows = np.flatnonzero(good)
    out = {name: np.zeros(len(texts), dtype=np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
    digests, lengths = [""] * len(texts), np.zeros(len(texts), dtype=np.int64)
    if not len(rows):
        empty = pa.ListArray.from_arrays(pa.array([0] * (len(texts) + 1), pa.int32()), pa.array([], pa.int32()))
        return out | {"groups_sha256": digests, "pairs": empty, "times": empty}
    a, b = (pa.concat_arrays([side.take(pa.array(rows))]) for side in tokens)
    ids_a, ids_b = a.flatten().to_numpy(), b.flatten().to_numpy()
    same = _ends(a, spelling[0]).join(_ends(b, spelling[1]), "key", join_type="inner", right_suffix="_b", use_threads=False)
    (group_a, last_a), (group_b, last_b) = (
        _groups(same[name].to_numpy(), len(ids)) for name, ids in (("at", ids_a), ("at_b", ids_b))
    )
    count_a, count_b = np.bincount(group_a), np.bincount(group_b)
    starts_a, starts_b = a.offsets.to_numpy(), b.offsets.to_numpy()
    text_of = np.repeat(np.arange(len(rows)), np.diff(starts_a))[np.cumsum(count_a) - 1]
    out["n_a"][rows], out["n_b"][rows] = np.diff(starts_a), np.diff(starts_b)
    out["n_groups"][rows] = np.bincount(text_of)
    out["n_links"][rows] = np.bincount(text_of, count_a * count_b)

    # Groups written out one after the other, each with the ids of one side before the other's.
    order = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
    order[np.arange(len(ids_a)) + (np.cumsum(count_b) - count_b)[group_a]] = ids_a + last_a * len(spelling[0])
    order[np.arange(len(ids_b)) + np.cumsum(count_a)[group_b]] = ids_b + last_b * len(spelling[1]) + 2 * len(spelling[0])
    written = tokenizers.decimals.take(pa.array(order))
    limits, data = np.frombuffer(written.buffers()[1], np.int32)[starts_a + starts_b], memoryview(written.buffers()[2])
    for row, first, last in zip(rows, limits, limits[1:]):
        digests[row] = hashlib.sha256(data[first : last - 1]).hexdigest()

    # Most groups hold one token of each side, which are a link. In the others,
    # equal ids are counted before they meet the other side.
    lone = (count_a == 1) & (count_b == 1)
    lone_a, lone_b = lone[group_a], lone[group_b]
    sides = [
        pa.table({"group": group[more], name: ids[more]}).group_by(["group", name], use_threads=False).aggregate([([], "count_all")])
        for name, group, ids, more in (("a", group_a, ids_a, ~lone_a), ("b", group_b, ids_b, ~lone_b))
    ]
    linked = sides[0].join(sides[1], "group", join_type="inner", right_suffix="_b", use_threads=False)
    group = np.concatenate([np.flatnonzero(lone), linked["group"].to_numpy()])
    first, second = np.concatenate([ids_a[lone_a], linked["a"].to_numpy()]), np.concatenate([ids_b[lone_b], linked["b"].to_numpy()])
    times = pc.multiply(linked["count_all"], linked["count_all_b"]).to_numpy()
    links = pa.table(
        {
            "text": rows[text_of[group]],
            "pair": first * len(spelling[1]) + second,
            "times": np.concatenate([np.ones(lone.sum(), dtype=np.int64), times]),
        }
    )
    links = links.group_by(["text", "pair"], use_threads=False).aggregate([("times", "sum")])
    links = links.sort_by([("text", "ascending"), ("pair", "ascending")]).combine_chunks()
    offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(links["text"].to_numpy(), minlength=len(texts)))]), pa.int32())
    column = lambda name: pa.ListArray.from_arrays(offsets, links[name].cast(pa.int32()).combine_chunks())
    return out | {"groups_sha256": digests, "pairs": column("pair"), "times": column("times_sum")}


def align_texts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Aligns every row of `docs` (doc_id, text): numbers of tokens, groups and
    links, a digest of the groups, and its different token pairs with how often
    each is linked. A pair is one number: the first id times the size of the second
    vocabulary, plus the second id.

    A null or empty text, and one that either tokenizer cannot give back byte for
    byte, has no tokens: zeros, an empty digest and no pairs.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(byte_level, pieces)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for first, last in blocks(texts, 1_000_000):
                columns = align_block(tokenizers, texts[first:last])
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)[first:last], **columns})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED_SCHEMA)


def pair_counts(aligned: DataFrame, pieces: int) -> DataFrame:
    """In how many rows each pair is linked (`n`), and whether no other pair of its
    first id is linked in more (`is_best`). `pieces` is the second vocabulary's size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.table({"pair": batch.column(0).flatten()})
            yield from pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")]).rename_columns(["pair", "n"]).to_batches()

    counts = aligned.select("pairs").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = materialize(counts.withColumn("a", F.floor(F.col("pair") / pieces).cast("int")))
    # One row for each id of the first vocabulary at most.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("n").alias("most")))
    return counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("is_best"))


def sum_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds n_best, the links whose pair is a best one, and count_sum, the counts
    of all links, to every row of `aligned` (with a unique `row`)."""
    spark = aligned.sparkSession
    least = max(1, aligned.count() // COMMON)
    common = counts.filter(F.col("n") >= least).orderBy("pair").toArrow()
    shared = spark.sparkContext.broadcast([common[c].to_numpy(zero_copy_only=False) for c in ("pair", "n", "is_best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, is_best = shared.value
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            row, found = pc.list_parent_indices(pairs).to_numpy(), pairs.flatten().to_numpy()
            at = np.minimum(np.searchsorted(pair, found), max(len(pair) - 1, 0))
            known = pair[at] == found if len(pair) else np.zeros(len(found), dtype=bool)
            times_known, at, rows = times[known], at[known], len(batch)
            best = np.bincount(row[known], times_known * is_best[at], rows).astype(np.int64)
            total = np.bincount(row[known], times_known * n[at], rows).astype(np.int64)
            limits = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[~known], minlength=rows))]), pa.int32())
            rare = [pa.ListArray.from_arrays(limits, pa.array(x[~known], pa.int32())) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(best), pa.array(total), *rare], names)

    names = ["row", "best", "total", "pairs", "times"]
    looked_up = aligned.select("row", "pairs", "times").mapInArrow(
        look_up, "row long, best long, total long, pairs array<int>, times array<int>"
    )
    rare = looked_up.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")
    )
    rare = rare.join(counts.filter(F.col("n") < least), "pair").select(
        "row", (F.col("times") * F.col("is_best").cast("int")).cast("long").alias("best"), (F.col("times") * F.col("n")).alias("total")
    )
    sums = looked_up.select("row", "best", "total").union(rare)
    sums = sums.groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("total").alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row").drop("row")


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """`align_texts` with n_best and count_sum, over all rows of `docs`, in place
    of the pairs. Repeated rows count each on its own."""
    aligned = materialize(align_texts(docs, byte_level, pieces).withColumn("row", F.monotonically_increasing_id()))
    counts = pair_counts(aligned, len(_tokenizers(byte_level, pieces).bytes_b))
    return sum_counts(aligned, materialize(counts))


def align_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary align on every document. The
    tokenizers are read from `tokenizer_dir`, by default the folder
    $TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    return align(read_table(spark, tables_dir, "documents"), *paths).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
