"""Near-duplicate documents: banded MinHash finds candidates, odd sketches sift
them, and full shingle sets confirm every link."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.components import connected_components
from tripcast.llm.hashing import Substrings, mix
from tripcast.llm.texts import read_table
from tripcast.sources.staging import discard, materialize

#: Least shared part of two sets, in percent of their union.
SIMILARITY = 80
#: At 80 % a pair shares no band with a probability of 3 in a million.
BANDS, ROWS = 32, 5
SKETCH_BITS = 512
#: Differing sketch bits up to which a pair is compared in full. Pairs at 80 %
#: differ in 57 on average, with a standard deviation of about 8.5.
MAX_DIFFERENCE = 96
#: Turns in which each band is compared with one of its nodes.
HUB_TURNS = 3
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_IS_BREAK = np.zeros(256, dtype=bool)
_IS_BREAK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of `width` words; a shorter text
    is one run, and one without words has none."""
    data = _LOWER[np.frombuffer((text or "").encode(), dtype=np.uint8)]
    inside = np.concatenate(([False], ~_IS_BREAK[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.empty(0, dtype=np.uint64)
    words = Substrings(data).hash(edges[::2], edges[1::2])
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(runs)])
    return np.unique(runs)


def minhashes(runs: np.ndarray) -> np.ndarray:
    lowest = np.full(len(_SEEDS), ~np.uint64(0))
    for start in range(0, len(runs), 4096):
        lowest = np.minimum(lowest, (runs[start : start + 4096, None] * _SEEDS).min(axis=0))
    return lowest


def odd_sketch(samples: np.ndarray, step: int = 1) -> np.ndarray:
    """Parity bitmap: each sample flips the bit it hashes to. Equal samples
    count as equal only at the same place, or anywhere with a `step` of 0."""
    places = mix(samples + np.arange(len(samples), dtype=np.uint64) * np.uint64(step)) % np.uint64(SKETCH_BITS)
    odd = np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _sign(width: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                runs = shingles(text, width)
                if not len(runs):
                    rows.append((doc_id, 0, None, None, None, None, None))
                    continue
                samples = minhashes(runs)
                band = np.arange(BANDS, dtype=np.uint64)
                for row in samples.reshape(BANDS, ROWS).T:
                    band = mix(band * np.uint64(0x9E3779B97F4A7C15) + row)
                short = np.unique((runs >> np.uint64(24)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].copy().view("V5"))
                digest = hashlib.blake2b(runs.tobytes(), digest_size=16).digest()
                rows.append((doc_id, len(runs), digest, band.view(np.int64), odd_sketch(samples), odd_sketch(runs, 0), short.tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "bands", "sketch", "whole", "runs"])

    return sign


def _confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        good = []
        for a, b in zip(batch["runs_a"], batch["runs_b"]):
            a, b = _unpack(a), _unpack(b)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            good.append(100 * shared >= SIMILARITY * (len(a) + len(b) - shared))
        yield batch.loc[good, ["a", "b"]]


def _unpack(runs: bytes) -> np.ndarray:
    """Five-byte hashes as numbers."""
    wide = np.zeros((len(runs) // 5, 8), dtype=np.uint8)
    wide[:, :5] = np.frombuffer(runs, dtype=np.uint8).reshape(-1, 5)
    return wide.view(np.uint64).ravel()


def _differ(a: Column, b: Column) -> Column:
    """How many bits two sketches differ in."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(1, SKETCH_BITS // 64)), F.bit_count(a[0].bitwiseXOR(b[0])))


def may_link(a: Column, b: Column) -> Column:
    """Whether the sketches of two documents leave room for a link.

    The samples estimate the similarity of sets of any size. The parities of
    the whole sets differ in at most as many bits as the sets do in members, so
    they rule out a pair for certain, which tells small sets apart sharply.
    """
    members = a["n_shingles"] + b["n_shingles"]
    return ((100 + SIMILARITY) * _differ(a["whole"], b["whole"]) <= (100 - SIMILARITY) * members) & (_differ(a["sketch"], b["sketch"]) <= MAX_DIFFERENCE)


def _beside(signatures: DataFrame, name: str, column: str) -> DataFrame:
    return signatures.select(F.col("node").alias(name), F.col(column).alias(f"{column}_{name}"))


def sift(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches leave room for a link."""
    both = pairs.join(_beside(signatures, "a", "sketches"), "a").join(_beside(signatures, "b", "sketches"), "b")
    return both.filter(may_link(F.col("sketches_a"), F.col("sketches_b"))).select("a", "b")


def confirm(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    both = materialize(pairs).join(_beside(signatures, "a", "runs"), "a").join(_beside(signatures, "b", "runs"), "b")
    return materialize(both.mapInPandas(_confirm, "a long, b long"))


def group_near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of `docs`.

    Documents are linked when their sets of `width`-word runs overlap by
    SIMILARITY percent; component_id is the smallest id that links reach, and
    kept marks that document. Texts that are null or have no words stand alone.
    Repeated rows of one id share its component, and all are kept or none.

    Equal sets are one node. In a few turns, the nodes of a band are compared
    with one of them, each time another, unless links join them already. What
    is still apart then is compared with all the rest of its band that is of
    like size, so no link is lost while large groups never pair up in full.
    """
    signed = materialize(
        docs.select("doc_id", "text").mapInPandas(
            _sign(width), "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>, whole array<long>, runs binary"
        )
    )
    nodes = signed.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    members = materialize(signed.select("doc_id", "n_shingles", "digest").join(nodes, "digest", "left").drop("digest"))
    leaders = members.filter("doc_id = node").select("node").distinct()
    sketched = signed.select(F.col("doc_id").alias("node"), "n_shingles", F.struct("n_shingles", "sketch", "whole").alias("sketches"), "runs")
    signatures = sketched.join(leaders, "node", "left_semi").dropDuplicates(["node"])
    banded = signed.select(F.col("doc_id").alias("node"), F.explode("bands").alias("band")).join(leaders, "node", "left_semi")
    shared = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("top")).filter("low < top").select("band")
    crowded = materialize(banded.join(shared, "band", "left_semi"))
    links = groups = None
    for turn in range(HUB_TURNS + 1):
        placed = crowded.withColumn("component", F.col("node"))
        if groups:
            placed = crowded.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        hub = F.min_by(F.struct("node", "component"), F.xxhash64("node", F.lit(turn))).alias("hub")
        placed = placed.join(placed.groupBy("band").agg(hub), "band")
        apart = placed.filter("component <> hub.component")
        if turn == HUB_TURNS:
            break
        pairs = apart.select(F.greatest("node", "hub.node").alias("a"), F.least("node", "hub.node").alias("b")).distinct()
        found = confirm(sift(pairs, signatures), signatures)
        links = links.union(found) if links else found
        groups = connected_components(links)

    # A link needs sizes within a fifth of each other, so in the same or the next step of that ratio.
    sized = signatures.select("node", "n_shingles", "sketches", F.floor(F.log("n_shingles") / -math.log(SIMILARITY / 100)).alias("step"))
    side = lambda rows, name: rows.join(sized, "node").select(
        "band", "step", *(F.col(c).alias(f"{c}_{name}") for c in ("node", "component", "n_shingles", "sketches")), (F.col("component") != F.col("hub.component")).alias(f"apart_{name}")
    )
    left = side(materialize(apart), "a").withColumn("step", F.explode(F.array(*(F.col("step") + i for i in (-1, 0, 1)))))
    right = side(placed.join(apart.select("band").distinct(), "band", "left_semi"), "b")
    alike = (100 * F.least("n_shingles_a", "n_shingles_b") >= SIMILARITY * F.greatest("n_shingles_a", "n_shingles_b")) & may_link(
        F.col("sketches_a"), F.col("sketches_b")
    )
    rest = left.join(right, ["band", "step"]).filter(F.expr("component_a <> component_b and (not apart_b or node_a < node_b)") & alike)
    links = links.union(confirm(rest.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct(), signatures))

    groups = connected_components(links)
    discard(signed, crowded)
    component = F.coalesce("component", "node", "doc_id")
    return members.join(groups, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """`docs` with one document of each group left, columns as they are. Of rows
    that repeat an id one is left; rows without an id are told apart by text."""
    dropped = group_near_duplicates(docs, width).filter("not kept").select("doc_id").distinct()
    left = docs.join(dropped, "doc_id", "left_anti").withColumn("__nameless", F.when(F.col("doc_id").isNull(), F.sha2("text", 256)))
    return left.dropDuplicates(["doc_id", "__nameless"]).select(*docs.columns)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document, by its pairs of neighbouring words."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"), width=2)
