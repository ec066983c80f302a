"""Byte-level BPE as a transducer: merges become states on demand, tokens leave
after a bounded look-ahead, and decoding streams through a UTF-8 machine."""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from tripcast.llm.texts import read_table

#: Splits a text into the pieces that are encoded apart.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split for texts of ASCII characters alone, which is quicker.
ASCII_PATTERN = r""" ?[A-Za-z]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""
#: Token pairs and pieces a worker remembers before it starts afresh.
MAX_PAIRS = 1_000_000
MAX_PIECES = 500_000
#: Bytes read between two deliveries of settled tokens.
FLUSH_BYTES = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 and number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Reads bytes, emits the tokens that merging by rank would end with.

    A state is the longest suffix read that begins some token; states and the
    tokens that can end on their next byte are worked out the first time they
    are reached. Every prefix has one last token: the candidate that may follow
    the last token before it, which holds exactly if merging their joined
    bytes gives the two back.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.openings = {token[:n] for token in ranks for n in range(len(token) + 1)}
        self.pair_span = max(ranks.values()) + 2
        self.follows: set[int] = set()
        self.numbers = {b"": 0}
        self.states = [b""]
        self.steps: dict[int, tuple[int, list[tuple[int, int]]]] = {}

    def merge(self, data: bytes) -> list[int]:
        """Plain merging, lowest rank first; used on joined token pairs only."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
            rank = min(ranks)
            if rank == 1 << 60:
                break
            i = ranks.index(rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _last(self, ending: list[tuple[int, int]], lasts: list[int]) -> int:
        """The one candidate that may follow the token before it; -1 stands
        before the start of a piece."""
        for length, token in ending:
            before = lasts[-length]
            pair = [token] if before < 0 else [before, token]
            if self.merge(b"".join(self.bytes_of[t] for t in pair)) == pair:
                break
        if len(self.follows) >= MAX_PAIRS:
            self.follows.clear()
        self.follows.add(before * self.pair_span + token)
        return token

    def _step(self, key: int) -> tuple[int, list[tuple[int, int]]]:
        """The next state, and (length, token) of all tokens that end there."""
        suffix = self.states[key >> 8] + bytes((key & 255,))
        ending = [(len(suffix) - i, self.ranks[suffix[i:]]) for i in range(len(suffix)) if suffix[i:] in self.ranks]
        rest = next(suffix[i:] for i in range(len(suffix) + 1) if suffix[i:] in self.openings)
        if rest not in self.numbers:
            self.numbers[rest] = len(self.states)
            self.states.append(rest)
        self.steps[key] = self.numbers[rest], ending
        return self.steps[key]

    def _read(self, data: bytes, state: int, lasts: list[int]) -> int:
        """Appends the last token at each position to `lasts`."""
        steps, follows, span = self.steps, self.follows, self.pair_span
        for byte in data:
            key = state << 8 | byte
            state, ending = steps.get(key) or self._step(key)
            for length, token in ending:
                if lasts[-length] * span + token in follows:
                    lasts.append(token)
                    break
            else:
                lasts.append(self._last(ending, lasts))
        return state

    def encode(self, piece: bytes) -> Iterator[int]:
        state, base, lasts = 0, 0, [-1]  # the last token at each position from `base`
        for start in range(0, len(piece), FLUSH_BYTES):
            state = self._read(piece[start : start + FLUSH_BYTES], state, lasts)
            position = start + FLUSH_BYTES
            if position < len(piece):
                # Coming tokens start inside the state's suffix: what all its positions share is settled.
                paths = set(range(position - len(self.states[state]), position + 1))
                while len(paths) > 1:
                    latest = max(paths)
                    paths.remove(latest)
                    paths.add(latest - len(self.bytes_of[lasts[latest - base]]))
                settled = paths.pop()
                yield from self._walk(lasts[: settled - base + 1])
                lasts, base = lasts[settled - base :], settled
        yield from self._walk(lasts)

    def _walk(self, lasts: list[int]) -> list[int]:
        out, at = [], len(lasts) - 1
        while at:
            out.append(lasts[at])
            at -= len(self.bytes_of[lasts[at]])
        return out[::-1]


def stream_decode(tokens: Iterable[bytes]) -> Iterator[str]:
    """Text as soon as its characters are whole; stray bytes become U+FFFD."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for token in tokens:
        if text := machine.decode(token):
            yield text
    if text := machine.decode(b"", final=True):
        yield text


class Codec(dict):
    """Encodes texts to ids written in decimal, and back; remembers pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.transducer = Transducer(ranks)
        self.pieces = regex.compile(pattern)
        self.ascii_pieces = re.compile(ASCII_PATTERN) if pattern == SPLIT_PATTERN else self.pieces
        self.token_bytes = {str(rank): token for token, rank in ranks.items()}

    def __missing__(self, piece: str) -> str:
        ids = " ".join(map(str, self.transducer.encode(piece.encode())))
        if len(piece) < 64:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> str:
        pieces = self.ascii_pieces if text.isascii() else self.pieces
        return " ".join(map(self.__getitem__, pieces.findall(text)))

    def decode(self, ids: str, chunk: int = 1 << 16) -> Iterator[str]:
        """Streams the text back, about `chunk` characters of ids at a time."""
        start = 0
        blocks = []
        while start < len(ids):
            end = ids.find(" ", start + chunk) if start + chunk < len(ids) else -1
            end = len(ids) if end < 0 else end
            blocks.append((start, end))
            start = end + 1
        return stream_decode(b"".join(map(self.token_bytes.__getitem__, ids[a:b].split(" "))) for a, b in blocks)


#: The codec of the vocabulary in use, kept while a worker lives.
_codecs: dict[str, Codec] = {}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], with_ids: bool = True) -> DataFrame:
    """Token ids of every row of `docs` (doc_id, text), and digests of a full
    round trip: doc_id, n_tokens, ids (unless `with_ids` is off), ids_sha256,
    decoded_sha256. A null text counts as an empty one and has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    vocabulary = hashlib.sha256(b"".join(token + b"%d" % rank for token, rank in ranks.items())).hexdigest()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codecs.get(vocabulary)
        if codec is None:
            _codecs.clear()
            codec = _codecs[vocabulary] = Codec(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = codec.encode(text or "")
                decoded = hashlib.sha256()
                for part in codec.decode(ids):
                    decoded.update(part.encode())
                row = (doc_id, ids.count(" ") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(), decoded.hexdigest())
                rows.append((*row, [int(i) for i in ids.split()]) if with_ids else row)
            yield pd.DataFrame(rows, columns=names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select("doc_id", "text").mapInPandas(encode, schema)


def encode_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of every document. The rank file is
    read from `tokenizer_dir`, by default the folder $TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return encode_texts(read_table(spark, tables_dir, "documents"), ranks, with_ids=False)
