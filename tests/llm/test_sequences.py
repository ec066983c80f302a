"""Packing, resampling and tokenizer alignment against plain versions of
themselves, on rows made up for these tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tripcast.llm import alignment, packing, resampling
from tripcast.llm.vocabulary import WORDS, ChunkEncoder

SCHEMA = "doc_id long, text string, length long, rank string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdeéñz7") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    odd = [None, "", " ", "\n\n", "One, TWO\tthree", "日本語 text here", "<|endoftext|> and <s>", "a  b \n c", "ab" * 3000, "İstanbul ΣΑΣ é"]
    same = prose(60)
    return [*odd, same, same, prose(3000), *(prose(rng.randint(1, 150)) for _ in range(60))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[10:11], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packed_pieces_are_the_tokens_of_every_text_without_gaps(docs, texts, none):
    path = tokenizer("word_bpe_49k.json")
    rows = packing.pack(packing.cut_texts(docs, path, 256), 256).collect()
    plain = Tokenizer.from_file(path)
    want = []
    for i, text in [*enumerate(texts), (10, texts[10])]:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        want += [(i, at // 256, at, len(ids[at : at + 256]), zlib.crc32(ids[at : at + 256].tobytes())) for at in range(0, len(ids), 256)]
    assert sorted(r[:5] for r in rows) == sorted(want)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 256) + 1
    assert packing.pack(packing.cut_texts(none, path)).count() == 0


def test_new_words_are_encoded_as_one_text_and_parted_again():
    path = tokenizer("word_bpe_49k.json")
    plain, encoder = Tokenizer.from_file(path), ChunkEncoder(path, WORDS)
    ids = lambda text: np.array(plain.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
    words = ["unheardofword", "the", "zß", "ÉTÉ"]
    assert encoder._learn_words(words, encoder.tokenizer) == []
    assert encoder == {word: ids(word) for word in words}
    # Lower case parts this one into letters and a mark.
    assert encoder._learn_words(["İx", "new"], encoder.tokenizer) == ["İx", "new"]
    assert "new" not in encoder
    # Made up: separators, endings and long words that are met twice.
    texts = ["a\x1cb c\x1fd,", "İx it's x.y., ,., ... don't", "one\x85two\u3000three", "q" * 50 + ", " + "q" * 50, "<|endoftext|>, Two"] * 2
    assert encoder.encode(texts) == list(map(ids, texts))


@pytest.mark.parametrize("low, high", [(1, 2048), (600, 1100), (1, 300), (2048, 2048)])
def test_patterns_take_no_more_sequences_than_best_fit_alone(low, high):
    rng = random.Random(low)
    histogram = Counter(rng.randint(low, high) for _ in range(20_000))
    plain = packing.Plan(histogram, 2048)
    plain.fit_best()
    made = packing.plan(histogram)
    assert made.placed == histogram and not any(made.left.values())
    assert made.sequences <= 1.01 * plain.sequences


def test_least_squares_finds_a_known_mixture():
    matrix = np.array([[1.0, 0, 1, 2], [0, 1, 1, 0], [3, 0, 1, 1]])
    assert np.allclose(matrix @ packing.least_squares(matrix, np.array([4.0, 5, 6])), [4, 5, 6])
    assert np.allclose(packing.least_squares(np.eye(2), np.array([-1.0, 2])), [0, 2])
    assert sorted(packing.patterns(5, 3)) == [(2, 2, 1), (3, 1, 1), (3, 2), (4, 1), (5,)]


def test_resampling_matches_plain_python(spark, docs, texts, none):
    lower = lambda text: "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")

    def buckets(text):
        words = WORD.findall(lower(text))
        return words, [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]

    rows = [*enumerate(texts), (10, texts[10])]
    goal = [texts[13], "One two", None]
    s, t = (Counter(b for text in group for b in buckets(text)[1]) for group in ([x for _, x in rows], goal))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    want = []
    for i, text in rows:
        words, found = buckets(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words)])
    able = sorted((r for r in want if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(able[: 25 * len(able) // 100], 1):
        row[4] = place
    target = spark.createDataFrame([(x,) for x in goal], "text string")
    key = lambda r: (r[0], r[4] or 0)
    assert sorted(map(list, resampling.resample(docs, target).collect()), key=key) == sorted(want, key=key)
    assert resampling.resample(none, target).count() == 0
    assert resampling.resample(docs, target.limit(0)).count() == len(want)


def test_joined_crc_of_words_of_any_length():
    rng = random.Random(3)
    pairs = [(rng.randbytes(rng.randint(0, 9)), rng.randbytes(n)) for n in (0, 1, 5, 63, 64, 5000)]
    left, right = (np.array([zlib.crc32(p[i]) for p in pairs], dtype=np.uint32) for i in (0, 1))
    assert resampling.joined_crc(left, right, np.array([len(b) for _, b in pairs])).tolist() == [zlib.crc32(a + b) for a, b in pairs]


def plain_alignment(texts):
    """Groups of (ids of A, ids of B) for each text, found by walking both."""
    a = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    code = alignment.byte_characters()
    for text in texts:
        text = text or ""
        sides = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        spelt = (
            [bytes(code[c] for c in a.id_to_token(i)) for i in sides[0]],
            [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in sides[1]],
        )
        if not text or any(b"".join(s) != b" " + text.encode() for s in spelt):
            yield []
            continue
        ends = [set(np.cumsum([len(t) for t in s]).tolist()) for s in spelt]
        groups, at = [([], [])], [0, 0]
        for end in sorted(ends[0] & ends[1]):
            for side in (0, 1):
                while at[side] < end:
                    groups[-1][side].append(sides[side][len([i for g in groups for i in g[side]])])
                    at[side] += len(spelt[side][len([i for g in groups for i in g[side]]) - 1])
            groups.append(([], []))
        yield groups[:-1]


def test_alignment_matches_a_walk_over_both_sides(spark, docs, texts, none):
    rows = [(i, t) for i, t in [*enumerate(texts), (10, texts[10])] if len(t or "") < 2000]
    found = list(plain_alignment([t for _, t in rows]))
    pairs = lambda groups: [(a, b) for left, right in groups for a in left for b in right]
    held = Counter(p for groups in found for p in set(pairs(groups)))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    want = []
    for (i, _), groups in zip(rows, found):
        links = pairs(groups)
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        sizes = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        want.append((i, *sizes, len(groups), len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links), digest))
    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    short = docs.filter("coalesce(length(text), 0) < 2000")
    assert sorted(map(tuple, alignment.align(short, *paths).select(names).collect())) == sorted(want)
    assert sum(not groups for groups in found) >= 2
    assert alignment.align(none, *paths).count() == 0
