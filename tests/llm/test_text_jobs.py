"""The corpus jobs against plain versions of themselves, on small rows made up
for these tests: nulls, empty texts, ties, repeated rows and clashing columns."""

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

import corpus_pipeline
from tripcast.llm import decontamination, neardup, ngrams, pages, quality, repeats, reputation, sharding, tokens, toxicity
from tripcast.llm.elias_fano import Monotone

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, score double, row long"


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = prose(200), prose(90)
    edited = base.split()
    edited[50] = edited[120] = "other"
    rows = [base, base, " ".join(edited), prose(150) + "\n" + passage, passage + " " + prose(80), None, "", " \t\n", "One", "one", "x " * 600]
    return [*rows, *(prose(rng.randint(1, 120)) for _ in range(30)), "ab" * 900]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0.5, 7) for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts_match_plain_python(docs, texts, none):
    ratios = [0.0] * 100
    got = {r.doc_id: r for r in quality.measure(docs, ratios).select("doc_id", "quality.*", "score").collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.kept is not r.base_failed
    assert quality.measure(none, ratios).count() == 0


def test_quality_keeps_a_language_that_few_trusted_documents_are_in(spark):
    rng = random.Random(4)
    words = {lang: ["".join(rng.choice(letters) for _ in range(5)) for _ in range(200)] for lang, letters in (("aa", "abcdefg"), ("bb", "opqrstu"))}
    junk = ["".join(rng.choice("hijklmn") for _ in range(5)) for _ in range(200)]
    rows = [(i, " ".join(rng.choices(words[lang], k=120)), lang) for i in range(600) for lang in ["bb" if i % 3 == 0 else "aa"]]
    rows += [(i, " ".join(rng.choices(junk, k=120)), "aa") for i in range(600, 700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 600)) for i, _, lang in rows if i % 2 and (lang == "aa" or i % 5 == 0)], "doc_id long, quality int")
    judged = quality.measure(docs, *quality.fit(docs, labels)).select("doc_id", "quality").collect()
    assert sorted(r.doc_id for r in judged if r.quality.kept) == list(range(600))
    assert quality.best_threshold([0.0, 1.0], [3.0, 4.0]) == 2.0 and quality.best_threshold([], [1.0]) == -math.inf


def test_near_duplicates_match_all_pairs(docs, texts, none):
    sets = []
    for text in texts:
        w = words_of(text)
        sets.append({tuple(w[k : k + 2]) for k in range(len(w) - 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.group_near_duplicates(docs, width=2).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert neardup.drop_near_duplicates(docs).columns == docs.columns
    assert neardup.group_near_duplicates(none).count() == 0


def test_repeated_bytes_match_plain_python(docs, texts, none):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[k : k + 400] for d in data for k in range(len(d) - 399))
    want = {}
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 2, dtype=int)
        for k in range(len(d) - 399):
            if times[d[k : k + 400]] > 1:
                gone[k + 1 : k + 401] = 1
        if gone.any():
            want[(len(d), int(gone.sum()), int((np.diff(gone) == 1).sum()), bytes(b for b, g in zip(d, gone[1:]) if not g))] = i
    got = {(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.cut_repeats(docs).collect()}
    assert got == set(want) and got
    assert repeats.drop_repeats(docs).count() == len(texts)
    assert repeats.drop_repeats(none).count() == 0


def test_stages_keep_extra_columns_of_any_name(spark):
    text = " ".join(f"word{i}" for i in range(150))
    rows = [(1, f"a {text} b", 1, "x"), (2, f"c {text} d", 2, "y"), (3, None, 3, "z"), (4, "", 4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int, words string")
    left = sorted(tuple(r) for r in repeats.drop_repeats(docs).collect())
    assert [(r[0], *r[2:]) for r in left] == [(r[0], *r[2:]) for r in rows]
    assert max(len(r[1] or "") for r in left) < 10 and left[2][1] is None and left[3][1] == ""
    named = docs.withColumnsRenamed({"kept": "__words", "words": "_windows"})
    judged = quality.measure(named, [0.0] * 8, name="q").orderBy("doc_id").collect()
    assert [(r.doc_id, r["__words"], r["_windows"]) for r in judged] == [(r[0], *r[2:]) for r in rows]


def test_repeats_are_cut_from_51_words_on(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n))
    long, short = prose(51), prose(50)
    parts = [[prose(60), prose(70)] for _ in range(4)]
    rows = [(i, f"{a} {short if i > 1 else long} {b}", 0.0, 0) for i, (a, b) in enumerate(parts)]
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}
    assert left == {i: f"{a}  {b}" if i < 2 else rows[i][1] for i, (a, b) in enumerate(parts)}


def test_a_repeated_row_keeps_its_text_once(spark):
    rng = random.Random(9)
    prose = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(120))
    one, other, nameless, last = (prose() for _ in range(4))
    rows = [(1, one), (1, one), (2, other), (None, nameless), (None, nameless), (None, last)]
    docs = spark.createDataFrame([(i, t, 0.0, 0) for i, t in rows], SCHEMA).repartition(3)
    left = corpus_pipeline.cut_repeats(spark, corpus_pipeline.keep_one_of_each(spark, docs, ""), "")
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter({(1, one): 1, (2, other): 1, (None, nameless): 1, (None, last): 1})


def test_benchmark_items_are_found_with_edits(spark, none):
    rng = random.Random(3)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    items = [(i, prose(200)) for i in range(8)]
    edited = items[3][1][:60] + "#" + items[3][1][61:120] + items[3][1][124:]
    rows = [(0, prose(900)), (1, prose(300) + items[5][1].upper() + prose(50)), (2, edited), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, t, 0.0, 0) for i, t in rows], SCHEMA)
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, items[5][1])], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(1, 5), (2, 3)}
    left = decontamination.drop_leaks(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {0, 3, 4}
    assert decontamination.find_leaks(none, benchmark).count() == 0


def test_encoding_equals_the_reference_tokenizer(docs, texts):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = tokens.Codec(ranks)
    rng = random.Random(1)
    odd = ["".join(rng.choice("abt 'sé漢👍\n\t\x1c\x850²_!") for _ in range(rng.randint(0, 60))) for _ in range(500)]
    for text in [*odd, "a" * 9000, " " * 5000, "the" * 3000]:
        ids = codec.encode(text)
        assert [int(i) for i in ids.split()] == plain.encode_ordinary(text)
        assert "".join(codec.decode(ids, 5)) == text
    for r in tokens.encode_texts(docs, ranks).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == plain.encode_ordinary(text) and r.n_tokens == len(r.ids)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


class PlainModel:
    """The trigram model over whole lists of tokens, without quantised values."""

    def __init__(self, training):
        grams = lambda n: Counter(g for t in training for g in zip(*[["\n", *t][k:] for k in range(n)]))
        often = lambda counts: {g: n for g, n in counts.items() if n >= 2}
        self.words = Counter(w for t in training for w in t)
        self.total, self.distinct = sum(self.words.values()), len(self.words)
        self.pairs, self.triples = often(grams(2)), often(grams(3))
        self.taken = Counter()
        for gram, n in [*self.pairs.items(), *self.triples.items()]:
            self.taken[gram[:-1]] += n - 0.75

    def chance(self, *gram):
        if len(gram) == 1:
            return (self.words[gram[0]] + 0.1) / (self.total + 0.1 * (self.distinct + 1))
        context, counts = gram[:-1], self.pairs if len(gram) == 2 else self.triples
        times = self.words[context[0]] if len(gram) == 2 else self.pairs.get(context, 0)
        own = (counts[gram] - 0.75) / times if gram in counts else 0
        return own + (1 - self.taken[context] / max(times, 1)) * self.chance(*gram[1:])

    def score(self, text):
        line = ["\n", *text]
        return math.log10(self.chance(*line[:2])) + sum(math.log10(self.chance(*g)) for g in zip(line, line[1:], line[2:]))


def test_language_model_base_scores_and_normalisation(docs, texts):
    marked = docs.selectExpr("doc_id", "text", "crc32(cast(cast(doc_id as string) as binary)) % 10 = 0 as held_out")
    model = PlainModel([[*words_of(t), "\n"] for i, t in enumerate(texts) if zlib.crc32(b"%d" % i) % 10])
    seen, total, distinct = model.words, model.total, model.distinct
    rows = ngrams.score_texts(marked).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        own = [*words_of(texts[r.doc_id]), "\n"]
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert abs(r.score - model.score(own)) < 0.0006 * len(own)
    chances = [model.chance("\n", "one", w) for w, n in seen.items() if n >= 2 or w == "\n"]
    assert abs(sum(chances) - (1 - 0.1 / (total + 0.1 * (distinct + 1)))) < 0.01


def test_language_model_scores_alike_however_it_is_split(docs, monkeypatch):
    marked = docs.selectExpr("doc_id", "text", "doc_id % 7 = 0 as held_out")
    whole = {r.doc_id: r for r in ngrams.score_texts(marked).collect()}
    monkeypatch.setattr(ngrams, "USUAL_WORDS", 20)
    monkeypatch.setattr(ngrams, "SHARE_TOKENS", 500)
    split = {r.doc_id: r for r in ngrams.score_texts(marked).collect()}
    assert split.keys() == whole.keys()
    for doc_id, row in whole.items():
        assert split[doc_id].n_known == row.n_known
        assert math.isclose(split[doc_id].base_score, row.base_score, rel_tol=1e-9)
        assert math.isclose(split[doc_id].score, row.score, rel_tol=1e-9)


def test_language_model_keeps_rare_pairs_of_a_large_corpus(spark):
    rows = [(0, "x " * 4_000_000, False), *[(i, "rare pair", False) for i in (1, 2, 3)]]
    training = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    words, counts = ngrams.count_words(training)
    tokens = ngrams.spread_tokens(training, words, 4).filter("tokens is not null")
    _, grams = ngrams.fit(tokens, words, counts, 4)
    rare, pair, _ = words.number(ngrams.split_tokens(pa.array(["rare pair"]))[0]).tolist()
    assert grams.filter(f"first = {rare} and second = {pair} and third is null").count() == 1


def test_monotone_sequences_are_searchable():
    rng = np.random.default_rng(1)
    for top in (1, 90, 10**9, 2**40):
        values = np.sort(rng.integers(0, top + 1, 300))
        coded = Monotone.of(values)
        asked = np.concatenate([values, values + 1, [0, 2 * top]])
        assert (coded[np.arange(300)] == values).all()
        assert (coded.successor(asked) == np.searchsorted(values, asked)).all()


def test_shards_are_even_and_gapless(docs, texts, none):
    rows = sharding.assign_shards(docs, 4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    bytes_in, slots = Counter(), {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1 and r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
        bytes_in[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(bytes_in.values()) - min(bytes_in[s] for s in range(4)) <= 2 * max(r.size for r in rows)
    assert sharding.assign_shards(none, 4).count() == 0


def test_toxic_words_are_learned_and_held_out_rows_scored(spark):
    rng = random.Random(2)  # "vilexx" and "vileyy" stand for insults
    text = lambda bad: " ".join(rng.choice("abcdefghij") * 3 for _ in range(60)) + (rng.choice([" vilexx!", " vileyy"]) if bad else "")
    rows = [(i, text(i % 4 == 0), 0.0, 0) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, 0.0, 0), (901, "", 0.0, 0)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_weights(docs, labels)).collect()}
    assert all((scored[i] >= 0.5) == (i % 4 == 0) for i in range(400))
    assert max(scored[900], scored[901]) < 0.5
    assert toxicity.fit_weights(docs, labels.limit(0))["words"] == {}


def test_segments_are_the_maximal_runs_of_a_text():
    def by_halves(scores, first):
        """The best run, the shortest of equals, then the same on both sides of it."""
        runs = [(sum(scores[a:b]), a - b, -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        total, _, a, b = max(runs, default=(0, 0, 0, 0))
        if total <= 0:
            return []
        return by_halves(scores[:-a], first) + [(first - a, first + b - 1, total)] + by_halves(scores[b:], first + b)

    rng = random.Random(4)
    for _ in range(200):
        hits = [(i, rng.choice([1, 2.5, 4.25, 7.125]) + rng.random()) for i in range(40) if rng.random() < 0.3]
        scores = [-1.5] * 40
        for i, score in hits:
            scores[i] = score
        found = toxicity.segments(hits, -1.5)
        expected = by_halves(scores, 0)
        assert [r[:2] for r in found] == [r[:2] for r in expected]
        assert np.allclose([r[2] for r in found], [r[2] for r in expected])
    started = time.process_time()
    assert len(toxicity.segments([(10 * i, 1.0) for i in range(200_000)], -1.0)) == 200_000
    assert time.process_time() - started < 20


def test_page_text_without_furniture(spark):
    shell = '<body><nav><p>Menu</p></nav><div>Site &amp; co</div>%s<div class="comments"><p>First!</p></div><footer>end</footer>'
    page = lambda body: shell % body
    rows = [
        (1, "http://h.org/a/1", page("<article><h1>T  1</h1><p>x &lt; y<br>z<script>no()</script></article>")),
        (2, "http://h.org/b/1", page("<p>own text</p><p>more</p>")),
        (3, "http://h.org/b/2", page("<p>other text</p>")),
        (4, None, None),
        (5, "bad", ""),
    ]
    got = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[1] == "T 1\nx < y z" and got[4] == got[5] == ""
    assert got[2].endswith("own text\nmore") and got[3].endswith("other text")
    for a, b in [("abcbdab", "bdcaba"), ("", "ab"), ("aaaa", "aa"), ("xyz", "xyz")]:
        found = pages.shared_lines(list(a), list(b))
        assert len(found) == {"abcbdab": 4, "": 0, "aaaa": 2, "xyz": 3}[a]


def test_boxes_that_neighbours_share_leave_the_article(spark):
    box = '<div class="x7"><p>Get our app</p><p>It is free</p></div>'
    page = lambda text: f"<nav>Menu</nav><article><h1>{text[0]}</h1>{box}<div>{''.join(f'<p>{t}</p>' for t in text[1:])}</div></article>"
    long = "A paragraph that only this one has, long enough to outweigh what both share"
    rows = [
        (1, "http://h.org/a/1", page(["One", "Same licence", long])),
        (2, "http://h.org/a/2", page(["Two", "Same licence", long.upper()])),
        (3, "http://k.org/a/1", page(["Copy", long])),
        (4, "http://k.org/a/2", page(["Copy", long, "edited"])),
    ]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: r.text.split("\n") for r in pages.extract_main_text(frame).collect()}
    assert got[1] == ["One", "Same licence", long] and got[2] == ["Two", "Same licence", long.upper()]
    assert got[3] == ["Copy", "Get our app", "It is free", long] and got[4] == [*got[3], "edited"]


def test_url_rules_and_reputation(spark):
    urls = ["http://A.example.org/es/1", "https://x.org/en?q", "http://sub.fr.com/fr/2#t", "http://bad.net/1", "http://good.net/1", None, "no scheme", "http://x.org"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.net", 0)] * 60 + [("good.net", 1)] * 90, "host string, good int")
    got = {r.page_id: r for r in reputation.judge_urls(rows, outcomes).collect()}
    assert [(got[i].rule, got[i].verdict) for i in range(3)] == [("example.org/es/", "block"), ("org/", "allow"), ("com/fr/", "allow")]
    assert (got[3].verdict, got[4].verdict) == ("block", "allow")
    assert (got[5].host, got[5].path, got[6].host, got[7].host, got[7].path, got[7].rule) == ("", "", "", "x.org", "", None)
