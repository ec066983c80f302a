"""Quality filter: a hashed n-gram likelihood ratio between trusted documents
and the raw corpus, behind a few plain rules on length and repetition."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.llm.texts import WORD_BREAKS, count_of, hash_split, read_table, words_of

#: Hash buckets of the two multinomials. The driver holds one number for each.
BUCKETS = 10_000
#: Trusted documents that the target multinomial is fitted on, at most.
TRUSTED_DOCS = 20_000
#: One in so many labelled documents is held out of the fit, for the threshold.
FOLDS = 10
MIN_WORDS = 50
MAX_REPEATED_SHARE = 50
SYMBOLS = "#*$%&|<>"
#: Bits that hold a word's position beside the hash of its window; a text may
#: have 16 million words.
_POSITION_BITS = 24


def ngram_buckets(words: Column, buckets: int = BUCKETS) -> Column:
    """The bucket of each word and of each pair of neighbours, end included."""
    single = F.transform(words, lambda w: F.pmod(F.xxhash64(F.lower(w)), F.lit(buckets)).cast("int"))
    pairs = F.transform(
        words,
        lambda w, i: F.pmod(F.xxhash64(F.lower(w), F.lower(F.get(words, i + 1)), F.lit(2)), F.lit(buckets)).cast("int"),
    )
    return F.concat(single, pairs)


def trusted_sample(labels: DataFrame, limit: int = TRUSTED_DOCS, label: int = 1) -> DataFrame:
    """Ids of documents labelled good (or `label`): all, or `limit` picked by hash."""
    same = labels.filter((F.col("quality") == label) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return same.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def fit_log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """log(target / expected) of every bucket, both smoothed by one count.

    What is expected of the trusted documents is the raw count of each language
    (`lang`, if there is one) times the trusted share of that language, so a
    language that few of them are in is not held against a text. The raw counts
    cover every document; `trusted` (doc_id) must fit in memory.
    """
    lang = F.col("lang") if "lang" in docs.columns else F.lit("")
    marked = docs.select("doc_id", lang.alias("lang"), words_of(F.col("text")).alias("words")).join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("is_trusted"))), "doc_id", "left"
    )
    counts = (
        marked.select("lang", "is_trusted", F.explode(ngram_buckets(F.col("words"), buckets)).alias("bucket"))
        .groupBy("lang", "bucket")
        .agg(F.count("*").alias("raw"), F.count("is_trusted").alias("target"))
    )
    same = Window.partitionBy("lang")
    expected = F.col("raw") * F.sum("target").over(same) / F.sum("raw").over(same)
    found = counts.withColumn("expected", expected).groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("expected").alias("expected"))
    ratios = [0.0] * buckets
    for row in found.collect():
        ratios[row.bucket] = math.log((row.target + 1) / (row.expected + 1))
    return ratios


def _mean_ratio(buckets: Column, log_ratios: list[float]) -> Column:
    """The mean log-ratio of a text's n-grams; 0 if it has none."""
    weights = F.split(F.lit(",".join(f"{x:.5f}" for x in log_ratios)), ",").cast("array<float>")
    total = F.aggregate(buckets, F.lit(0.0), lambda s, b: s + F.get(weights, b))
    return F.when(F.size(buckets) > 0, total / F.size(buckets)).otherwise(0.0)


def _repeated_words(words: Column, windows: Column) -> Column:
    """Words covered by three-word windows that occur twice or more. `windows`
    holds, sorted, each window's hash above its position."""
    hash_at = lambda i: F.shiftright(F.get(windows, i), _POSITION_BITS)
    again = F.filter(
        windows,
        lambda w, i: (F.shiftright(w, _POSITION_BITS) == F.coalesce(hash_at(i - 1), F.lit(-1)))
        | (F.shiftright(w, _POSITION_BITS) == F.coalesce(hash_at(i + 1), F.lit(-1))),
    )
    return F.sort_array(F.transform(again, lambda w: w.bitwiseAND((1 << _POSITION_BITS) - 1)))


def measure(docs: DataFrame, log_ratios: list[float], least: float = -math.inf, name: str = "quality") -> DataFrame:
    """Adds a struct `name` to every row of `docs`, other columns untouched:
    the counts, base_failed, the length-normalised log_ratio and kept, which
    asks for a log_ratio of `least` or more.

    A null text counts as an empty one, which fails the base rules. Repeated
    rows and ties are judged alike, each on its own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    mask = (1 << (63 - _POSITION_BITS)) - 1
    longer = max(map(len, docs.columns)) + 1  # than any name in use
    names = [step.rjust(longer, "_") for step in ("words", "windows", "starts", "buckets")]
    words, windows, starts, buckets = map(F.col, names)
    staged = docs.withColumn(names[0], words_of(F.col("text")))
    staged = staged.withColumn(
        names[1],
        F.sort_array(
            F.transform(
                F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                lambda w, i: F.shiftleft(
                    F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(mask), _POSITION_BITS
                )
                + i,
            )
        ),
    )
    staged = staged.withColumn(names[2], _repeated_words(words, windows))
    staged = staged.withColumn(names[3], ngram_buckets(words, len(log_ratios)))
    repeated = F.aggregate(
        F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(WORD_BREAKS)) != "")
    n_words = F.size(words).cast("long")
    counted = F.struct(
        n_words.alias("n_words"),
        (F.length(text) - count_of(text, WORD_BREAKS)).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        _mean_ratio(buckets, log_ratios).alias("log_ratio"),
    )
    q = F.col(name)
    failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_SHARE * q["n_words"])
    judged = q.withField("base_failed", failed).withField("kept", ~failed & (q["log_ratio"] >= least))
    return staged.withColumn(name, counted).drop(*names).withColumn(name, judged)


def best_threshold(bad: list[float], good: list[float]) -> float:
    """The value that parts bad from good best, each counted by its share; it
    lies midway between its neighbours. Without both there is none."""
    if not bad or not good:
        return -math.inf
    marked = sorted([(x, 1 / len(bad)) for x in bad] + [(x, -1 / len(good)) for x in good])
    best, least, gain = 0.0, -math.inf, 0.0
    for (value, weight), (following, _) in zip(marked, [*marked[1:], marked[-1]]):
        gain += weight
        if gain > best + 1e-9 and following > value:
            best, least = gain, (value + following) / 2
    return least


def fit(docs: DataFrame, labels: DataFrame) -> tuple[list[float], float]:
    """The log-ratios, and the mean log-ratio from which a text is kept. That is
    chosen on labelled documents held out of the fit that pass the base rules."""
    held_out = hash_split(F.col("doc_id"), FOLDS) == 0
    log_ratios = fit_log_ratios(docs, trusted_sample(labels.filter(~held_out)))
    bad, good = (trusted_sample(labels.filter(held_out), label=i).withColumn("good", F.lit(i)) for i in (0, 1))
    judged = measure(docs.select("doc_id", "text").join(F.broadcast(bad.union(good)), "doc_id"), log_ratios, name="q")
    found = [(r.good, r.q.log_ratio) for r in judged.select("good", "q").collect() if not r.q.base_failed]
    return log_ratios, best_threshold(*([ratio for label, ratio in found if label == i] for i in (0, 1)))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return measure(docs, *fit(docs, read_table(spark, tables_dir, "labels"))).select("doc_id", "quality.*")
