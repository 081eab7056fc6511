"""Phrases whose words occur together more often than by chance.

Phrases of all lengths are counted at once.  Every word is taken with the words
after it, as many as the longest phrase has, padded with nulls where a piece of text
ends; only these longest windows are counted.  A shorter phrase is the beginning of
windows, so Spark's ROLLUP over the columns of the windows sums its count, down to
the number of all words.

A window also ends before a word, pair or triple of words that is too rare for any
phrase.  That changes no count that matters, as a phrase is at most as frequent as
its rarest part, and leaves few different windows.  Frequent ones are known by Bloom
filters: a rare one that passes is counted, and dropped later.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window, functions as F

from dinestar.llm.bloom import BloomFilter
from dinestar.sources.tables import materialize

#: Characters that end a piece of text; phrases do not reach across.
ENDS = ".,;:!?\n\v\f\r"
END = "\n"


def tokens(docs: DataFrame, language: str, text: str) -> DataFrame:
    """``lang`` and ``tokens``: words and ends of pieces with single spaces between them."""
    marked = F.translate(text, ascii_uppercase + ENDS + "\t", ascii_lowercase + END * len(ENDS) + " ")
    return docs.where(F.col(text).isNotNull()).select(
        F.coalesce(language, F.lit("und")).alias("lang"), F.replace(marked, F.lit(END), F.lit(f" {END} ")).alias("tokens"))


def lead_windows(rows: DataFrame, longest: int) -> DataFrame:
    """``lang, w0, w1, ...``: every word with those after it in its document, where
    the end of a piece and what follows are null."""
    words = rows.select("lang", F.array_remove(F.split("tokens", " "), "").alias("words"))
    at = words.select("lang", "words", F.posexplode_outer("words").alias("at", "w0")).where(F.col("w0") != END)
    for i in range(1, longest):
        following = F.get("words", F.col("at") + i)
        at = at.withColumn(f"w{i}", F.when(F.col(f"w{i - 1}").isNotNull() & (following != END), following))
    return at.drop("words", "at")


def _run(i: int, most: int) -> Column:
    """The hash (40 bits) of a window's word ``i`` with up to ``most - 1`` words before
    it; null if the window ends before them."""
    words = [f"w{j}" for j in range(max(0, i - most + 1), i + 1)]
    return F.when(F.isnotnull(words[-1]) & F.isnotnull(words[-2:][0]), F.shiftrightunsigned(F.xxhash64("lang", *words), 24))


def _cut(windows: DataFrame, longest: int, frequent: BloomFilter, most: int) -> DataFrame:
    """End every window before its first run of up to ``most`` words that is rare."""
    for i in range(longest):
        windows = frequent.marked(windows.withColumn("_run", _run(i, most)), "_run", "_frequent")
        windows = windows.withColumn(f"w{i}", F.when(F.col("_frequent"), F.col(f"w{i}")))
    return windows


def phrase_counts(rows: DataFrame, longest: int, min_count: int) -> DataFrame:
    """``lang, words, a``: how often each phrase of up to ``longest`` words occurs, if
    ``min_count`` times or more; without words, the number of all words."""
    names = [f"w{i}" for i in range(longest)]
    often = lambda runs, label: materialize(runs.where("run IS NOT NULL").groupBy("run").agg(F.count("*").alias("n")).where(
        F.col("n") >= min_count).select("run"), label)
    runs = often(lead_windows(rows, 2).select(F.explode_outer(F.array(_run(0, 2), _run(1, 2))).alias("run")), "frequent-pairs")
    most = min(longest, 3)
    if most == 3:
        triples = _cut(lead_windows(rows, 3), 3, BloomFilter(runs), 2).select(_run(2, 3).alias("run"))
        runs = runs.unionAll(often(triples, "frequent-triples"))
    windows = _cut(lead_windows(rows, longest), longest, BloomFilter(runs), most)
    counted = materialize(windows.groupBy("lang", *names).agg(F.count("*").alias("n")), "windows")
    summed = counted.rollup("lang", *names).agg(F.sum("n").alias("a"), F.grouping_id().alias("left_out"))
    # A set bit for each column summed over: all but the language and the phrase's words.
    whole = F.col("left_out") == F.call_function("shiftleft", F.lit(1), F.lit(longest) - F.size("words")) - 1
    return (summed.where(F.col("left_out") < 1 << longest).withColumn("words", F.array_compact(F.array(*names))).where(whole)
            .where((F.col("a") >= min_count) | (F.size("words") == 0)).select("lang", "words", "a"))


def collocations(docs: DataFrame, language: str = "lang", text: str = "text", longest: int = 5, min_count: int = 100,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language: ``lang, rank,
    phrase, a, l, r, n, score``.

    A phrase is cut in two where that says least for it: ``a`` is how often it occurs,
    ``l`` and ``r`` how often its parts do, ``n`` the number of words, and the score
    ``1000 a n / (l r)``, rounded down.  Phrases that only occur inside one longer
    phrase are left out.  Equal scores go by ``a``, then by the phrase.

    Rows without a language count as ``und``; null and empty texts have no words.
    Repeated rows count each time."""
    counts = materialize(phrase_counts(materialize(tokens(docs, language, text), "tokens"), longest, min_count), "phrases")
    totals = counts.where("size(words) = 0").select("lang", F.col("a").alias("n"))
    known = counts.where("size(words) > 0").withColumn("phrase", F.array_join("words", " "))
    phrases = known.where("size(words) > 1")
    part = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .withColumn("first", F.array_join(F.slice("words", F.lit(1), F.col("k")), " "))
            .withColumn("rest", F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " "))
            .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang"))
    wide = lambda name: F.col(name).cast("decimal(18,0)")  # products of 64-bit numbers pass 64 bits
    cuts = cuts.withColumn("over", F.lit(1000) * wide("a") * wide("n")).withColumn("under", wide("l") * wide("r"))
    scored = cuts.groupBy("lang", "phrase").agg(
        F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r", "a", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: F.array_join(F.slice("words", start, size), " "))))
    longer = (phrases.where("size(words) > 2").select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    own = scored.join(longer, ["lang", "phrase"], "left").where("within IS NULL OR within < a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return own.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
