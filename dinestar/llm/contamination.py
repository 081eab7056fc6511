"""Benchmark passages in documents, as a set join with prefix filtering.

A benchmark item is cut into windows of some consecutive words (a shorter item is
one window), and a document is contaminated where a window occurs in it word for
word.  Windows and documents are compared by shingles, short runs of words:

* a window can only occur where all its shingles do, so one of them is enough to
  find it.  Shingles are ordered by how often the documents have them, and a
  window is listed under its rarest alone;
* where a document has that shingle, its place in the window tells where the window
  would begin and end, which has to lie within the document;
* there the words themselves are compared.

A Bloom filter keeps shingles out of the join that no window is listed under.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window, functions as F

from dinestar.llm.bloom import BloomFilter
from dinestar.sources.tables import materialize

#: ASCII characters that are neither letters nor digits stand between words.
BETWEEN_WORDS = "".join(chr(i) for i in range(128) if not chr(i).isalnum())


def plain_words(text: Column) -> Column:
    """The words with one space between them, A-Z in lower case; empty for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase + BETWEEN_WORDS, ascii_lowercase + " " * len(BETWEEN_WORDS))
    return F.array_join(F.array_remove(F.split(spaced, " "), ""), " ")


def _words(plain: str) -> Column:
    return F.when(F.col(plain) != "", F.split(plain, " ")).otherwise(F.array().cast("array<string>"))


def windows_of(items: DataFrame, window_words: int) -> DataFrame:
    """Columns ``item`` and ``window`` (its words), each pair once."""
    cut = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - window_words, F.lit(0))),
                      lambda start: F.slice("words", start + 1, window_words))
    return items.where("size(words) > 0").select("item", F.explode(cut).alias("window")).distinct()


def _shingles(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """``row, words, at, shingle``: the hash of each run of so many words.  Runs
    cut off by the end are shorter."""
    at = docs.select("row", _words("plain").alias("words")).select("row", "words", F.posexplode_outer("words").alias("at", "word"))
    runs = [F.xxhash64(F.slice("words", F.col("at") + 1, size)) for size in sizes]
    return at.where("word IS NOT NULL").select("row", "words", "at", (runs[0] if len(runs) == 1 else F.explode(F.array(*runs))).alias("shingle"))


def rarest_shingles(docs: DataFrame, windows: DataFrame, shingle_words: int, sizes: list[int]) -> DataFrame:
    """``window, shingle, offset``: of every window that may occur the shingle that
    the documents have least often, and its place in the window."""
    size = F.least(F.size("window"), F.lit(shingle_words))
    runs = F.transform(F.sequence(F.lit(0), F.size("window") - size), lambda i: F.xxhash64(F.slice("window", i + 1, size)))
    listed = materialize(windows.select("window").distinct().select(
        "window", F.size(runs).alias("shingles"), F.posexplode(runs).alias("offset", "shingle")), "window-shingles")
    counts = BloomFilter(listed.select("shingle").distinct()).passing(
        _shingles(docs, sizes).select("shingle"), "shingle").groupBy("shingle").agg(F.count("*").alias("times"))
    return (listed.join(counts, "shingle").groupBy("window", "shingles")
            .agg(F.count("*").alias("known"), F.min(F.struct("times", "offset", "shingle")).alias("rarest"))
            .where("known = shingles").select("window", "rarest.shingle", "rarest.offset"))


def occurrences(docs: DataFrame, windows: DataFrame, shingle_words: int = 5) -> DataFrame:
    """``row, window, start, end``: where windows occur in ``docs`` (``row, plain, n_words``)."""
    sizes = sorted(r[0] for r in windows.select(F.least(F.size("window"), F.lit(shingle_words))).distinct().collect())
    longest = windows.agg(F.max(F.size("window"))).first()[0] or 0
    rarest = materialize(rarest_shingles(docs, windows, shingle_words, sizes or [shingle_words]), "rarest-shingles")
    before = F.greatest(F.col("at") - longest, F.lit(0))
    near = BloomFilter(rarest.select("shingle").distinct()).passing(_shingles(docs, sizes or [shingle_words]), "shingle").select(
        "row", "at", "shingle", F.size("words").alias("n_words"), before.alias("before"),
        F.slice("words", before + 1, 2 * longest + 1).alias("around"))
    start = F.col("at") - F.col("offset")
    return (near.join(rarest, "shingle").withColumn("start", start).withColumn("end", start + F.size("window"))
            .where("start >= 0 AND end <= n_words")
            .where(F.slice("around", F.col("start") - F.col("before") + 1, F.size("window")) == F.col("window"))
            .select("row", "window", "start", "end").distinct())


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", window_words: int = 10, shingle_words: int = 5) -> DataFrame:
    """Columns ``key``, ``n_words``, ``n_hit`` (words inside any window that occurs),
    ``items`` (the keys, as text and sorted, of items with such windows) for every row.

    Null and empty texts have no words: such documents are clean and such items
    occur nowhere.  Repeated documents stay.  Repeated item keys count once; null
    keys are one item without a name."""
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), plain_words(F.col(text)).alias("plain"))
                       .withColumn("n_words", F.size(_words("plain")).cast("long")), "plain-words")
    windows = materialize(windows_of(items.select(
        F.coalesce(F.col(item_key).cast("string"), F.lit("")).alias("item"), plain_words(F.col(item_text)).alias("plain"))
        .select("item", _words("plain").alias("words")), window_words), "windows")
    found = materialize(occurrences(rows, windows, shingle_words), "occurrences")
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    begun = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hits = (found.select("row", "start", "end").distinct().select("row", F.greatest(F.col("end") - begun, F.lit(0)).alias("new"))
            .groupBy("row").agg(F.sum("new").alias("n_hit")))
    held = (found.select("row", "window").distinct().join(windows, "window").select("row", "item").distinct()
            .groupBy("row").agg(F.array_sort(F.collect_list("item")).alias("items")))
    return rows.select("row", "key", "n_words").join(hits.join(held, "row"), "row", "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
