"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document: :func:`ledger` stores what was
measured and one bit per failed rule.  Policies are versioned sets of rules;
applying one (:func:`apply_policy`) or asking what each of its rules costs
(:func:`ablation`) only reads the stored bits, never the text again.

All measurements are built-in functions on one row, so nothing is shuffled
and a very long document costs ``n log n`` in its own length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

WORD = r"[^\x20\x09-\x0D]"
WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
WINDOW = 8

#: Each rule fails a document for which its condition holds.  A rule's bit is
#: its place in this list: append new rules, never reorder.
RULES: list[tuple[str, Callable[[], Column]]] = [
    ("few_words", lambda: F.col("n_words") < 20),
    ("repeated_windows", lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    ("symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    ("duplicate_lines", lambda: 10 * F.col("n_dup_lines") > 4 * F.col("n_lines")),
    ("word_length", lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 12 * F.col("n_words"))),
    ("exclamations", lambda: 10 * F.col("n_exclamations") > 3 * F.col("n_words")),
    ("repeated_neighbours", lambda: 10 * F.col("n_same_as_last") > 3 * F.col("n_words")),
]

#: Versioned policies: the rules that a document must not fail.
POLICIES = {
    "base": ["few_words", "repeated_windows"],
    "v1": [name for name, _ in RULES],
}


def mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in set(rules))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _window(items: Column, start: Column) -> list[Column]:
    """The items of the window at ``start``, counted from 0."""
    return [F.get(items, start + i) for i in range(WINDOW)]


def _covered(starts: Column) -> Column:
    """Words inside the windows that begin at the sorted ``starts``."""
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda seen, at: F.struct((seen["words"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("words"),
                                  at.alias("last")),
        lambda seen: seen["words"])


def _repeated_starts(words: Column, hashes: Column) -> Column:
    """Sorted positions of windows whose words occur again elsewhere.

    Windows are sorted as ``hash bits, position`` packed into one number, so
    equal windows become neighbours; neighbours are compared word by word."""
    bits = F.ceil(F.log2(F.size(hashes) + 1.0)).cast("int")

    def neighbours(packed: Column, width: Column) -> Column:
        at = lambda i: F.get(packed, i).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), width) - 1).cast("int")
        high = lambda i: F.call_function("shiftright", F.get(packed, i), width)
        same = lambda i: (high(i) == high(i - 1)) & (F.array(*_window(words, at(i))) == F.array(*_window(words, at(i - 1))))
        second = F.filter(F.sequence(F.lit(1), F.size(packed) - 1), same)
        return F.sort_array(F.array_distinct(F.flatten(F.transform(second, lambda i: F.array(at(i - 1), at(i))))))

    return _let(bits, lambda width: _let(
        F.sort_array(F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, width).bitwiseOR(i.cast("long")))),
        lambda packed: neighbours(packed, width)))


def n_repeat_words(words: Column) -> Column:
    """Words that lie in an 8-word window found twice or more in ``words``."""
    def of(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            _covered(_repeated_starts(words, hashes)))

    def joined(hashes: Column, reach: int) -> Column:
        return _let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + reach))))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for reach in (1, 2, 4):  # hashes of 2, then 4, then 8 words
        hashes = joined(hashes, reach)
    whole = F.slice(hashes, 1, F.size(words) - WINDOW + 1)
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_let(whole, of)).cast("long")


def _measure(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    of_lines = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"),
                                              (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")))
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    of_words = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("chars"), n_repeat_words(w).alias("repeat"),
        F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))).cast("long").alias("same")))
    return F.struct(of_words.alias("words"), of_lines.alias("lines"),
                    F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
                    F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"))


MEASURES = {"n_words": "words.n", "word_chars": "words.chars", "n_symbols": "n_symbols", "n_lines": "lines.n",
            "n_dup_lines": "lines.dup", "n_repeat_words": "words.repeat", "n_same_as_last": "words.same",
            "n_exclamations": "n_exclamations"}


def ledger(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of each document, its measurements and ``failed``, the
    bits of the rules it fails.  A null text has no words.  A kept column
    named like a measurement is replaced by it."""
    reserved = {*MEASURES, "failed", "_measured"}
    measured = docs.select(*[F.col(c) for c in keep if c not in reserved],
                           F.explode(F.array(_measure(F.coalesce(F.col(text), F.lit(""))))).alias("_measured"))
    rows = measured.withColumns({name: F.col(f"_measured.{path}") for name, path in MEASURES.items()}).drop("_measured")
    failed = [F.when(rule(), F.lit(1 << bit)).otherwise(0).cast("long") for bit, (_, rule) in enumerate(RULES)]
    return rows.withColumn("failed", sum(failed[1:], failed[0]))


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether the stored bits satisfy a policy."""
    return F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) == 0


def apply_policy(rows: DataFrame, policy: str) -> DataFrame:
    """Ledger rows that a policy keeps."""
    return rows.where(passes(policy))


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that ``fail`` it, and those
    ``only`` it rejects, which dropping the rule would bring back."""
    wanted = mask(POLICIES[policy])
    by_bits = rows.groupBy(F.col("failed").bitwiseAND(F.lit(wanted).cast("long")).alias("bits")).count()
    chosen = [(name, 1 << bit) for bit, (name, _) in enumerate(RULES) if wanted >> bit & 1]
    tallies = F.array(*[F.struct(
        F.lit(name).alias("rule"),
        F.when(F.col("bits").bitwiseAND(F.lit(bit).cast("long")) != 0, F.col("count")).otherwise(0).alias("fail"),
        F.when(F.col("bits") == bit, F.col("count")).otherwise(0).alias("only")) for name, bit in chosen])
    return (by_bits.select(F.inline(tallies)).groupBy("rule")
            .agg(F.sum("fail").alias("fail"), F.sum("only").alias("only")))
