"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur somewhere in a
sample of each language.  Text of the same language parses into few long
phrases, foreign text into many short ones; the language whose sample needs
the fewest phrases, normalised by text length and sample size, wins.

The samples are small and bounded (:func:`fit`), so each language's suffix
automaton is built on the Spark driver and broadcast as one dense transition
table.  Texts are parsed whole: executors walk many stretches of text through
the tables at once with numpy, so a very long document is only more stretches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from dinestar.llm.arrow_text import utf8_bytes

#: Text is parsed in stretches of so many bytes; a phrase ends with its stretch.
STRETCH = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Transition tables of the languages' suffix automata.

    ``tables[i][state * classes + c]`` is twice the offset of the next
    state's row, plus one if reading a byte of class ``c`` starts a phrase."""
    languages: list[str]
    byte_class: np.ndarray
    tables: list[np.ndarray]
    sample_bytes: list[int]


def normalised(text: Column) -> Column:
    """Lower-cased letters of ``text`` with their marks, everything between
    them one space; empty without letters."""
    words = F.trim(F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}]+", " ")))
    return F.when(text.rlike(r"\p{L}"), words).otherwise("")


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang",
        texts_per_language: int = 64, chars_per_text: int = 512) -> LanguageModel:
    """Learn from rows with a text and a language.

    The sample is bounded: per language the ``texts_per_language`` distinct
    texts with the smallest hashes, ``chars_per_text`` characters from the
    middle of each.  Copies of one text count once.  Rows without a language
    or without letters teach nothing; with no usable row the model knows no
    language and every prediction is ``und``."""
    rows = (labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
            .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .withColumn("hash", F.xxhash64("text")))
    by_hash = Window.partitionBy("lang").orderBy("hash")
    chosen = (rows.select("lang", "hash").distinct()
              .withColumn("rank", F.row_number().over(by_hash))
              .where(F.col("rank") <= texts_per_language).drop("rank"))
    clean = normalised(F.col("text"))
    middle = F.greatest(F.lit(1), F.floor((F.length(clean) - chars_per_text) / 2).cast("int"))
    sample = (rows.join(F.broadcast(chosen), ["lang", "hash"])
              .select("lang", "hash", F.substr(clean, middle, F.lit(chars_per_text)).alias("text"))
              .groupBy("lang", "hash").agg(F.min("text").alias("text")))
    texts: dict[str, list[str]] = {}
    for row in sorted(sample.collect()):
        texts.setdefault(row.lang, []).append(row.text)
    return model_of({k: " ".join(v) for k, v in texts.items()})


def model_of(samples: dict[str, str]) -> LanguageModel:
    """The model of given sample texts, one per language."""
    languages = sorted(samples)
    data = [samples[k].encode() for k in languages]
    seen = sorted(set(b"".join(data)))
    byte_class = np.zeros(256, np.int32)  # class 0: bytes of no sample
    byte_class[seen] = np.arange(1, len(seen) + 1)
    tables = [_transition_table(byte_class[np.frombuffer(d, np.uint8)], len(seen) + 1) for d in data]
    return LanguageModel(languages, byte_class, tables, [len(d) for d in data])


def _suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring."""
    longest, link, moves = [0], [-1], [{}]
    last = 0
    for c in symbols:
        new = len(moves)
        longest.append(longest[last] + 1)
        link.append(0)
        moves.append({})
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if longest[q] != longest[p] + 1:
                clone = len(moves)
                longest.append(longest[p] + 1)
                link.append(link[q])
                moves.append(dict(moves[q]))
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
                link[q] = clone
                q = clone
            link[new] = q
        last = new
    return moves


def _transition_table(symbols: np.ndarray, classes: int) -> np.ndarray:
    moves = _suffix_automaton(symbols.tolist())
    first = np.ones(classes, np.int32)  # an unknown byte is a phrase of its own
    for c, state in moves[0].items():
        first[c] = 2 * state * classes + 1
    table = np.tile(first, (len(moves), 1))
    for state, known in enumerate(moves[1:], 1):
        for c, target in known.items():
            table[state, c] = 2 * target * classes
    return table.ravel()


def phrase_counts(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Phrases of each text (rows) under each language (columns)."""
    lengths = np.diff(offsets)
    pieces = -(-lengths // STRETCH)
    text = np.repeat(np.arange(len(lengths)), pieces)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = offsets[:-1][text] + nth * STRETCH
    size = np.minimum(STRETCH, offsets[1:][text] - start)
    longest_first = np.argsort(-size, kind="stable")
    start, size, text = start[longest_first], size[longest_first], text[longest_first]
    state = np.zeros((len(model.tables), len(text)), np.int32)
    count = np.zeros_like(state)
    active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
    for step, n in enumerate(active):
        read = model.byte_class[data[start[:n] + step]]
        for i, table in enumerate(model.tables):
            move = table[state[i, :n] + read]
            count[i, :n] += move & 1
            state[i, :n] = move >> 1
    return np.stack([np.bincount(text, weights=c, minlength=len(lengths)) for c in count], axis=1)


def _verdicts(model: LanguageModel, texts: pa.Array) -> pa.Array:
    data, offsets = utf8_bytes(texts)
    lengths = np.diff(offsets)
    counts = phrase_counts(model, data, offsets)
    cost = counts * np.log2(np.array(model.sample_bytes) + 1.0) / np.maximum(lengths, 1)[:, None]
    best = cost.argmin(axis=1)
    ordered = np.sort(cost, axis=1)
    score = 1 - ordered[:, 0] / np.maximum(ordered[:, 1], 1e-9) if cost.shape[1] > 1 else np.ones(len(best))
    names = np.array([*model.languages, "und"], dtype=object)
    none = lengths == 0
    return pa.StructArray.from_arrays(
        [pa.array(names[np.where(none, len(names) - 1, best)], pa.string()),
         pa.array(np.where(none, 0.0, np.clip(score, 0, 1)))], ["lang_pred", "score"])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``language``, a struct of ``lang_pred`` (a learned language, or
    ``und`` for a null text or one without letters) and ``score`` (0 to 1: by
    how much the runner-up needs more phrases).  Equal counts go to the
    language first in alphabetical order.  Other columns stay; one already
    called ``language`` is replaced."""
    if not model.languages:
        return docs.withColumn("language", F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score")))
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = LanguageModel(**shared.value)
        for batch in batches:
            yield _verdicts(known, batch)

    return docs.withColumn("language", predict(normalised(F.col(text))))
