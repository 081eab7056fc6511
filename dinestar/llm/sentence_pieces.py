"""Encoding and decoding text with a merge-type SentencePiece vocabulary.

A text becomes symbols, one per character, and an agenda holds every pair of
neighbours that is itself a piece.  The pair with the best score is merged,
its new neighbours join the agenda, and so on until no pair is left
(:meth:`Vocabulary.merge`).

Merges only cross places that lie inside some piece.  No piece has a space
after another character, and in most vocabularies none has a letter beside
punctuation, so texts are split there; each distinct run is merged once and
remembered.  Every run that is merged is also given to the sentencepiece
library, in one call per Arrow batch, and a difference ends the job.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

SPACE = "▁"  # how pieces write a space
#: Words that a task remembers; beyond, it starts afresh.
REMEMBERED = 500_000
#: Words of up to so many characters are merged without a heap.
SHORT = 32
NEVER = float("inf")
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Finer: Latin letters apart from anything else.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_RUN = re.compile(f"{SPACE}*(?:[{_LATIN}]+|[^{_LATIN}{SPACE}]+)|{SPACE}+")


class Vocabulary:
    """Pieces of a model with their scores, and the library's own processor."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        usual = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.ids = {library.id_to_piece(i): i for i in usual}
        self.rank = {piece: -library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(library.id_to_piece(i)[1:-1], 16): i for i in ids if library.is_byte(i)}
        self.surface = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.surface |= {i: bytes([value]) for value, i in self.bytes.items()}
        self.unknown = library.unk_id()
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the vocabulary has pieces that reach across words")
        finer = all(_RUN.fullmatch(piece) and "\n" not in piece[1:] for piece in self.ids)
        self.split = (_RUN if finer else _WORD).findall

    def merge(self, text: str) -> list[str]:
        """The symbols left when no two neighbours form a piece.  The best
        score goes first, of equals the leftmost."""
        return self._merge_short(text) if len(text) <= SHORT else self._merge_long(text)

    def _merge_short(self, text: str) -> list[str]:
        """The agenda as a plain list: scanning a few scores is faster than
        keeping them in a heap."""
        symbols, rank = list(text), self.rank.get
        agenda = [rank(a + b, NEVER) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < NEVER:
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = rank(symbols[i - 1] + symbols[i], NEVER)
            if i < len(agenda):
                agenda[i] = rank(symbols[i] + symbols[i + 1], NEVER)
        return symbols

    def _merge_long(self, text: str) -> list[str]:
        """The agenda as a heap, for long runs without a space."""
        symbols, rank = list(text), self.rank
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        agenda = [(rank[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in rank]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if right == len(text) or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following < len(text):
                before[following] = left
                if (pair_after := pair + symbols[following]) in rank:
                    heapq.heappush(agenda, (rank[pair_after], left, pair_after))
            if (previous := before[left]) >= 0 and (pair_before := symbols[previous] + pair) in rank:
                heapq.heappush(agenda, (rank[pair_before], previous, pair_before))
        return [symbol for symbol in symbols if symbol]

    def encode(self, text: str) -> list[int]:
        """Ids of a text whose spaces are written as ``SPACE``.  A character
        without a piece is spelled as its UTF-8 bytes."""
        out: list[int] = []
        for symbol in self.merge(text):
            if symbol in self.ids:
                out.append(self.ids[symbol])
            elif self.bytes:
                out.extend(self.bytes[value] for value in symbol.encode())
            else:
                out.append(self.unknown)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ids, with a space before its first word."""
        return b"".join(self.surface.get(i, " ⁇ ".encode()) for i in ids).decode(errors="replace")


class Encoder:
    """Ids of whole texts, word by word."""

    def __init__(self, model: bytes):
        self.vocabulary = Vocabulary(model)
        self.known: dict[str, tuple[int, str, str]] = {}

    def learn(self, words: list[str]) -> None:
        """Encode new words and compare them with the library's ids.  It puts a
        space before a text: words that begin with one go without it, others
        go after a line break, which no piece joins to anything."""
        library = self.vocabulary.library
        theirs = library.encode([word[1:] if word[0] == SPACE else "\n" + word for word in words], num_threads=1)
        before = len(library.encode("\n"))
        for word, expected in zip(words, theirs, strict=True):
            ids = self.vocabulary.encode(word)
            if ids != (expected if word[0] == SPACE else expected[before:]) and word != SPACE:  # "" has no ids there
                raise ValueError(f"sentencepiece encodes {word!r} as {expected}, not {ids}")
            self.known[word] = len(ids), ",".join(map(str, ids)), self.vocabulary.decode(ids)

    def __call__(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """For each text its number of ids, the ids joined by commas, and the
        text decoded from them."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [self.vocabulary.split(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        self.learn(list({word for words in split for word in words}.difference(self.known)))
        for words in split:
            counts, ids, decoded = zip(*map(self.known.__getitem__, words), strict=True) if words else ((), (), ())
            yield sum(counts), ",".join(ids), "".join(decoded)[1:]


def encode(docs: DataFrame, model: bytes, text: str = "text", digests: bool = False) -> DataFrame:
    """Add ``pieces``, a struct of ``n_tokens``, ``ids`` (decimal ids joined by
    commas) and ``decoded`` (the text decoded from the ids).  With ``digests``,
    ids and decoded text are given as ``ids_sha256`` and ``decoded_sha256``.

    ``model`` is the content of a SentencePiece model file.  A null text is
    empty and has no ids.  Other columns stay; one already called ``pieces``
    is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    digest = lambda value: hashlib.sha256(value.encode()).hexdigest()
    names = ["n_tokens", "ids_sha256", "decoded_sha256"] if digests else ["n_tokens", "ids", "decoded"]

    @F.arrow_udf(f"{names[0]} long, {names[1]} string, {names[2]} string")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for batch in batches:
            rows = []
            for start in range(0, len(batch), 500):  # so that few long texts are held as words at once
                found = encoder([text or "" for text in batch[start:start + 500].to_pylist()])
                rows += [(n, digest(ids), digest(text)) for n, ids, text in found] if digests else found
            columns = zip(*rows, strict=True) if rows else [[], [], []]
            yield pa.StructArray.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, [pa.int64(), pa.string(), pa.string()], strict=True)], names)

    return docs.withColumn("pieces", encoded(F.col(text)))
