"""Formatting conversations whose turns have typed parts.

A turn's content is a list of parts: text, images, audio, documents.  A visitor
with one case per type (:data:`VISITOR`) flattens them in order: text is
escaped, an attachment becomes a placeholder, and its reference and the tokens
it will expand to are recorded.  Turns are then joined under a template of
control strings, with a mask of what a model should learn to say.

Control strings inside texts get a backslash after their first character, so
``[INST]`` becomes ``[\\INST]``; :func:`read_back` takes it away again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

PARTS = "array<struct<kind: string, text: string, ref: string, units: int>>"
TURN, END, LINE = "<|turn|>", "<|end|>\n", "<|line|>"
#: What follows ``<`` or ``[`` in control strings of this and other templates.
_CONTROL = r"(?=\||/?s>|/?SYS>>|/?INST\])"
#: Tokens that a unit of an attachment expands to: an image's tile, a second of
#: audio, a document's page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}


def escape(text: Column) -> Column:
    """Make control strings in ``text`` ordinary text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"([<\[])(\\*){_CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2")


def _seen(done: Column, text: Column) -> Column:
    """What a visitor holds: finished output, and text not yet escaped, as a
    control string may begin in one part and end in the next."""
    return F.struct(done.alias("done"), text.alias("text"))


def _say(seen: Column, part: Column) -> Column:
    return _seen(seen["done"], F.concat(seen["text"], F.coalesce(part["text"], F.lit(""))))


def _attach(kind: str) -> Callable[[Column, Column], Column]:
    return lambda seen, part: _seen(F.concat(seen["done"], escape(seen["text"]), F.lit(f"<|{kind}|>")), F.lit(""))


#: What each type of part adds to the formatted text.
VISITOR: dict[str, Callable[[Column, Column], Column]] = {"text": _say, **{kind: _attach(kind) for kind in TOKENS_PER_UNIT}}


def _by_kind(part: Column, cases: dict[str, Column], otherwise: Column) -> Column:
    for kind, case in cases.items():
        otherwise = F.when(part["kind"] == kind, case).otherwise(otherwise)
    return otherwise


def flatten(parts: Column) -> Column:
    """The parts' formatted text.  Parts of unknown type and null parts add nothing."""
    visit = lambda seen, part: _by_kind(part, {kind: case(seen, part) for kind, case in VISITOR.items()}, seen)
    return F.coalesce(F.aggregate(parts, _seen(F.lit(""), F.lit("")), visit,
                                  lambda seen: F.concat(seen["done"], escape(seen["text"]))), F.lit(""))


def attachments(parts: Column) -> Column:
    """``kind``, ``ref`` and expanded ``tokens`` of each attachment, in order."""
    tokens = lambda part: {kind: F.coalesce(part["units"], F.lit(1)) * each for kind, each in TOKENS_PER_UNIT.items()}
    return F.coalesce(F.transform(
        F.filter(parts, lambda part: part["kind"].isin(*TOKENS_PER_UNIT)),
        lambda part: F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"),
                              _by_kind(part, tokens(part), F.lit(0)).alias("tokens"))),
        F.array().cast("array<struct<kind: string, ref: string, tokens: int>>"))


def text_part(text: Column) -> Column:
    """A plain text as the content of a turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("units"))).cast(PARTS)


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 content: str = "content", learn: str = "assistant") -> DataFrame:
    """One row per conversation: its key, ``formatted``, ``attachments`` and
    ``loss``, the mask: for each turn the ``start`` and ``length`` (code points
    within that turn) of what is learned.

    ``content`` has the type :data:`PARTS`.  Turns are ordered by number, nulls
    first, equal numbers by role and text; repeated rows stay.  A null role or
    content is empty; null keys are one conversation."""
    name = F.replace(escape(F.col(role)), F.lit("\n"), F.lit(LINE))
    said = (turns.select(F.col(conversation).alias("key"), F.col(turn).alias("turn"), name.alias("role"),
                         flatten(F.col(content)).alias("body"), attachments(F.col(content)).alias("attached"))
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "body", "attached"))).alias("turns")))
    loss = lambda t: F.struct((F.length(t["role"]) + 1).alias("start"),
                              F.when(t["role"] == learn, F.length(t["body"])).otherwise(0).alias("length"))
    return said.select(
        F.col("key").alias(conversation),
        F.array_join(F.transform("turns", lambda t: F.concat(F.lit(TURN), t["role"], F.lit("\n"), t["body"], F.lit(END))), "").alias("formatted"),
        F.flatten(F.transform("turns", lambda t: t["attached"])).alias("attachments"),
        F.transform("turns", loss).alias("loss"))


def read_back(formatted: Column, loss: Column) -> tuple[Column, Column]:
    """From formatted text alone its turns (``role`` and ``text``), and, with
    the mask, the texts that are learned."""
    turns = F.slice(F.split(formatted, r"<\|turn\|>"), 2, F.size(loss))

    def parsed(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        body = F.substr(turn, F.length(role) + 2, F.length(turn) - F.length(role) - 1 - len(END))
        return F.struct(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescape(body).alias("text"))

    learned = F.zip_with(turns, loss, lambda turn, mask: unescape(F.substr(turn, mask["start"] + 1, mask["length"])))
    return F.transform(turns, parsed), learned
