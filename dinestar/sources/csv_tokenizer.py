"""Tokenising staged CSV files inside Spark tasks.

This module holds only the code that runs in Python workers: the per-file
tokenizer and the functions that map batches of rows around it.  It is shipped to the
workers by value, so executors need no installed copy of the package.
"""

from __future__ import annotations

import re
import sys
from typing import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTED = re.compile(r'"((?:[^"]++|"")*+)"')  # possessive: an unclosed quote fails at once
_UNQUOTED = re.compile(r'(?:[^,\r\n]|\r(?!\n))*')


def iter_records(text: str) -> Iterator[list[str | None]]:
    """Yield the records of one CSV body as lists of fields, the header
    included and empty lines skipped.  Malformed quoting is read leniently:
    text after a closing quote is kept up to the next separator, and an
    unclosed quote runs to the end of the file."""
    if text is None:
        return
    if text.startswith("\ufeff"):
        text = text[1:]
    n = len(text)
    pos = 0
    while pos < n:
        fields: list[str | None] = []
        start = pos
        while True:
            if pos < n and text[pos] == '"':
                m = _QUOTED.match(text, pos)
                if m is None:
                    fields.append(text[pos + 1:].replace('""', '"'))
                    pos = n
                else:
                    value = m.group(1).replace('""', '"')
                    pos = m.end()
                    if pos < n and text[pos] not in ",\r\n":
                        tail = _UNQUOTED.match(text, pos)
                        value += tail.group(0)
                        pos = tail.end()
                    fields.append(value)
            else:
                m = _UNQUOTED.match(text, pos)
                value = m.group(0)
                pos = m.end()
                fields.append(None if value in ("", "\\N") else value)
            if pos < n and text[pos] == ",":
                pos += 1
                continue
            break
        empty_line = pos == start
        if pos < n:
            pos += 2 if text.startswith("\r\n", pos) else 1
        if not empty_line:
            yield fields


def split_records(text: str) -> list[list[str | None]]:
    """The records of one CSV body after its header line."""
    return list(iter_records(text))[1:]


# Characters per Arrow batch handed back to Spark, so that memory is bounded
# however large files and records are.
CHUNK = 4 << 20
_RECORDS = pa.schema([("path", pa.string()), ("modified_at", pa.timestamp("us")), ("record_no", pa.int64()),
                      ("n_fields", pa.int32()), ("fields", pa.list_(pa.string()))])


def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: one output row per record of every file, without
    its header line.  Only one file at a time is held as text."""
    rows: list[tuple] = []
    size = 0

    def chunk() -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, _RECORDS.types, strict=True)], schema=_RECORDS)

    for batch in batches:
        for path, stamp, body in zip(*(batch.column(c) for c in ("path", "modified_at", "body")), strict=True):
            path, stamp = path.as_py(), stamp.as_py()
            records = iter_records(body.as_py())
            next(records, None)
            for i, fields in enumerate(records, start=1):
                rows.append((path, stamp, i, len(fields), fields))
                size += sum(len(field or "") + 1 for field in fields)
                if size >= CHUNK:
                    yield chunk()
                    rows.clear()
                    size = 0
    if rows:
        yield chunk()


def parse_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body for well-formed files without headers that arrive line by
    line (``path, start, value``), each file in one task and in order: ``path`` and
    ``fields`` of every record.  A line belongs to the record before it while a
    quote is open, so only one record is held at a time, whatever the file's size."""
    lines: list[str] = []
    inside = False
    for pdf in batches:
        if pdf["start"].any():
            raise RuntimeError("a file was split between tasks, so its records cannot be told apart")
        paths, records = [], []
        for path, line in zip(pdf["path"], pdf["value"]):
            lines.append(line)
            inside ^= line.count('"') % 2 == 1
            if not inside:
                for fields in iter_records("\n".join(lines)):
                    paths.append(path)
                    records.append(fields)
                lines.clear()
        yield pd.DataFrame({"path": pd.Series(paths, dtype=object), "fields": pd.Series(records, dtype=object)})
