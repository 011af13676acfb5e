"""Removal of long byte strings that occur more than once, by backward extension.

The text to the right of every copy of an anchor, in sorted order, is the part of a suffix array
that begins with this anchor, and the bytes before the copies are that part of its Burrows-Wheeler
transform.  Extending the common string by one byte to the left splits such an interval by those
bytes and keeps the order inside each part, so the common prefixes of neighbours stay known.  All
intervals are extended level by level, breadth first, for as many bytes as a string of the wanted
length can have left of its anchor.  A level marks the copies that share enough text to the right.

Where the whole surroundings of an anchor repeat, all strings around it do: a join on their hash
settles these, and only one copy of each different surroundings is extended.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import textarrays as A
from loglens.llm.repeats import Units, repeated_contexts, span_mask, windows_of, with_spans
from loglens.plans.workspace import materialize
from loglens.sources.tables import read_table

LENGTH = 400
ANCHOR = 32
TOGETHER = 4_000
MOST_COPIES = 20_000


def _pad(parts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(x) for x in parts], np.int64)
    return np.frombuffer(b"".join(x.ljust(width, b"\0") for x in parts), np.uint8).reshape(-1, width), sizes


def _common(right: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of rows ``a`` and ``b``."""
    differ = right[a] != right[b]
    first = np.where(differ.any(1), differ.argmax(1), right.shape[1])
    return np.minimum(first, np.minimum(size[a], size[b]))


def extend_backward(anchors: np.ndarray, before: list[bytes], after: list[bytes], need: int) -> np.ndarray:
    """Repeated strings around copies of anchors, as rows (copy, least, most bytes before the anchor).

    ``before`` is the text left of each copy in reverse, ``after`` that to its right, and a string
    has ``need`` bytes besides its anchor.
    """
    left, left_size = _pad(before, need + 1)
    right, right_size = _pad(after, need + 1)
    members = np.array(sorted(range(len(anchors)), key=lambda i: (anchors[i], after[i])), np.int64)
    interval = anchors[members]
    common = np.full(len(members), -1)
    common[1:] = np.where(interval[1:] == interval[:-1], _common(right, right_size, members[1:], members[:-1]), -1)
    since, found = np.full(len(anchors), -1), []
    for level in range(need + 1):
        most = np.maximum(common, np.append(common[1:], -1))
        repeated = np.zeros(len(anchors), bool)
        repeated[members[most >= need - level]] = True
        ended = np.flatnonzero(~repeated & (since >= 0))
        found.append(np.stack([ended, since[ended], np.full(len(ended), level - 1)], 1))
        since = np.where(repeated, np.where(since < 0, level, since), -1)
        # Extend by one byte: copies at the start of their text end here, as do intervals of one copy.
        alive = (most >= 0) & (left_size[members] > level)
        byte = left[members, level]
        inside = common[1:] >= 0
        if alive.all() and not (inside & (byte[1:] != byte[:-1])).any():
            continue
        group = np.cumsum(common < 0)[alive]
        old = np.arange(len(members))[alive]
        members, byte = members[alive], byte[alive]
        order = np.argsort(group * 256 + byte, kind="stable")
        key, old, members = (group * 256 + byte)[order], old[order], members[order]
        together = np.append(False, key[1:] == key[:-1])
        fresh = np.full(len(members), -1)
        near = together & (np.append(-1, old[:-1]) == old - 1)
        fresh[near] = common[old[near]]
        far = np.flatnonzero(together & ~near)
        fresh[far] = _common(right, right_size, members[far], members[far - 1])
        common = fresh
        if not len(members):
            break
    open_runs = np.flatnonzero(since >= 0)
    found.append(np.stack([open_runs, since[open_runs], np.full(len(open_runs), level)], 1))
    return np.concatenate(found)


def _copies(docs: DataFrame, units: Units, opened: DataFrame) -> DataFrame:
    """anchor, row, at, and the text before (reversed) and after every open anchor."""
    marks = opened.groupBy("row").agg(F.collect_list(F.struct("at", "anchor")).alias("marks"))
    reach = units.window - units.anchor

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, marks in zip(*batch.columns):
                text = text.as_py().encode()
                at = np.asarray(marks.values.field(0))
                yield pa.RecordBatch.from_arrays(
                    [marks.values.field(1), pa.array([row.as_py()] * len(at), pa.int64()), marks.values.field(0),
                     pa.array([text[max(0, i - reach): i][::-1] for i in at], pa.binary()),
                     pa.array([text[i + units.anchor: i + units.window] for i in at], pa.binary())],
                    names=["anchor", "row", "at", "before", "after"])

    return docs.join(marks, "row").select("row", "text", "marks").mapInArrow(
        read, "anchor long, row long, at long, before binary, after binary")


def _extended(copies: DataFrame, units: Units) -> DataFrame:
    """(row, start, end) of the repeated strings around the copies of each anchor."""
    need, names = units.window - units.anchor, ["row", "start", "end"]

    def extend(table: pa.Table) -> pa.RecordBatch:
        found = extend_backward(np.asarray(table["anchor"]), table["before"].to_pylist(), table["after"].to_pylist(), need)
        row, at = (np.asarray(table[x])[found[:, 0]] for x in ("row", "at"))
        return pa.RecordBatch.from_arrays(
            [pa.array(row), pa.array(at - found[:, 2]), pa.array(at - found[:, 1] + units.window)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            waiting = pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([batch])])
            while waiting.num_rows > TOGETHER:  # whole anchors only; the last may go on
                anchors = np.asarray(waiting["anchor"])
                borders = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
                fitting = borders[borders <= TOGETHER]
                if not len(borders):
                    break
                end = int(fitting[-1] if len(fitting) else borders[0])
                yield extend(waiting.slice(0, end))
                waiting = waiting.slice(end)
        if waiting is not None and waiting.num_rows:
            yield extend(waiting)

    return copies.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(read, "row long, start long, end long")


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(row, start, end) in bytes, covering all strings of ``length`` bytes of ``docs`` (row, key,
    text) that start at two or more places.  Spans may overhang their text.

    An anchor with over 20,000 different surroundings would be too much for one task; its strings
    are compared by their hashes instead, as rows of their own.
    """
    units = Units(False, length, min(ANCHOR, length))
    placed, opened = repeated_contexts(docs, units)
    whole = placed.select("row", (F.col("at") + units.anchor - length).alias("start"), (F.col("at") + length).alias("end"))
    many = opened.groupBy("anchor").count().where(F.col("count") > MOST_COPIES).select("anchor")
    around = _extended(_copies(docs, units, opened.join(many, "anchor", "left_anti")), units)
    windows = windows_of(docs, units, opened.join(many, "anchor"))
    often = windows.groupBy("name").count().where("count > 1").select("name")
    single = windows.join(often, "name").select("row", F.col("at").alias("start"), (F.col("at") + length).alias("end"))
    return whole.union(materialize(around.union(single), "repeated-strings"))


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Return ``key``, n_bytes, n_removed, n_spans and kept_bytes for every row of ``docs``.

    A byte is removed if a string of ``length`` bytes that covers it starts anywhere else too, in
    the same document or another; so all copies go.  ``n_spans`` counts the unbroken removed runs.
    NULL texts are empty.  Rows with equal key and text count as one document.
    """
    docs = docs.select(F.xxhash64(key, text).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    marked = with_spans(docs, repeated_strings(docs, length)).select("key", "text", "spans")
    kind = docs.schema["key"].dataType.simpleString()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in A.blocks(batch.column(1)):
                part = batch.slice(texts.first, len(texts))
                gone = span_mask(part.column(2), texts.offsets)
                starts = gone.copy()
                starts[1:] &= ~gone[:-1]
                heads = texts.offsets[:-1][np.diff(texts.offsets) > 0]
                starts[heads] = gone[heads]
                removed, runs = (np.diff(np.concatenate([[0], np.cumsum(x)])[texts.offsets]) for x in (gone, starts))
                offsets = np.concatenate([[0], np.cumsum(~gone)])[texts.offsets]
                kept = pa.Array.from_buffers(pa.binary(), len(texts), [
                    None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(texts.data[~gone].tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(texts.offsets)), pa.array(removed), pa.array(runs), kept],
                    names=[key, "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    return marked.mapInArrow(keep, f"{key} {kind}, n_bytes long, n_removed long, n_spans long, kept_bytes binary")


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes, removed bytes and runs, and a digest of the kept bytes of every document."""
    return remove_repeated_strings(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
