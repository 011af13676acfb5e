"""Repeated windows of a large corpus without a row for every window.

A window is a run of ``window`` units (words or bytes) of one text.  Every window picks an anchor,
the run of ``anchor`` units inside it with the smallest hash, so equal windows pick equal anchors
at the same place.  An anchor's context is everything that windows around it can cover.  Windows can
only repeat around an anchor that repeats, and where a whole context repeats all its windows do.
Only where one anchor has different contexts must single windows be compared, in one copy of each
context.  On prose this leaves a row for every few hundred units.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm import textarrays as A
from loglens.operators.joins import broadcast_if_small
from loglens.plans.workspace import materialize

#: From this many rows on, a group is dealt over so many tasks.
HOT_ROWS = 10_000
HOT_SHARES = 64


@dataclass(frozen=True)
class Units:
    """What windows are made of: words, or bytes."""

    words: bool
    window: int
    anchor: int

    def offsets(self, texts: A.Texts) -> np.ndarray:
        return texts.word_offsets if self.words else texts.offsets

    def hashes(self, texts: A.Texts, length: int) -> np.ndarray:
        """Hash of the run of ``length`` units from every unit of the block that has one."""
        if self.words:
            return A.window_hash(texts.word_hash, length)
        first = np.arange(max(0, len(texts.data) - length + 1))
        return texts.span_hash(first, first + length)

    def anchors(self, texts: A.Texts) -> tuple[np.ndarray, np.ndarray]:
        """(window starts, the place of the anchor that each picks), within texts only."""
        hashes, spread = self.hashes(texts, self.anchor), self.window - self.anchor + 1
        starts = whole_windows(self.offsets(texts), self.window)
        if not len(starts):
            return starts, starts
        return starts, first_minimum(hashes, spread)[starts]

    def contexts(self, texts: A.Texts, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the context of each anchor."""
        offsets = self.offsets(texts)
        own = np.searchsorted(offsets, at, "right") - 1
        return (np.maximum(offsets[own], at + self.anchor - self.window),
                np.minimum(offsets[own + 1], at + self.window))


def whole_windows(offsets: np.ndarray, window: int) -> np.ndarray:
    """Starts of all windows that end within their text."""
    size = np.maximum(np.diff(offsets) - window + 1, 0)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(offsets[:-1], size)


def first_minimum(values: np.ndarray, spread: int) -> np.ndarray:
    """Place of the first smallest value among the ``spread`` values from every place on."""
    place, low, done = np.arange(len(values)), values, 1
    while done < spread:
        step = min(done, spread - done)
        right = low[step:] < low[:-step]
        place = np.where(right, place[step:], place[:-step])
        low = np.where(right, low[step:], low[:-step])
        done += step
    return place


def _anchor_rows(docs: DataFrame, units: Units) -> DataFrame:
    """row, key, at, anchor and context (hashes) of every anchor that some window picks."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in A.blocks(batch.column(2)):
                at = np.unique(units.anchors(texts)[1])
                start, end = units.contexts(texts, at)
                if units.words:
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(texts.word_hash * A.powers(len(texts.word_hash)))])
                    context = (sums[end] - sums[start]) * A.inverse_powers(len(sums))[start]
                    anchor = units.hashes(texts, units.anchor)[at]
                else:
                    context, anchor = texts.span_hash(start, end), texts.span_hash(at, at + units.anchor)
                context = A.pair_hash(context, ((at - start) * units.window * 2 + end - at).astype(np.uint64))
                offsets = units.offsets(texts)
                own = np.searchsorted(offsets, at, "right") - 1
                rows = pa.array(own + texts.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(at - offsets[own], pa.int64()),
                     pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64))],
                    names=["row", "key", "at", "anchor", "context"])

    return docs.mapInArrow(read, f"row long, key {_kind(docs)}, at long, anchor long, context long")


def _kind(docs: DataFrame) -> str:
    return docs.schema["key"].dataType.simpleString()


def place() -> Column:
    """The order of places in the corpus: by key, NULL last, then by place in the text."""
    return F.struct(F.col("key").isNull().alias("unnamed"), "key", "row", "at")


def join_groups(rows: DataFrame, groups: DataFrame, on: str, job: str) -> DataFrame:
    """``rows`` (row, at, ...) with the columns of ``groups``, which has one row for each value of ``on``
    and how many rows have it, as ``size``.

    The groups are written first.  The few very large ones, at most one in 10,000 rows, are then known, and
    their rows are dealt over many tasks by their place.
    """
    groups = materialize(groups, job)
    hot = groups.where(F.col("size") > HOT_ROWS).select(on, F.lit(True).alias("hot"))
    shares = F.when(F.col("size") > HOT_ROWS, F.sequence(F.lit(0), F.lit(HOT_SHARES - 1))).otherwise(F.array(F.lit(0)))
    share = F.when(F.col("hot"), F.pmod(F.hash("row", "at"), F.lit(HOT_SHARES))).otherwise(0)
    dealt = rows.join(broadcast_if_small(hot), on, "left").withColumn("share", share).drop("hot")
    return dealt.join(groups.withColumn("share", F.explode(shares)).drop("size"), [on, "share"]).drop("share")


def repeated_contexts(docs: DataFrame, units: Units) -> tuple[DataFrame, DataFrame]:
    """For ``docs`` (row, key, text): the places of all repeated anchors, with the first place of
    their context and its number of places, and of these the first places that stay open because
    their anchor has other contexts too."""
    anchors = _anchor_rows(docs, units)
    often = anchors.groupBy("anchor").agg(F.count("*").alias("size")).where("size > 1")
    found = materialize(join_groups(anchors, often, "anchor", "anchor-counts"), "repeated-anchors")
    contexts = found.groupBy("anchor", "context").agg(F.min(place()).alias("first"), F.count("*").alias("places"))
    mixed = found.groupBy("anchor").agg(F.min("context").alias("a"), F.max("context").alias("b")).where("a < b").select("anchor")
    contexts = materialize(contexts.join(mixed.withColumn("open", F.lit(True)), "anchor", "left"), "repeated-contexts")
    placed = found.join(contexts.where("places > 1").drop("open"), ["anchor", "context"])
    return placed, contexts.where("open").select("anchor", "places", "first.row", "first.at")


def windows_of(docs: DataFrame, units: Units, opened: DataFrame) -> DataFrame:
    """row, key, at, name (hash) and places of every window that picks an open anchor."""
    marks = opened.groupBy("row").agg(F.collect_list(F.struct("at", "places")).alias("marks"))

    joined = docs.join(marks, "row").select("row", "key", "text", "marks")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in A.blocks(batch.column(2)):
                offsets = units.offsets(texts)
                starts, picked = units.anchors(texts)
                times = np.zeros(offsets[-1] + 1, np.int64)
                lists = batch.column(3).slice(texts.first, len(texts))
                marks = lists.flatten()
                own = np.repeat(np.arange(len(texts)), np.diff(np.asarray(lists.offsets)))
                times[np.asarray(marks.field(0)) + offsets[own]] = np.asarray(marks.field(1))
                chosen = times[picked] > 0 if len(picked) else np.zeros(0, bool)
                starts, picked = starts[chosen], picked[chosen]
                names = units.hashes(texts, units.window)[starts] if len(starts) else np.zeros(0, np.uint64)
                own = np.searchsorted(offsets, starts, "right") - 1
                rows = pa.array(own + texts.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(starts - offsets[own], pa.int64()),
                     pa.array(names.view(np.int64)), pa.array(times[picked], pa.int64())],
                    names=["row", "key", "at", "name", "places"])

    return joined.mapInArrow(read, f"row long, key {_kind(docs)}, at long, name long, places long")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` and a column ``spans``: the (start, end) of its row in ``spans``, or NULL."""
    own = spans.groupBy(F.col("row").alias("span_row")).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return docs.join(own, F.col("row") == F.col("span_row"), "left").drop("span_row")


def span_mask(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Mask of a block's units that the spans of its texts cover; spans may overhang their text."""
    own = np.repeat(np.arange(len(spans)), np.asarray(pa.compute.fill_null(pa.compute.list_value_length(spans), 0)))
    flat = spans.flatten()
    steps = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(steps, np.maximum(np.asarray(flat.field(0)) + offsets[own], offsets[own]), 1)
    np.add.at(steps, np.minimum(np.asarray(flat.field(1)) + offsets[own], offsets[own + 1]), -1)
    return np.cumsum(steps[:-1]) > 0
