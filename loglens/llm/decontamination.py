"""Benchmark passages in documents, found by q-gram filtering and banded alignment.

By the q-gram lemma a copy of a passage of ``n`` characters with at most ``k`` edits shares at
least ``n + 1 - q - k * q`` of its q-grams, all within ``k`` diagonals of each other.  Each document
looks up its q-grams among those of the benchmark, counts the hits of every item in overlapping
bands of diagonals, and aligns the item only where a band reaches the bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import textarrays as A
from loglens.llm.names import free_name
from loglens.sources.tables import read_table

Q = 12
EDIT_SHARE = 0.05
BLOCK_CHARS = 2_000_000
_FILTER_BITS = 22


def _squeeze(texts: A.Texts) -> tuple[A.Texts, np.ndarray]:
    """Lower-case texts with each run of white space as one space, and where each byte was."""
    keep = ~texts.space
    keep[1:] |= ~texts.space[:-1]
    where = np.flatnonzero(keep)
    data = np.where(texts.space, 32, texts.data).astype(np.uint8)[keep]
    return A.Texts(texts.first, data, np.searchsorted(where, texts.offsets)), where


class Index:
    """The q-grams of a block of benchmark items."""

    def __init__(self, ids: list, texts: list[str]) -> None:
        self.ids, self.items, grams, owners, places = ids, [], [], [], []
        for block in A.blocks(pa.array(texts, pa.string()), lower=True):
            squeezed, _ = _squeeze(block)
            for at in range(len(squeezed)):
                start, end = squeezed.offsets[at: at + 2]
                first = np.arange(start, max(start, end - Q + 1))
                grams.append(squeezed.span_hash(first, first + Q))
                owners.append(np.full(len(first), len(self.items)))
                places.append(first - start)
                self.items.append(squeezed.data[start:end])
        sizes = np.array([len(x) for x in self.items], np.int64)
        self.budget = np.maximum(0, np.minimum((sizes * EDIT_SHARE).astype(np.int64), (sizes - Q) // Q))
        self.bound = np.maximum(1, sizes + 1 - Q - self.budget * Q)
        grams = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.owners = np.concatenate([np.zeros(0, np.int64), *owners])[order]
        self.places = np.concatenate([np.zeros(0, np.int64), *places])[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, texts: A.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in the block, item, place in the item) of every shared q-gram."""
        first = np.arange(max(0, len(texts.data) - Q + 1))
        grams = texts.span_hash(first, first + Q)
        first = first[self.maybe[grams >> np.uint64(64 - _FILTER_BITS)]]
        low = np.searchsorted(self.grams, grams[first], "left")
        count = np.searchsorted(self.grams, grams[first], "right") - low
        entry = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        return np.repeat(first, count), self.owners[entry], self.places[entry]

    def find(self, texts: A.Texts) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, start, end, edits) of every copy within its item's budget."""
        place, item, within = self.hits(texts)
        text = np.searchsorted(texts.offsets, place, "right") - 1
        inside = place + Q <= texts.offsets[text + 1]
        place, item, within, text = place[inside], item[inside], within[inside], text[inside]
        width = self.budget[item] + 1
        band = (place - within - texts.offsets[text]) // width  # every span of k diagonals lies in two neighbours
        text, item, band = (np.concatenate([x, y]) for x, y in ((text, text), (item, item), (band, band - 1)))
        first, size = A.first_in_group(text, item, band)
        full = (first == np.arange(len(first))) & (size >= self.bound[item]) if len(first) else []
        done: dict[tuple[int, int], int] = {}
        for at in sorted(np.flatnonzero(full), key=lambda i: (text[i], item[i], band[i])):
            own, one = int(text[at]), int(item[at])
            pattern, slack = self.items[one], int(self.budget[one])
            start = texts.offsets[own] + max(0, int(band[at]) * (slack + 1) - slack, done.get((own, one), 0))
            end = min(texts.offsets[own + 1], texts.offsets[own] + (int(band[at]) + 2) * (slack + 1) + len(pattern) + slack)
            if found := align(pattern, texts.data[start:end], slack):
                done[own, one] = int(start - texts.offsets[own]) + found[1]
                yield own, one, int(start) + found[0], int(start) + found[1], found[2]


def align(pattern: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """The best place (start, end, edits) of ``pattern`` in a region only a band wider, if any.

    Only cells within the budget of a diagonal on which the pattern fits into the region are worked out.
    """
    if (at := region.tobytes().find(pattern.tobytes())) >= 0:
        return at, at + len(pattern), 0
    if not budget or not len(region):
        return None
    if len(region) < len(pattern) - budget:
        return None
    wide, never = len(region) + 2, len(pattern) + len(region)
    # Place 0 stands before the band, so that every cell has a neighbour.
    cost, begin = np.full(wide, never), np.arange(-1, wide - 1)
    cost[1:] = 0
    for row, char in enumerate(pattern, 1):
        low = max(0, row - budget)
        high = min(len(region), row + max(0, len(region) - len(pattern)) + budget)
        here = np.arange(low + 1, high + 2)  # places of the columns low to high
        same = np.append(region, 0)[here - 2] == char
        across, down = cost[here - 1] + ~same, cost[here] + 1
        step, source = np.minimum(across, down), np.where(across <= down, begin[here - 1], begin[here])
        # Characters that only the region has: the best start of such a gap is a running minimum.
        column = np.arange(len(here))
        best = np.minimum.accumulate((step - column) * wide + (wide - 1 - column))
        cost, before = np.full(wide, never), begin
        cost[here], begin = best // wide + column, before.copy()
        begin[here] = source[wide - 1 - best % wide]
        if cost.min() > budget:
            return None
    end = int(cost.argmin())
    return int(begin[end]), end - 1, int(cost[end])


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", passage: str = "text") -> DataFrame:
    """Return ``key``, ``item``, start_byte, end_byte and edits of every benchmark passage in ``docs``.

    Case of A-Z and the kind and amount of white space do not count.  A copy may have edits in up to
    5% of the item's characters.  Items of fewer than 12 characters or NULL are not searched for, as
    ordinary phrases would match.  The benchmark is read in blocks of 2 million characters, each
    searched for in all documents, so its size is not limited.  Other columns are ignored.
    """
    kinds = f"{key} {docs.schema[key].dataType.simpleString()}, {item} {benchmark.schema[item].dataType.simpleString()}"
    schema = f"{kinds}, start_byte long, end_byte long, edits int"

    def search(ids: list, texts: list[str]) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Index(ids, texts)
            kind = pa.array(ids).type
            for batch in batches:
                for block in A.blocks(batch.column(1), lower=True):
                    squeezed, where = _squeeze(block)
                    found = list(index.find(squeezed))
                    owner, one, start, end, edits = np.array(found, np.int64).reshape(-1, 5).T
                    base = block.offsets[owner]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(owner + block.first)), pa.array([ids[i] for i in one], kind),
                         pa.array(where[start] - base), pa.array(where[end - 1] + 1 - base), pa.array(edits, pa.int32())],
                        names=[key, item, "start_byte", "end_byte", "edits"])

        return docs.select(key, text).mapInArrow(scan, schema)

    found, ids, texts, size = None, [], [], 0
    for row in benchmark.select(item, passage).where(F.length(passage) >= Q).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= BLOCK_CHARS:
            part = search(ids, texts)
            found, ids, texts, size = part if found is None else found.union(part), [], [], 0
    if ids or found is None:
        part = search(ids, texts)
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark."""
    row, found = F.xxhash64(key, text), free_name(docs, "found_row")
    passages = find_passages(docs.select(row.alias(found), F.col(text).alias("text")), benchmark, key=found)
    return docs.join(passages.select(found).distinct(), row == F.col(found), "left_anti")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of the benchmark that a document holds, exactly or with a few edits."""
    return find_passages(read_table(spark, root, "documents", spread=True), read_table(spark, root, "benchmark"))
