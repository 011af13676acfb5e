"""Removal of repeated passages by a greedy parse of each document against earlier text.

As in relative Lempel-Ziv parsing, a document is cut into factors: runs of words that stand in earlier text too.  An
index of anchors tells where in the corpus each repeated window of words stands first.  Earlier texts are kept as
reference blocks of some hundred words, and a document gets only the parts of the blocks that it may copy, whatever the
size of the corpus.  The parse compares their words with its own, goes on through the next block while the words agree,
and takes the longest factor from every start.  Factors may overlap, as a window across the end of one can stand
elsewhere.  Those as long as a window or longer are copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm import textarrays as A
from loglens.llm.repeats import Units, join_groups, place, repeated_contexts, span_mask, windows_of
from loglens.plans.workspace import materialize
from loglens.sources.tables import read_table

WINDOW_WORDS = 20
ANCHOR_WORDS = 6
BLOCK_WORDS = 256
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def earlier_sources(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(row, start, end, source, shift): runs of words of ``docs`` (row, key, text) that by their hashes stand in text
    ``source`` too, ``shift`` words further on.

    A run may reach past the ends of its text by less than a window.
    """
    units = Units(True, window, min(ANCHOR_WORDS, window))
    placed, opened = repeated_contexts(docs, units)
    whole = placed.where(place() > F.col("first")).select(
        "row", (F.col("at") + units.anchor - window).alias("start"), (F.col("at") + window).alias("end"),
        F.col("first.row").alias("source"), (F.col("first.at") - F.col("at")).alias("shift"))
    windows = materialize(windows_of(docs, units, opened), "open-windows")
    first = windows.groupBy("name").agg(F.min(place()).alias("first"), F.max(place()).alias("last")).where("first < last")
    single = windows.join(first.drop("last"), "name").where(place() > F.col("first")).select(
        "row", F.col("at").alias("start"), (F.col("at") + window).alias("end"),
        F.col("first.row").alias("source"), (F.col("first.at") - F.col("at")).alias("shift"))
    # Matches that run on from one source are one run.
    along = Window.partitionBy("row", "source", "shift").orderBy("start")
    before = F.lag("end").over(along)
    number = F.sum(F.when(F.col("start") <= F.col("before"), 0).otherwise(1)).over(along)
    return (whole.union(single).withColumn("before", before).withColumn("run", number)
            .groupBy("row", "source", "shift", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run"))


def reference_blocks(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """The ``needed`` blocks (block: source and number, size) with their words, joined by one space."""
    marks = needed.groupBy(F.col("block.source").alias("source")).agg(F.collect_list(F.struct("block.number", "size")).alias("marks"))
    sources = docs.join(marks, F.col("row") == F.col("source")).select("row", "text", "marks").dropDuplicates(["row"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text, marks in zip(*batch.columns):
                words, marks = text.as_py().encode().split(), marks.values
                numbers = marks.field("number").to_pylist()
                blocks = [b" ".join(words[n * BLOCK_WORDS: (n + 1) * BLOCK_WORDS]).decode() for n in numbers]
                yield pa.RecordBatch.from_arrays([pa.array([row.as_py()] * len(numbers), pa.int64()), marks.field("number"),
                                                  marks.field("size"), pa.array(blocks, pa.string())],
                                                 names=["source", "number", "size", "words"])

    cut_blocks = sources.mapInArrow(cut, "source long, number long, size long, words string")
    return cut_blocks.select(F.struct("source", "number").alias("block"), "size", "words")


def references(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(row, parts): the earlier text that each document may copy.  A part has the words, where in the document they
    may stand (``at``), and their ``source`` and ``shift``."""
    runs = earlier_sources(docs, window)
    first, last = F.greatest(F.lit(0), F.col("start") + F.col("shift")), F.col("end") + F.col("shift")
    numbers = F.sequence(F.floor(first / BLOCK_WORDS), F.floor((last - 1) / BLOCK_WORDS))
    pieces = materialize(runs.select("row", F.col("start").alias("at"), "source", "shift", first.alias("first"), last.alias("last"),
                                     F.explode(numbers).alias("number")), "copied-runs")
    pieces = pieces.withColumn("block", F.struct("source", "number"))
    blocks = reference_blocks(docs, pieces.groupBy("block").agg(F.count("*").alias("size")))
    begin = F.col("number") * BLOCK_WORDS
    low, high = F.greatest("first", begin), F.least("last", begin + BLOCK_WORDS)
    words = F.array_join(F.slice(F.split("words", " "), (low - begin + 1).cast("int"), (high - low).cast("int")), " ")
    part = F.struct("source", "shift", (low - F.col("shift")).alias("at"), words.alias("words"))
    return join_groups(pieces, blocks, "block", "reference-blocks").groupBy("row").agg(F.collect_list(part).alias("parts"))


def parse(words: list[bytes], parts: list[dict], window: int) -> list[tuple[int, int]]:
    """The factors (start, end) of at least ``window`` words that a text has in common with ``parts`` of earlier text."""
    runs, along = [], None
    for part in sorted(parts, key=lambda x: (x["source"], x["shift"], x["at"])):
        at, other = part["at"], part["words"].encode().split()
        if words[at: at + len(other)] == other:
            equal = [(at, at + len(other))]
        else:
            equal = [(i, i + 1) for i, (a, b) in enumerate(zip(words[at:], other), at) if a == b]
        for start, end in equal:
            if along == (part["source"], part["shift"]) and runs[-1][1] == start:
                runs[-1] = runs[-1][0], end
            else:
                runs.append((start, end))
            along = part["source"], part["shift"]
    factors, reach = [], 0
    for start, end in sorted(runs, key=lambda run: (run[0], -run[1])):
        if end > reach and end - start >= window:
            factors.append((start, end))
            reach = end
    return factors


def remove_copied_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``key``, n_words, n_removed and kept_text (the kept words, joined by one space).

    A word is removed if a run of ``window`` words that covers it starts earlier too: in a document
    with a smaller key, or before it in the same one.  Runs are judged on the input.  NULL texts
    have no words.  NULL keys come last, and rows with equal key and text count as one document.
    """
    docs = docs.select(F.xxhash64(key, text).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    marked = docs.join(references(docs, window).withColumnRenamed("row", "copier"), F.col("row") == F.col("copier"), "left").select("key", "text", "parts")
    kind = docs.schema["key"].dataType.simpleString()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in A.blocks(batch.column(1)):
                part = batch.slice(texts.first, len(texts))
                factors = [parse(text.as_py().encode().split(), parts.as_py(), window) if parts.is_valid else None
                           for text, parts in zip(part.column(1), part.column(2))]
                spans = pa.array([own and [{"start": a, "end": b} for a, b in own] for own in factors], SPANS)
                kept = ~span_mask(spans, texts.word_offsets)
                total = np.concatenate([[0], np.cumsum(kept)])[texts.word_offsets]
                starts, ends, own = texts.starts[kept], texts.ends[kept], texts.word_text[kept]
                later = np.ones(len(own), bool)
                later[:1] = False
                later[1:] = own[1:] == own[:-1]
                steps = np.zeros(len(texts.data) + 1, np.int64)
                np.add.at(steps, starts - later, 1)  # with the white space before it, but for the first
                np.add.at(steps, ends, -1)
                mask = np.cumsum(steps[:-1]) > 0
                data = np.where(texts.space, 32, texts.data).astype(np.uint8)[mask]
                offsets = np.concatenate([[0], np.cumsum(mask)])[texts.offsets]
                words = np.diff(texts.word_offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(words), pa.array(words - np.diff(total)),
                     pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))],
                    names=[key, "n_words", "n_removed", "kept_text"])

    return marked.mapInArrow(keep, f"{key} {kind}, n_words long, n_removed long, kept_text string")


def documents_without_copied_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words, removed words and a digest of the kept words of every document."""
    return remove_copied_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
