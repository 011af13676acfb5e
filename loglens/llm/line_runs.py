"""Repeated runs of lines, found by prefix doubling over the sequences of line ids.

A line's id is its hash.  As when a suffix array is built by prefix doubling, every line start gets
the name of its first line, then of its first two, four and so on, by joining the name of a start
with the name that many lines further on.  Starts with one name share that many lines: they form an
interval of the suffix array whose common prefix is at least that long.  A start whose name is its
own leaves after each round, because nothing longer from there repeats.  The doubling ends at the
number of lines that is enough whatever they say, and intervals at consecutive starts join to the
maximal repeated runs.  Shorter runs count once they hold enough words: one long line is a copied
passage too, while a few words on a line of their own recur by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm import textarrays as A
from loglens.llm.names import free_name, refuse_columns
from loglens.llm.repeats import join_groups
from loglens.plans.workspace import materialize
from loglens.sources.tables import read_table

MIN_LINES = 3
MIN_WORDS = 5
#: Scripts without spaces: so many bytes beyond ASCII (four Chinese characters) count as a word.
WORD_BYTES = 12


def _line_names(docs: DataFrame) -> DataFrame:
    """row, key, at (position among the lines with a word) and name of every such line, and the
    words of its document before it and up to its end."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in A.blocks(batch.column(2)):
                starts, ends, owner = texts.lines
                words = np.searchsorted(texts.starts, ends) - np.searchsorted(texts.starts, starts)
                starts, ends, owner, words = (x[words > 0] for x in (starts, ends, owner, words))
                wide = np.concatenate([[0], np.cumsum(texts.data > 127)])
                words = np.maximum(words, (wide[ends] - wide[starts]) // WORD_BYTES)
                first = np.searchsorted(owner, owner)
                upto = np.cumsum(words)
                since = upto - words
                rows = pa.array(owner + texts.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(np.arange(len(owner)) - first, pa.int64()),
                     pa.array(texts.span_hash(starts, ends).view(np.int64)),
                     pa.array(since - since[first], pa.int64()), pa.array(upto - since[first], pa.int64())],
                    names=["row", "key", "at", "name", "since", "upto"])

    return docs.mapInArrow(read, f"row long, key {docs.schema['key'].dataType.simpleString()}, at long, name long, "
                                 "since long, upto long")


def _repeated(names: DataFrame) -> DataFrame:
    """The starts whose name some other start has too, and whether they are ``later`` than the first."""
    place = F.struct(F.col("key").isNull().alias("unnamed"), "key", "row", "at")
    shared = names.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("size")).where("first < last")
    return materialize(join_groups(names, shared.drop("last"), "name", "line-names").select(*names.columns, (place > F.col("first")).alias("later")), "line-runs")


def later_copies(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """(row, at, lines) of runs that occur earlier too and have ``min_lines`` lines or ``min_words``
    words; together they cover every line of all such runs."""
    def copies(names: DataFrame, lines: int) -> DataFrame:
        enough = F.lit(lines >= min_lines) | (F.col("upto") - F.col("since") >= min_words)
        return names.where(F.col("later") & enough).select("row", "at", F.lit(lines).cast("long").alias("lines"))

    names, length = _repeated(_line_names(docs)), 1
    found = copies(names, length)
    while length < min_lines:
        # Two names that overlap give the lengths between one doubling and the next.
        shorter = names.drop("later")
        steps = min(length, min_lines - length)
        for step in range(1, steps + 1):
            further = shorter.select("row", (F.col("at") - step).alias("at"), F.col("name").alias("next"), F.col("upto").alias("end"))
            longer = shorter.join(further.distinct(), ["row", "at"]).select(
                "row", "key", "at", F.xxhash64("name", "next").alias("name"), "since", F.col("end").alias("upto"))
            names = _repeated(longer)
            found = found.union(copies(names, length + step))
        length += steps
    return found


def remove_repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete every later copy of a run of lines from column ``text``, if the run has at least
    ``min_lines`` lines or at least ``min_words`` words.

    Runs stay within a document and are judged on the input.  The copy in the smallest ``key``
    stays, within one document the first; NULL keys come last.  Lines without a word do not count:
    they neither break a run nor are deleted.  Adds n_lines (lines with a word) and n_removed.  All
    rows and other columns pass through; a NULL text stays NULL.  Rows with equal key and text count
    as one document, and each keeps or loses the same lines.
    """
    refuse_columns(docs, "n_lines", "n_removed")
    row, cut_row, runs = F.xxhash64(key, text), free_name(docs, "cut_row"), free_name(docs, "cut_runs")
    copies = later_copies(docs.select(row.alias("row"), F.col(key).alias("key"), F.col(text).alias("text")),
                          min_lines, min_words)
    cuts = copies.groupBy("row").agg(F.collect_set(F.struct("at", "lines")).alias(runs)).withColumnRenamed("row", cut_row)
    marked = docs.join(cuts, row == F.col(cut_row), "left").drop(cut_row)
    names = docs.columns
    where = names.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            for value, runs in zip(batch.column(where), batch.column(len(names))):
                value = value.as_py()
                lines = (value or "").split("\n")
                worded = [i for i, line in enumerate(lines) if line.strip(" \t\n\v\f\r")]
                counts.append(len(worded))
                removed.append(0)
                if runs.is_valid:
                    gone = A.covered(*(np.asarray(runs.values.field(i)) for i in (0, 1)), len(worded))
                    removed[-1] = int(gone.sum())
                    gone = {i for i, x in zip(worded, gone) if x}
                    value = "\n".join(line for i, line in enumerate(lines) if i not in gone)
                kept.append(value)
            columns = batch.columns[:-1]
            columns[where] = pa.array(kept, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                             names=[*names, "n_lines", "n_removed"])

    counts = [T.StructField(name, T.LongType()) for name in ("n_lines", "n_removed")]
    return marked.mapInArrow(cut, T.StructType([*docs.schema.fields, *counts]))


def documents_without_repeated_runs(spark: SparkSession, root: str) -> DataFrame:
    """The documents with each run of three or more lines, or of five or more words, kept once
    in the corpus."""
    return remove_repeated_runs(read_table(spark, root, "documents").select("doc_id", "text"))
