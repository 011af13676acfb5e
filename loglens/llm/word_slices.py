"""Values of the distinct words of a corpus, summed over whole texts, without a row for every word.

Texts are cut into slices of some MB.  A slice knows its documents, its distinct words, and packed
lists of which words each document has and how often.  The words of all slices are dealt to buckets
by their hash, packed too.  Each bucket works out the values of every distinct word, with the count
of that word in the whole corpus at hand, and sends them back to the slices.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.plans.workspace import materialize

SLICE_CHARS = 16 << 20

_PART = "bucket int, first int, sizes binary, units binary, learned binary"
Split = Callable[[str], Iterable[str | bytes]]


def pack(values: np.ndarray) -> bytes:
    """Numbers of one kind, compressed byte by byte, so that small ones take little room."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def unpack(data: bytes, kind: type = np.int32) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def cut_slices(docs: DataFrame, splitter: Callable[[], Split], tail: int = 0, chars: int = SLICE_CHARS) -> DataFrame:
    """The slices of ``docs`` (key, text, and perhaps learn), written to the shared folder.

    ``splitter`` is called in each task and gives the function that cuts a text into words.  Words
    that differ in their last ``tail`` bytes alone fall into one bucket.  Only rows where ``learn``
    holds add to the corpus counts; without that column no counts are kept.  A slice has about
    ``chars`` characters, which bounds the memory of a task.
    """
    counted = len(docs.columns) > 2
    learn = F.coalesce(docs.columns[2], F.lit(False)) if counted else F.lit(False)
    docs = docs.select(*docs.columns[:2], learn.alias("learned"))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = T.StructType([
        T.StructField("slice_id", T.LongType()), T.StructField("keys", T.ArrayType(docs.schema[0].dataType)),
        T.StructField("sizes", T.ArrayType(T.LongType())), T.StructField("learned", T.ArrayType(T.BooleanType())),
        T.StructField("widths", T.BinaryType()), T.StructField("places", T.BinaryType()), T.StructField("times", T.BinaryType()),
        T.StructField("parts", T.DataType.fromDDL(f"array<struct<{_PART}>>"))])
    part_type = pa.list_(pa.struct([("bucket", pa.int32()), ("first", pa.int32()), ("sizes", pa.binary()),
                                    ("units", pa.binary()), ("learned", pa.binary())]))

    def row(number: int, own: list[tuple[pa.Array, int, bool]], seen: dict, lists: list[np.ndarray]) -> pa.RecordBatch:
        widths, places, times = (np.concatenate([np.zeros(0, np.int32), *x]) for x in lists)
        units = [w if isinstance(w, bytes) else w.encode() for w in seen]
        mark = np.fromiter((crc32(w[:len(w) - tail]) for w in units), np.int64, len(units))
        order = np.argsort(mark % buckets << 32 | mark, kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        places = rank[places]
        known = np.repeat([x[2] for x in own], widths)
        learned = np.bincount(places[known], times[known], len(units)).astype(np.int32)
        bucket = mark[order] % buckets
        borders = np.flatnonzero(np.diff(bucket, prepend=-1))
        parts = []
        for start, end in zip(borders, [*borders[1:], len(units)]):
            mine = [units[i] for i in order[start:end]]
            parts.append({"bucket": bucket[start], "first": start, "sizes": pack(np.array([*map(len, mine)], np.int32)),
                          "units": zstandard.compress(b"".join(mine), 1), "learned": pack(learned[start:end]) if counted else None})
        columns = [pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), x)
                   for x in (pa.concat_arrays([x[0] for x in own]), pa.array([x[1] for x in own], pa.int64()),
                             pa.array([x[2] for x in own], pa.bool_()))]
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), *columns, *(pa.array([pack(x)], pa.binary()) for x in (widths, places, times)),
             pa.array([parts], part_type)], names=schema.names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, number = splitter(), TaskContext.get().partitionId() << 32
        own, seen, lists, size = [], {}, [[], [], []], 0
        for batch in batches:
            for at, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                found = Counter(split(text))
                own.append((batch.column(0).slice(at, 1), len(text.encode()), batch.column(2)[at].as_py()))
                for column, values in zip(lists, ([len(found)], [seen.setdefault(w, len(seen)) for w in found], [*found.values()])):
                    column.append(np.array(values, np.int32))
                size += len(text)
                if size >= chars:
                    yield row(number, own, seen, lists)
                    number, own, seen, lists, size = number + 1, [], {}, [[], [], []], 0
        if own:
            yield row(number, own, seen, lists)

    return materialize(docs.mapInArrow(cut, schema), "word-slices")


def by_bucket(slices: DataFrame) -> DataFrame:
    """The packed words of all slices, those of one bucket next to each other."""
    parts = slices.select("slice_id", F.explode("parts").alias("part")).select("slice_id", "part.*")
    return parts.repartition("bucket").sortWithinPartitions("bucket")


class Bucket:
    """All words of one bucket: ``units`` once each, in bytes, and their ``counts`` in the corpus."""

    def __init__(self, rows: list[dict]) -> None:
        self.owners = [(row["slice_id"], row["first"]) for row in rows]
        sizes = [unpack(row["sizes"]) for row in rows]
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes), dtype=np.int64)])
        data = b"".join(zstandard.decompress(row["units"]) for row in rows)
        found = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        found = found.dictionary_encode()
        self.units, self.indices, self.ends = found.dictionary, np.asarray(found.indices), np.cumsum([*map(len, sizes)])
        self.counts = np.zeros(len(self.units), np.int64)
        if rows[0]["learned"] is not None:
            learned = np.concatenate([unpack(row["learned"]) for row in rows])
            self.counts = np.bincount(self.indices, learned, len(self.units)).astype(np.int64)


def read_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[Bucket]:
    """The buckets of a task that reads ``by_bucket``, one at a time."""
    rows: list[dict] = []
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            if rows and rows[0]["bucket"] != row["bucket"]:
                yield Bucket(rows)
                rows = []
            rows.append(row)
    if rows:
        yield Bucket(rows)


def sum_over_texts(slices: DataFrame, look_up: Callable[[pa.Array, np.ndarray], list[np.ndarray]], kinds: list[type],
                   add_up: Callable[..., list[np.ndarray]], sums: str) -> DataFrame:
    """One row per document: its key, n_bytes, learned, and the columns ``sums``, each the sum of a
    value over all words of the text.

    ``look_up`` takes the distinct words of a bucket and their corpus counts and gives arrays of the
    given ``kinds``.  These are sent to the slices, where ``add_up`` turns them into the values.
    """
    answer_type = T.StructType([T.StructField("slice_id", T.LongType()), T.StructField("first", T.IntegerType()),
                                *(T.StructField(f"value{i}", T.BinaryType()) for i in range(len(kinds)))])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in read_buckets(batches):
            values = [np.asarray(x).astype(kind)[bucket.indices] for x, kind in zip(look_up(bucket.units, bucket.counts), kinds)]
            packed = [[pack(x[a:b]) for a, b in zip([0, *bucket.ends], bucket.ends)] for x in values]
            owners = [pa.array([x[i] for x in bucket.owners], kind) for i, kind in enumerate((pa.int64(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([*owners, *(pa.array(x, pa.binary()) for x in packed)], names=answer_type.names)

    answers = by_bucket(slices).mapInArrow(answer, answer_type).groupBy("slice_id").agg(
        F.collect_list(F.struct(*answer_type.names[1:])).alias("answers"))
    schema = T.StructType([T.StructField("key", slices.schema["keys"].dataType.elementType), T.StructField("n_bytes", T.LongType()),
                           T.StructField("learned", T.BooleanType()), *T.DataType.fromDDL(sums)])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                columns = [column[at] for column in batch.columns]
                widths, places, times = (unpack(x.as_py()) for x in columns[3:6])
                answers = sorted(columns[6].as_py() or [], key=lambda x: x["first"])
                values = [np.concatenate([np.zeros(0, kind), *(unpack(x[f"value{i}"], kind) for x in answers)]) for i, kind in enumerate(kinds)]
                starts, full = np.cumsum(widths) - widths, widths > 0
                out = []
                for each in add_up(*values):
                    # Each text is summed on its own, so that a sum does not depend on the texts beside it.
                    out.append(np.zeros(len(widths), each.dtype))
                    if full.any():
                        out[-1][full] = np.add.reduceat(each[places] * times, starts[full])
                yield pa.RecordBatch.from_arrays([*(x.values for x in columns[:3]), *map(pa.array, out)], names=schema.names)

    return (slices.drop("parts").join(answers, "slice_id", "left")
            .select("keys", "sizes", "learned", "widths", "places", "times", "answers").mapInArrow(total, schema))
