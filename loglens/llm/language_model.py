"""A hierarchical Pitman-Yor language model of a corpus, and the scores that it gives to texts.

The model is a hierarchy of Chinese restaurants in which customers are words and each table serves
one word.  There is a restaurant for every context, the whole word before.  Contexts that end in the
same byte share a parent restaurant, and these share one without a context.  The first customer of a
table is a customer of the parent too, so contexts lend each other what they know: a rare word's
ending tells much about the language and the kind of word that follows.

A Gibbs sweep empties the tables of each word in turn and seats its customers again, given all the
others.  Everything about one word lies in one bucket.  Restaurants meet only in their totals.  Those
of the contexts are as many as there are words, so they are added up in shares, and each bucket gets
back those that it needs; the 257 of the parents are sent to all tasks.  Random draws depend on the
word, its context and the sweep alone, so no seats need be stored: a task that needs them draws them
again, also after an executor was lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm import textarrays as A
from loglens.llm.word_slices import pack, unpack
from loglens.plans.workspace import materialize
from loglens.sources.tables import read_table

SWEEPS = 4
#: Sweeps before the first one whose probabilities count.
SETTLING = 1
CONCENTRATION = 1.0
#: From this many customers of a dish on, a growing group is seated at once.
ONE_BY_ONE = 32
#: Bytes of text of a slice, which bounds the memory of a task.
SLICE_BYTES = 16 << 20
#: Least number of buckets of words, and of shares of contexts; both grow with the packed texts.
BUCKETS = 24
BUCKET_BYTES = 2 << 20
SHARE_BYTES = 64 << 20
#: Contexts of each level; those of the first depend on the corpus.
LEVELS = (0, 1 << 8, 1)


def word_names(texts: A.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Names of the words of all texts, each text with one more word, 0, at its end, and their number in each text.

    A name is a hash of the whole word, with the word's last byte as its own last byte.
    """
    names = texts.word_hash & ~np.uint64(0xFF) | texts.data[texts.ends - 1]
    return np.insert(names, texts.word_offsets[1:], 0), np.diff(texts.word_offsets) + 1


def words_in_context(places: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, the word before, index of each token among these) of the distinct pairs of some texts.

    ``places`` are the tokens as numbers below ``words``.  The end of a text stands before the next one,
    and that of the last before the first.
    """
    pairs, at = np.unique(places.astype(np.int64) * words + np.roll(places, 1), return_inverse=True)
    return *np.divmod(pairs, max(words, 1)), at


def seat(customers: np.ndarray, others: np.ndarray, base: np.ndarray, discount: float, names: np.ndarray) -> np.ndarray:
    """Tables of every dish after all its customers took a seat again, given all other dishes.

    ``others`` counts the tables of other dishes in its restaurant, ``base`` is the parent's
    probability of the dish.  Customers sit down one after another.  A table makes it less likely
    that those still to come join an old one, so the odds of opening it are lowered by that; the mean number of
    tables is then within a tenth of its exact conditional mean.  Past the first 32 customers a group of one in 32
    of those seated sits down at once, and opens its expected number of tables, rounded at random.
    """
    tables, seated, step = np.minimum(customers, 1).astype(float), 1, 0
    order = np.flatnonzero(customers > 1)
    order = order[np.argsort(-customers[order], kind="stable")]
    left, others, base, names, own = (x[order] for x in (customers, others, base, names, tables))
    descending, power = -left, discount * (1 - base)
    while len(left) and seated < left[0]:
        active = slice(int(np.searchsorted(descending, -seated)))
        group = max(1, seated // ONE_BY_ONE)
        middle = seated + (group / 2 if group > 1 else 0) - discount * own[active]
        new = (CONCENTRATION + discount * (others[active] + own[active])) * base[active]
        later = new / 6 - discount
        odds = new * ((middle + 1 + later) / np.maximum(left[active] - discount * own[active] + later, middle + 1 + later)) ** power[active]
        draw = (A.mix(names[active] + np.uint64(step)) >> np.uint64(11)) * 2.0**-53
        own[active] += np.floor(np.minimum(group, left[active] - seated) * odds / (odds + middle) + draw)
        seated, step = seated + group, step + 1
    tables[order] = own
    return tables


@dataclass(frozen=True)
class Totals:
    """Customers and tables of every restaurant of each level after a sweep, and a discount per level.

    A level without any restaurants has nobody seated yet.
    """

    customers: tuple[np.ndarray, ...] = tuple(np.zeros(n) for n in LEVELS)
    tables: tuple[np.ndarray, ...] = tuple(np.zeros(n) for n in LEVELS)
    discounts: tuple[float, ...] = (0.5,) * len(LEVELS)

    def of(self, level: int, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Customers and tables of the restaurants of some dishes."""
        return tuple(x[level][context] if len(x[level]) else np.zeros(len(context)) for x in (self.customers, self.tables))


class Dishes:
    """Some words with all their contexts: on each level, the dishes and their customers and tables.

    A dish of level 0 is a word after another; it belongs to one of level 1, the word after the last
    byte of that, and this to one of level 2, the word itself.  ``endings`` has the last byte of
    every context; without it, the low byte of a context's number is taken.
    """

    def __init__(self, names: np.ndarray, word: np.ndarray, context: np.ndarray, counts: np.ndarray,
                 endings: np.ndarray | None = None) -> None:
        ending = context & 0xFF if endings is None else endings[context].astype(np.int64)
        shorter, up = np.unique(word << 8 | ending, return_inverse=True)
        self.contexts = [context, shorter & 0xFF, np.zeros(len(names), np.int64)]
        self.parents = [up, shorter >> 8]
        # The contexts of a word are told apart by their rank, which no other word has a part in.
        ranks = np.arange(len(word)) - np.searchsorted(word, word)
        self.names = [A.mix(names[w] + A.mix(c.astype(np.uint64) << np.uint64(2) | np.uint64(level)))
                      for level, (w, c) in enumerate(zip((word, shorter >> 8, np.arange(len(names))), (ranks, *self.contexts[1:])))]
        self.customers = [counts, *(np.zeros(len(x), np.int64) for x in self.contexts[1:])]
        self.tables = [np.zeros(len(x)) for x in self.contexts]

    def probabilities(self, totals: Totals, base: float) -> list[np.ndarray]:
        """Predictive probability of every dish on each level."""
        out, parent = [np.zeros(0)] * len(LEVELS), np.full(len(self.contexts[-1]), base)
        for level in reversed(range(len(LEVELS))):
            context, discount = self.contexts[level], totals.discounts[level]
            many, tables = totals.of(level, context)
            own = self.customers[level] - discount * self.tables[level]
            out[level] = (own + (CONCENTRATION + discount * tables) * parent) / (CONCENTRATION + many)
            parent = out[level][self.parents[level - 1]] if level else parent
        return out

    def sweep(self, totals: Totals, base: float, number: int) -> None:
        """Seat all customers anew, those of the parents last."""
        known = self.probabilities(totals, base)
        for level in range(len(LEVELS)):
            parent = known[level + 1][self.parents[level]] if level < len(self.parents) else np.full(len(self.contexts[level]), base)
            others = np.maximum(totals.of(level, self.contexts[level])[1] - self.tables[level], 0)
            self.tables[level] = seat(self.customers[level], others, parent, totals.discounts[level],
                                      self.names[level] + np.uint64(number << 32))
            if level < len(self.parents):
                self.customers[level + 1] = np.bincount(self.parents[level], self.tables[level], len(self.contexts[level + 1])).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Numbers of tokens and of distinct words learned from, and the totals after every sweep but for those of the contexts."""

    tokens: int
    distinct: int
    sweeps: tuple[Totals, ...] = ()

    def states(self, dishes: Dishes, contexts: list[np.ndarray], more: int = 0) -> Iterator[tuple[int, Totals | None]]:
        """Put ``dishes`` through all sweeps so far, and ``more``; gives each sweep's number after it, and its totals if known.

        ``contexts`` has the customers of every context, and its tables after each sweep.
        """
        known = [replace(totals, customers=(contexts[0], *totals.customers[1:]), tables=(tables, *totals.tables[1:]))
                 for totals, tables in zip(self.sweeps, contexts[1:])]
        for number, totals in enumerate([Totals(), *known][: len(known) + more]):
            dishes.sweep(totals, 1 / (self.distinct + 1), number)
            yield number, known[number] if number < len(known) else None

    def log_probabilities(self, dishes: Dishes, contexts: list[np.ndarray]) -> np.ndarray:
        """log10 of the predictive probability of every word in its context, averaged over the settled sweeps."""
        found = [dishes.probabilities(totals, 1 / (self.distinct + 1))[0]
                 for number, totals in self.states(dishes, contexts) if number >= SETTLING]
        return np.log10(np.mean(found, axis=0))


def _shares(names: np.ndarray, shares: int) -> Iterator[tuple[int, int, int]]:
    """(share, start, end) of the sorted ``names`` of each share that has any."""
    share = (names >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(share.astype(np.int64), prepend=-1))
    return zip(share[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(names)])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _cut_slices(docs: DataFrame) -> DataFrame:
    """Slices of ``docs`` (key, text, learned): the names of their distinct words, and each text as places in these."""
    schema = T.StructType([
        T.StructField("slice_id", T.LongType()), T.StructField("keys", T.ArrayType(docs.schema[0].dataType)),
        *T.DataType.fromDDL("learned array<boolean>, widths binary, words binary, places binary")])

    def row(number: int, own: list[tuple]) -> pa.RecordBatch:
        keys, learned, names, widths = zip(*own)
        found = pa.array(np.concatenate(names)).dictionary_encode()
        words, ranks = np.unique(np.asarray(found.dictionary), return_inverse=True)
        places = ranks[np.asarray(found.indices)]
        lists = [pa.ListArray.from_arrays(pa.array([0, sum(map(len, x))], pa.int32()), pa.concat_arrays(x)) for x in (keys, learned)]
        packed = [pa.array([pack(x)], pa.binary()) for x in (np.concatenate(widths), words, places.astype(np.int32))]
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *lists, *packed], names=schema.names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, own, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for texts in A.blocks(batch.column(1), lower=True):
                own.append((*(batch.column(i).slice(texts.first, len(texts)) for i in (0, 2)), *word_names(texts)))
                size += len(texts.data)
                if size >= SLICE_BYTES:
                    yield row(number, own)
                    number, own, size = number + 1, [], 0
        if own:
            yield row(number, own)

    return materialize(docs.mapInArrow(cut, schema), "word-slices", by="slice_id")


def _corpus_dishes(slices: DataFrame) -> DataFrame:
    """One row per bucket: its words with their contexts and counts, and which of them each slice has."""
    size = slices.agg(F.sum(F.length("places"))).first()[0] or 0
    # With more text there are more buckets, not larger ones; the totals of the contexts take far less room.
    buckets, shares = BUCKETS + size // BUCKET_BYTES, BUCKETS + size // SHARE_BYTES
    part = T.DataType.fromDDL("bucket int, slice_id long, words binary, sizes binary, contexts binary, counts binary")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, places = unpack(row["words"], np.uint64), unpack(row["places"])
            word, before, at = words_in_context(places, len(words))
            counts = np.bincount(at, np.repeat(row["learned"], unpack(row["widths"], np.int64)), len(word)).astype(np.int32)
            sizes = np.bincount(word, minlength=len(words)).astype(np.int32)
            first = np.append(0, np.cumsum(sizes))
            out = []
            for bucket, start, end in _shares(words, buckets):
                mine = slice(first[start], first[end])
                out.append((bucket, row["slice_id"], *map(pack, (words[start:end], sizes[start:end], words[before[mine]], counts[mine]))))
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), (pa.int32(), pa.int64(), *[pa.binary()] * 4))],
                                             names=part.names)

    schema = ("bucket int, distinct long, tokens long, words binary, sizes binary, places binary, counts binary, endings binary, "
              "contexts array<struct<share int, names binary, sums binary>>, owners array<struct<slice_id long, places binary, words binary>>")
    kind = pa.schema([("bucket", pa.int32()), ("distinct", pa.int64()), ("tokens", pa.int64()),
                      *((x, pa.binary()) for x in ("words", "sizes", "places", "counts", "endings")),
                      ("contexts", pa.list_(pa.struct([("share", pa.int32()), ("names", pa.binary()), ("sums", pa.binary())]))),
                      ("owners", pa.list_(pa.struct([("slice_id", pa.int64()), ("places", pa.binary()), ("words", pa.binary())])))])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in groupby(_rows(batches), lambda row: row["bucket"]):
            rows = list(rows)
            sizes = [unpack(row["sizes"]) for row in rows]
            words, own = np.unique(np.concatenate([unpack(row["words"], np.uint64) for row in rows]), return_inverse=True)
            contexts, context = np.unique(np.concatenate([unpack(row["contexts"], np.uint64) for row in rows]), return_inverse=True)
            pairs, at = np.unique(np.repeat(own, np.concatenate(sizes)) * len(contexts) + context, return_inverse=True)
            word, context = np.divmod(pairs, len(contexts))
            counts = np.bincount(at, np.concatenate([unpack(row["counts"]) for row in rows]), len(pairs)).astype(np.int64)
            sums = np.bincount(context, counts, len(contexts)).astype(np.int64)
            ends = np.cumsum([(len(x), x.sum()) for x in sizes], axis=0)
            # The places of a slice ascend, and their steps take less room.
            owners = [{"slice_id": row["slice_id"], "places": pack(np.diff(at[b - x.sum():b], prepend=0).astype(np.int32)),
                       "words": pack(np.diff(own[a - len(x):a], prepend=0).astype(np.int32))} for row, x, (a, b) in zip(rows, sizes, ends)]
            yield pa.RecordBatch.from_pylist([{
                "bucket": bucket, "distinct": int((np.bincount(word, counts) > 0).sum()), "tokens": int(counts.sum()), "words": pack(words),
                "sizes": pack(np.bincount(word).astype(np.int32)), "places": pack(context.astype(np.int32)), "counts": pack(counts),
                "endings": pack(contexts.astype(np.uint8)), "owners": owners,
                "contexts": [{"share": share, "names": pack(contexts[a:b]), "sums": pack(sums[a:b])} for share, a, b in _shares(contexts, shares)],
            }], kind)

    dealt = slices.mapInArrow(deal, part).repartition("bucket").sortWithinPartitions("bucket")
    return materialize(dealt.mapInArrow(merge, schema), "corpus-words", by="bucket")


def _read_dishes(row: dict) -> tuple[Dishes, list[np.ndarray], list[tuple[int, int]]]:
    """The dishes of a bucket, the totals of their contexts (customers, and tables after each sweep), and (share, size) of these."""
    names, sizes = unpack(row["words"], np.uint64), unpack(row["sizes"])
    known = [(x["number"], x["share"], unpack(x["totals"], np.int64)) for x in row["known"]]
    known.sort(key=lambda x: x[:2])
    totals = [np.concatenate([x[2] for x in found]) for _, found in groupby(known, lambda x: x[0])]
    return (Dishes(names, np.repeat(np.arange(len(names)), sizes), unpack(row["places"]).astype(np.int64),
                   unpack(row["counts"], np.int64), unpack(row["endings"], np.uint8)),
            totals, [(share, len(x)) for number, share, x in known if not number])


def _link_contexts(dishes: DataFrame) -> DataFrame:
    """One row per share of the contexts: which of them each bucket has."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            names = [unpack(x["names"], np.uint64) for x in row["found"]]
            _, places = np.unique(np.concatenate(names), return_inverse=True)
            parts = np.split(places, np.cumsum([*map(len, names)])[:-1])
            links = [{"bucket": x["bucket"], "places": pack(np.diff(part, prepend=0).astype(np.int32))} for x, part in zip(row["found"], parts)]
            yield pa.RecordBatch.from_arrays([pa.array([row["share"]], pa.int32()), pa.array(
                [links], pa.list_(pa.struct([("bucket", pa.int32()), ("places", pa.binary())])))], names=["share", "links"])

    found = dishes.select("bucket", F.explode("contexts").alias("x")).groupBy("x.share").agg(
        F.collect_list(F.struct("bucket", "x.names")).alias("found"))
    return materialize(found.mapInArrow(link, "share int, links array<struct<bucket int, places binary>>"), "context-links", by="share")


def _add_contexts(sums: DataFrame, links: DataFrame, number: int) -> DataFrame:
    """Add up the ``sums`` of the contexts of all buckets, and give each bucket the totals of its own contexts."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            places = {x["bucket"]: np.cumsum(unpack(x["places"])) for x in row["links"]}
            total = np.zeros(1 + max(int(x[-1]) for x in places.values()), np.int64)
            for x in row["found"]:
                # A bucket has each context once.
                total[places[x["bucket"]]] += unpack(x["sums"], np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*places], pa.int32()), pa.array([number] * len(places), pa.int32()), pa.array([row["share"]] * len(places), pa.int32()),
                 pa.array([pack(total[x]) for x in places.values()], pa.binary())], names=["bucket", "number", "share", "totals"])

    found = sums.select("bucket", F.explode("contexts").alias("x")).groupBy("x.share").agg(
        F.collect_list(F.struct("bucket", "x.sums")).alias("found"))
    return materialize(links.join(found, "share").mapInArrow(add, "bucket int, number int, share int, totals binary"), "context-totals")


def _with_totals(dishes: DataFrame, known: list[DataFrame]) -> DataFrame:
    """The dishes of every bucket with all totals of their contexts so far."""
    totals = reduce(DataFrame.union, known).groupBy("bucket").agg(F.collect_list(F.struct("number", "share", "totals")).alias("known"))
    return dishes.join(totals, "bucket")


def _sweep(dishes: DataFrame, model: LanguageModel) -> tuple[DataFrame, Totals]:
    """Tables of the contexts of each bucket after one more sweep, and the totals of their parents."""
    context = pa.list_(pa.struct([("share", pa.int32()), ("sums", pa.binary())]))
    parent = pa.list_(pa.struct([("level", pa.int64()), ("context", pa.int64()), ("customers", pa.float64()), ("tables", pa.float64())]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own, totals, shares = _read_dishes(row)
            for _ in model.states(own, totals, more=1):
                pass
            tables = np.bincount(own.contexts[0], own.tables[0], len(totals[0])).astype(np.int64)
            parts = np.split(tables, np.cumsum([size for _, size in shares])[:-1])
            parents = []
            for level, size in enumerate(LEVELS):
                if level:
                    sums = [np.bincount(own.contexts[level], x[level], size) for x in (own.customers, own.tables)]
                    parents += [(level, at, sums[0][at], sums[1][at]) for at in np.flatnonzero(sums[0]).tolist()]
                # Context -1 holds how many dishes have one customer, and two.
                parents.append((level, -1, *(float((own.customers[level] == n).sum()) for n in (1, 2))))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["bucket"]], pa.int32()),
                 pa.array([[{"share": share, "sums": pack(x)} for (share, _), x in zip(shares, parts)]], context),
                 pa.array([[dict(zip(("level", "context", "customers", "tables"), x)) for x in parents]], parent)],
                names=["bucket", "contexts", "parents"])

    schema = ("bucket int, contexts array<struct<share int, sums binary>>, "
              "parents array<struct<level long, context long, customers double, tables double>>")
    swept = materialize(dishes.mapInArrow(count, schema), "sweep")
    found = (swept.select(F.explode("parents").alias("x")).groupBy("x.level", "x.context")
             .agg(F.sum("x.customers"), F.sum("x.tables")).toArrow())
    level, at, *sums = (np.asarray(x.combine_chunks()) for x in found.columns)
    customers, tables = ([np.zeros(n) for n in LEVELS] for _ in range(2))
    discounts = [0.5] * len(LEVELS)
    for k in range(len(LEVELS)):
        here = (level == k) & (at >= 0)
        customers[k][at[here]], tables[k][at[here]] = (x[here] for x in sums)
        once, twice = (float(x[(level == k) & (at < 0)].sum()) for x in sums)
        # The usual estimate from the dishes with one customer and with two.
        discounts[k] = min(max(once / (once + 2 * twice), 0.05), 0.95) if once else 0.5
    return swept, Totals(tuple(customers), tuple(tables), tuple(discounts))


def fit_language_model(dishes: DataFrame) -> tuple[LanguageModel, list[DataFrame]]:
    """Sample the model of the words of ``dishes``; also gives the totals of the contexts, for every bucket its own."""
    distinct, tokens = dishes.agg(F.sum("distinct"), F.sum("tokens")).first()
    model, links = LanguageModel(tokens or 0, distinct or 0), _link_contexts(dishes)
    known = [_add_contexts(dishes, links, 0)]
    for number in range(1, SWEEPS + 1):
        swept, totals = _sweep(_with_totals(dishes.drop("contexts", "owners"), known), model)
        known.append(_add_contexts(swept, links, number))
        model = replace(model, sweeps=(*model.sweeps, totals))
    return model, known


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text of ``docs`` by a model of the texts of those rows where ``learn`` holds.

    Returns ``key``, learned, n_tokens (words and one end), n_known (tokens that were learned from),
    train_tokens (all that were), base_score and score.  Both scores are log10 probabilities of the
    whole text, with all unknown words as one: ``base_score`` by word counts alone, each raised by a half,
    ``score`` by the model.  A NULL text is empty and has an end only; a NULL ``learn`` counts as
    false.  Repeated and NULL keys keep their rows, and other columns are ignored.
    """
    slices = _cut_slices(docs.select(key, text, F.coalesce(learn, F.lit(False)).alias("learned")))
    dishes = _corpus_dishes(slices)
    model, known = fit_language_model(dishes)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            own, totals, _ = _read_dishes(row)
            scores = model.log_probabilities(own, totals).astype(np.float32)
            counts = np.bincount(np.repeat(np.arange(len(own.names[2])), unpack(row["sizes"])), own.customers[0]).astype(np.int64)
            packed = [[pack(values[np.cumsum(unpack(x[places]))]) for x in row["owners"]]
                      for values, places in ((scores, "places"), (counts, "words"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x["slice_id"] for x in row["owners"]], pa.int64()), pa.array([row["bucket"]] * len(row["owners"]), pa.int32()),
                 *(pa.array(x, pa.binary()) for x in packed)], names=["slice_id", "bucket", "scores", "counts"])

    answers = _with_totals(dishes.drop("contexts"), known).mapInArrow(
        answer, "slice_id long, bucket int, scores binary, counts binary").groupBy("slice_id").agg(
        F.collect_list(F.struct("bucket", "scores", "counts")).alias("answers"))
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), *T.DataType.fromDDL(
        "learned boolean, n_tokens long, n_known long, base_score double, score double")])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                keys, learned, *columns = (column[at] for column in batch.columns)
                widths, places, found = unpack(columns[0].as_py(), np.int64), unpack(columns[1].as_py()), columns[2].as_py()
                found.sort(key=lambda x: x["bucket"])
                scores, counts = (np.concatenate([unpack(x[name], kind) for x in found]) for name, kind in (("scores", np.float32), ("counts", np.int64)))
                base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
                values = (counts > 0).astype(np.int64)[places], base[places], scores.astype(float)[words_in_context(places, len(counts))[2]]
                # Each text is summed on its own, so that a sum does not depend on the texts beside it.
                sums = [np.add.reduceat(x, np.cumsum(widths) - widths) for x in values]
                yield pa.RecordBatch.from_arrays([keys.values, learned.values, *map(pa.array, (widths, *sums))], names=schema.names)

    scores = slices.join(answers, "slice_id").select("keys", "learned", "widths", "places", "answers").mapInArrow(total, schema)
    return scores.select(F.col("key").alias(key), "learned", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def perplexity(scores: DataFrame, score: str = "score") -> float | None:
    """10 to the mean negative log10 probability of a token; None without texts."""
    return scores.select(F.pow(F.lit(10.0), -F.sum(score) / F.sum("n_tokens"))).first()[0]


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document scored by a model of four fifths of them, dealt by the checksum of their ids."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_texts(read_table(spark, root, "documents"), ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
