"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its word shingles.  Its signature has a fixed number of slots of 16 bits,
each the low bits of a minimum hash of the set, and two documents differ in a slot about as often
as their sets are dissimilar.  The signature is split into chunks.  By the pigeonhole principle, of
two signatures that differ in fewer than ``2 * chunks`` slots some chunk differs in at most one, so
each chunk is indexed once for every place where that one error may be.  Documents that meet in the
index are candidates, and links are confirmed on the full sets.

A group of near copies would meet in all pairs.  So each document is first compared with the
one it meets that meets most others, confirmed links are contracted to components, and only documents of
different components that still share an index entry are compared in pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm import textarrays as A
from loglens.llm.components import connected_components
from loglens.llm.names import free_name
from loglens.plans.workspace import materialize
from loglens.sources.tables import read_table

CHUNK_SLOTS = 6
MISSED = 1e-5
STAR_ROUNDS = 2
RARE = 16
PARITY_WORDS = 8


def chunks_for(similarity: float) -> int:
    """Chunks needed so that a pair at the threshold meets in the index but for odds of 1e-5."""
    meets = similarity**CHUNK_SLOTS + CHUNK_SLOTS * (1 - similarity) * similarity ** (CHUNK_SLOTS - 1)
    return math.ceil(math.log(MISSED) / math.log(1 - meets))


def shingle_sets(texts: A.Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct shingles, ordered by both; a shorter text is one shingle."""
    count = np.diff(texts.word_offsets)
    hashes = A.window_hash(texts.word_hash, words)
    owner = texts.word_text[: len(hashes)]
    whole = owner == texts.word_text[words - 1: words - 1 + len(hashes)]
    hashes, owner = hashes[whole], owner[whole]
    for size in range(1, words):
        short = np.flatnonzero(count == size)
        if len(short):
            first = texts.word_offsets[short]
            value = texts.word_hash[first]
            for k in range(1, size):
                value = A.pair_hash(value, texts.word_hash[first + k])
            hashes, owner = np.append(hashes, value), np.append(owner, short)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], hashes[new]


def index_keys(hashes: np.ndarray, heads: np.ndarray, chunks: int) -> np.ndarray:
    """Index entries of each set, one row per set: every chunk with each of its slots left out."""
    slots = []
    for k in range(chunks * CHUNK_SLOTS):
        factor = np.uint64(int(A.mix(np.array([k + 1], np.uint64))[0]) | 1)
        slots.append(A.mix(np.minimum.reduceat(A.mix(hashes) * factor, heads)) & np.uint64(0xFFFF))
    keys = []
    for chunk in range(chunks):
        own = slots[chunk * CHUNK_SLOTS: (chunk + 1) * CHUNK_SLOTS]
        for gap in range(CHUNK_SLOTS):
            key = np.full(len(heads), chunk * CHUNK_SLOTS + gap, np.uint64)
            for slot in own[:gap] + own[gap + 1:]:
                key = A.pair_hash(key, slot)
            keys.append(key)
    return np.stack(keys, 1).view(np.int64)


def parities(owner: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """For each set, whether an odd number of its shingles falls on each of 512 bits, as 8 longs.

    Where two sets differ in a bit, some shingle is in only one of them.
    """
    bit = A.mix(hashes) % np.uint64(64 * PARITY_WORDS)
    found = np.zeros(texts * PARITY_WORDS, np.uint64)
    place = owner.astype(np.int64) * PARITY_WORDS + (bit >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(found, place, np.uint64(1) << (bit & np.uint64(63)))
    return found.view(np.int64)


def _profiles(docs: DataFrame, words: int, chunks: int) -> DataFrame:
    """row, key, n_shingles, node (a digest of the set; NULL if empty) and index entries."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in A.blocks(batch.column(2), lower=True):
                owner, hashes = shingle_sets(texts, words)
                size = np.bincount(owner, minlength=len(texts))
                full = size > 0
                heads = (np.cumsum(size) - size)[full]
                node, keys = np.zeros(len(texts), np.int64), np.zeros((0, 1), np.int64)
                if len(heads):
                    node[full] = A.mix(np.add.reduceat(A.mix(hashes), heads)).view(np.int64)
                    keys = index_keys(hashes, heads, chunks)
                offsets = np.concatenate([[0], np.cumsum(full) * keys.shape[1]])
                part = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(size, pa.int64()), pa.array(node, mask=~full),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.ravel()))],
                    names=["row", "key", "n_shingles", "node", "entries"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(profile, f"row long, key {kind}, n_shingles long, node long, entries array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """node, its full set of shingle hashes and their parities."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in A.blocks(batch.column(1), lower=True):
                owner, hashes = shingle_sets(texts, words)
                offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * PARITY_WORDS, pa.int32()),
                                              pa.array(parities(owner, hashes, len(texts))))],
                    names=["node", "shingles", "parity"])

    return docs.mapInArrow(gather, "node long, shingles array<long>, parity array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose full sets are similar enough."""
    left, right = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "uv")
    shared = F.size(F.array_intersect("u_set", "v_set"))
    return pairs.join(left, "u").join(right, "v").where(
        shared * 100 >= (F.size("u_set") + F.size("v_set") - shared) * percent).select("u", "v")


def _stars(placed: DataFrame) -> DataFrame:
    """Pairs (u, v) of each node with the weightiest node of another part that it meets."""
    centre = placed.groupBy("entry").agg(F.max(F.struct("weight", "node", "part")).alias("centre"))
    return (placed.join(centre, "entry").where(F.col("part") != F.col("centre.part"))
            .groupBy(F.col("node").alias("u")).agg(F.max("centre")["node"].alias("v")))


def _possible(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) across components that can still be linked, for (entry, node, part).

    Two linked sets share a shingle among the first of each, in an order that puts rare shingles
    first and leaves out as many as a linked set must share.  Either one such shingle is rare, so
    that few pairs share it, or all that the two share is frequent.  Then neither may have fewer
    frequent shingles than a link needs, and their parities may differ in no more bits than linked
    sets have shingles apart, which rules out copies that each differ in their own way.  Such a
    pair is made at the least entry that both have, however many they share.
    """
    parts = placed.select("node", "part").distinct()
    here = sets.join(parts, "node").select("node", "part", F.explode("shingles").alias("shingle"))
    often = here.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    own = Window.partitionBy("node")
    here = materialize(here.join(often, "shingle", "left").select(
        "node", "part", "shingle", "times", F.count("*").over(own).alias("size"),
        F.row_number().over(own.orderBy(F.coalesce("times", F.lit(1)), "shingle")).alias("rank")), "near-duplicate-shingles")
    rare = here.where((F.col("times") <= RARE) & (F.col("rank") * 100 <= F.col("size") * (100 - percent) + 100))

    def two(rows: DataFrame, on: str, *more: str) -> DataFrame:
        sides = [rows.select(on, *(F.col(x).alias(f"{x}_{k}") for x in ("node", "part", "size", *more))) for k in "uv"]
        alike = [F.col(f"size_{a}") * 100 >= F.col(f"size_{b}") * percent for a, b in ("uv", "vu")]
        return sides[0].join(sides[1], on).where((F.col("part_u") < F.col("part_v")) & alike[0] & alike[1])

    frequent = here.groupBy("node").agg(F.first("size").alias("size"), F.count_if(F.col("times") > RARE).alias("frequent"))
    able = F.col("frequent") * 100 >= F.col("size") * percent
    both = F.col("size_u") + F.col("size_v")
    apart = sum(F.bit_count(F.col("parity_u")[k].bitwiseXOR(F.col("parity_v")[k])) for k in range(PARITY_WORDS))
    entries = placed.groupBy("node").agg(F.collect_list("entry").alias("entries"))
    able_nodes = frequent.where(able).join(sets.select("node", "parity"), "node").join(entries, "node")
    shared = two(placed.join(able_nodes, "node"), "entry", "frequent", "parity", "entries").where(
        (F.least("frequent_u", "frequent_v") * (100 + percent) >= both * percent)
        & (apart * (100 + percent) <= both * (100 - percent))
        & (F.array_min(F.array_intersect("entries_u", "entries_v")) == F.col("entry")))
    pairs = [x.select(F.col("node_u").alias("u"), F.col("node_v").alias("v")) for x in (two(rare, "shingle"), shared)]
    return pairs[0].union(pairs[1]).distinct()


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """row, key, n_shingles and part (NULL for an empty set) of every row of ``docs`` (row, key, text)."""
    profiles = materialize(_profiles(docs, words, chunks_for(percent / 100)), "near-duplicate-profiles")
    entries = profiles.select(F.explode("entries").alias("entry"), "node")
    shared = entries.groupBy("entry").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    meets = materialize(entries.join(shared.select("entry", "least"), "entry").distinct(), "near-duplicate-index")

    wanted = meets.select("node").distinct()
    rows = profiles.select("node", "row").join(wanted, "node").groupBy("node").agg(F.min("row").alias("row"))
    found = docs.select("row", "text").join(rows, "row").select("node", "text")
    sets = materialize(_sets(found, words).dropDuplicates(["node"]), "near-duplicate-sets")

    # The text that copies were made from meets most others, so it links most of its group at once.
    weight = meets.join(meets.groupBy("entry").agg(F.count("*").alias("size")), "entry").groupBy("node").agg(F.sum("size").alias("weight"))
    meets = materialize(meets.join(weight, "node").select("entry", "node", "weight"), "near-duplicate-index")
    links, placed = None, meets.withColumn("part", F.col("node"))
    for _ in range(STAR_ROUNDS):
        found = _linked(_stars(placed), sets, percent)
        links = materialize(found if links is None else links.union(found), "near-duplicate-links")
        labels = connected_components(links)
        placed = meets.join(labels, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component")
        # Entries within one component are settled.
        mixed = placed.groupBy("entry").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b").select("entry")
        placed = materialize(placed.join(mixed, "entry"), "near-duplicate-rest")
    rest = _possible(placed, sets, percent)
    more = _linked(rest, sets, percent)
    labels = connected_components(links.union(more))

    return (profiles.join(labels, "node", "left")
            .select("row", "key", "n_shingles", F.coalesce("component", "node").alias("part")))


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          words: int = 3, percent: int = 85) -> DataFrame:
    """Return ``key``, n_shingles, component_id and kept for every row of ``docs``.

    Words are runs without ASCII white space, A-Z in lower case.  Texts are linked if the shared
    part of their shingle sets is at least ``percent`` of the union; ``component_id`` is the
    smallest key reachable over links, and ``kept`` marks the rows that have it.  A text without
    words, or NULL, has an empty set and no links.  Rows with NULL or repeated keys stay; a NULL
    key is never the smallest, and a group of NULL keys alone has a NULL component and is kept.
    """
    docs = docs.select(F.xxhash64(key, text).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    placed = _grouped(docs, words, percent)
    least = placed.where("part is not null").groupBy("part").agg(F.min("key").alias("least"))
    component = F.when(F.col("part").isNull(), F.col("key")).otherwise(F.col("least"))
    return placed.join(least, "part", "left").select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id"),
        F.col("key").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the smallest key.

    Groups are those of ``group_near_duplicates``.  Texts without words all stay.
    """
    row, kept, copy = F.xxhash64(key, text), free_name(docs, "kept_row"), free_name(docs, "copy_number")
    placed = _grouped(docs.select(row.alias("row"), F.col(key).alias("key"), F.col(text).alias("text")), words, percent)
    order = F.struct(F.col("key").isNull().alias("unnamed"), "key", "row")
    best = placed.where("part is not null").groupBy("part").agg(F.min(order)["row"].alias(kept))
    stay = best.select(kept).union(placed.where("part is null").select("row").distinct())
    number = F.row_number().over(Window.partitionBy(kept).orderBy(kept))
    found = docs.withColumn(copy, row).join(stay, F.col(copy) == F.col(kept)).withColumn(copy, number)
    return found.where((F.col(copy) == 1) | ~F.coalesce(F.col(text), F.lit("")).rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents by their three-word shingles, at a similarity of 0.85."""
    return group_near_duplicates(read_table(spark, root, "documents"))
