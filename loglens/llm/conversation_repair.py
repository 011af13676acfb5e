"""Cheapest repair of conversations into well-formed turns, by tables over blocks of turns.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  While the turns of a conversation are read, all that matters is the least cost of
being at each of four places of that pattern.  Less their minimum, these four costs take few
different values, so one table tells for every such vector and every block of four turns which vector
follows and how much the cost grows (the method of the Four Russians).  A conversation is then
judged block by block.  To tell the edits too, its blocks are expanded from the last to the
first, which marks every place on some cheapest way.  Of these ways the one with the least edits in
letter order is taken, so that equal costs never leave a choice.

Planning needs one byte a turn; the texts only pass through Spark's joins and sorts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.plans.workspace import materialize

BLOCK = 4
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Places in the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
NEVER = 1 << 20
#: What may stand at each place next, and where that leads.
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
#: Kinds of turns: a role initial, twice (whole, then truncated), and last a turn that must go.
INITIALS = "sua?"
MUST_GO = 2 * len(INITIALS)
KINDS = MUST_GO + 1

_WORD = r"[^\x20\x09-\x0D]"


def _edits(kind: int, place: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next place) of all that can be done with a turn of this kind at this place."""
    yield "D", DELETE, place
    if kind != MUST_GO:
        initial, extra = INITIALS[kind % len(INITIALS)], TRUNCATED * (kind >= len(INITIALS))
        wanted, after = NEXT[place]
        if initial == wanted:
            yield "K", extra, after
        elif initial == "s" and place == START:
            yield "K", extra, SYSTEM
        yield "R", REROLE + extra, after


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs after any turns were inserted; places that can't be on a cheapest way get no cost."""
    costs = list(costs)
    for place in (START, SYSTEM, USER, ASSISTANT, USER):
        after = NEXT[place][1]
        costs[after] = min(costs[after], costs[place] + INSERT)
    # After an assistant turn all can follow that can after a system turn, or at the start but for a
    # system turn, which may be deleted.
    costs[SYSTEM] = costs[SYSTEM] if costs[SYSTEM] <= costs[ASSISTANT] else NEVER
    costs[START] = costs[START] if costs[START] <= costs[ASSISTANT] + DELETE else NEVER
    return tuple(costs)


class BlockTables:
    """All normalised cost vectors, what each turn makes of them, and what each block of turns does."""

    def __init__(self) -> None:
        first = _with_inserts([0, NEVER, NEVER, NEVER])
        self.vectors, follow, grow = [first], [], []
        known = {first: 0}
        for vector in self.vectors:  # grows while it is read
            steps = []
            for kind in range(KINDS):
                costs = [NEVER] * len(NEXT)
                for place, cost in enumerate(vector):
                    for _, more, after in _edits(kind, place):
                        costs[after] = min(costs[after], cost + more)
                least = min(costs)
                found = _with_inserts([min(c - least, NEVER) for c in costs])
                if found not in known:
                    known[found] = len(self.vectors)
                    self.vectors.append(found)
                steps.append((known[found], least))
            follow.append([x for x, _ in steps])
            grow.append([x for _, x in steps])
        self.follow, self.grow = np.array(follow), np.array(grow)
        block, cost = self.follow, self.grow
        for _ in range(BLOCK - 1):
            cost = (cost[:, :, None] + self.grow[block]).reshape(len(self.vectors), -1)
            block = self.follow[block].reshape(len(self.vectors), -1)
        self.block_follow, self.block_grow = block.tolist(), cost.tolist()
        self.follow, self.grow = self.follow.tolist(), self.grow.tolist()

    @lru_cache(maxsize=None)
    def cheapest_before(self, vector: int, kind: int, good: int) -> int:
        """The places before a turn, as bits, from which a cheapest way leads to the ``good`` places after it."""
        here, after = self.vectors[vector], self.vectors[self.follow[vector][kind]]
        return self._with_insert_sources(here, sum(1 << place for place in range(len(NEXT)) if any(
            good >> to & 1 and here[place] + cost == after[to] + self.grow[vector][kind] for _, cost, to in _edits(kind, place))))

    @lru_cache(maxsize=None)
    def cheapest_end(self, vector: int) -> tuple[int, int]:
        """The least cost of ending after this vector, and the places on a cheapest way."""
        costs = self.vectors[vector]
        least = min(costs[x] for x in ENDS)
        return least, self._with_insert_sources(costs, sum(1 << x for x in ENDS if costs[x] == least))

    @staticmethod
    def _with_insert_sources(costs: tuple[int, ...], good: int) -> int:
        for _ in NEXT:
            good |= sum(1 << place for place, (_, after) in NEXT.items() if good >> after & 1 and costs[place] + INSERT == costs[after])
        return good

    @lru_cache(maxsize=None)
    def first_edits(self, vector: int, kind: int | None, place: int, here: int, good: int) -> tuple[str, int]:
        """The least edits in letter order at this place, up to that of the next turn (None: the end),
        on a cheapest way; and the place they lead to.

        Inserts are written I; each adds what the pattern wants next.
        """
        costs, done = self.vectors[vector], ""
        while True:
            after = self.vectors[self.follow[vector][kind]] if kind is not None else ()
            choices = [] if kind is None else [
                (edit, to) for edit, cost, to in _edits(kind, place)
                if good >> to & 1 and costs[place] + cost == after[to] + self.grow[vector][kind]]
            to = NEXT[place][1]
            if here >> to & 1 and costs[place] + INSERT == costs[to]:
                choices.append(("I", to))
            if kind is None and not choices:
                return done, place
            edit, place = min(choices)
            done += edit
            if edit != "I":
                return done, place

    def plan(self, kinds: bytes) -> tuple[int, list[str]]:
        """The cost of the cheapest repair, and its edits up to each turn, then those after the last."""
        whole = len(kinds) - len(kinds) % BLOCK
        vector, cost, starts = 0, 0, []
        for at in range(0, whole, BLOCK):
            starts.append(vector)
            a, b, c, d = kinds[at: at + BLOCK]
            number = ((a * KINDS + b) * KINDS + c) * KINDS + d
            cost += self.block_grow[vector][number]
            vector = self.block_follow[vector][number]
        starts.append(vector)
        for kind in kinds[whole:]:
            cost += self.grow[vector][kind]
            vector = self.follow[vector][kind]
        more, good = self.cheapest_end(vector)
        # Expand the blocks backward: the vector before each turn, and the places on a cheapest way.
        vectors, places = [0] * len(kinds) + [vector], [0] * len(kinds) + [good]
        for number in range(len(starts) - 1, -1, -1):
            own = range(number * BLOCK, min((number + 1) * BLOCK, len(kinds)))
            vector = starts[number]
            for at in own:
                vectors[at] = vector
                vector = self.follow[vector][kinds[at]]
            for at in reversed(own):
                places[at] = self.cheapest_before(vectors[at], kinds[at], places[at + 1])
        place, edits = START, []
        for at, kind in enumerate(kinds):
            done, place = self.first_edits(vectors[at], kind, place, places[at], places[at + 1])
            edits.append(done)
        return cost + more, [*edits, self.first_edits(vectors[-1], None, place, places[-1], 0)[0]]


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    return BlockTables()


def _initial(role: str) -> Column:
    return F.substring(role, 1, 1)


def judge_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) in order: each with its ``place`` from 1, its first ``fault``
    (blank, duplicate, truncated or NULL), and whether it is ``illegal`` after the turn before."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    last = F.substring(F.rtrim(F.translate("text", "\t\n\v\f\r", "     ")), -1, 1)
    fault = (F.when(~F.col("text").rlike(_WORD), "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    before = F.lag(_initial("role")).over(order)
    return (turns.select("conv_id", "turn", *(F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text")))
            .select("*", F.row_number().over(order).alias("place"),
                    (before.isNotNull() & ~F.concat(before, _initial("role")).isin("su", "ua", "au")).alias("illegal"),
                    (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"))
            .withColumn("fault", fault))


def sorted_groups(batches: Iterator[pa.RecordBatch], key: int = 0) -> Iterator[tuple[object, pa.RecordBatch, bool]]:
    """Runs of rows with one key of sorted batches, and whether each begins a new key."""
    last = None
    for batch in batches:
        column = batch.column(key)
        keys = column.to_pylist()
        start = 0
        for at in range(1, batch.num_rows + 1):
            if at == batch.num_rows or keys[at] != keys[start]:
                yield keys[start], batch.slice(start, at - start), last is None or last != (keys[start],)
                last, start = (keys[start],), at


def plan_edits(judged: DataFrame) -> DataFrame:
    """conv_id, step (from 1), edit, place (of the turn; NULL for an insert) and cost of the cheapest repair."""
    kinds = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).otherwise(
        F.when(F.instr(F.lit(INITIALS[:-1]), _initial("role")) * F.length(_initial("role")) > 0, F.instr(F.lit(INITIALS[:-1]), _initial("role")) - 1)
        .otherwise(len(INITIALS) - 1) + F.when(F.col("fault") == "truncated", len(INITIALS)).otherwise(0))
    kind_of_id = judged.schema["conv_id"].dataType.simpleString()
    narrow = judged.select("conv_id", "place", kinds.cast("tinyint").alias("kind")).repartition("conv_id").sortWithinPartitions("conv_id", "place")

    def plan(conv_id: object, kinds: bytearray, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        _, edits = block_tables().plan(bytes(kinds))
        letters = "".join(edits)
        places = [p for at, own in enumerate(edits, 1) for p in [None] * (len(own) - (at <= len(kinds))) + [at] * (at <= len(kinds))]
        costs = [{"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[e] + (
            TRUNCATED if e in "KR" and kinds[p - 1] >= len(INITIALS) else 0) for e, p in zip(letters, places)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([conv_id] * len(letters), id_type), pa.array(range(1, len(letters) + 1), pa.int32()), pa.array(list(letters), pa.string()),
             pa.array(places, pa.int32()), pa.array(costs, pa.int64())], names=["conv_id", "step", "edit", "place", "cost"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, kinds, id_type = None, bytearray(), None
        for conv_id, rows, new in sorted_groups(batches):
            if new and kinds:
                yield from plan(now, kinds, id_type)
                kinds = bytearray()
            now, id_type = conv_id, rows.column(0).type
            kinds += np.asarray(rows.column(2)).astype(np.uint8).tobytes()
        if kinds:
            yield from plan(now, kinds, id_type)

    return narrow.mapInArrow(read, f"conv_id {kind_of_id}, step int, edit string, place int, cost long")


def repaired_turns(judged: DataFrame) -> DataFrame:
    """Every edit of the cheapest repairs in order: conv_id, step, edit, cost, and the role and text that stand
    there afterwards (NULL for a deleted turn)."""
    steps = plan_edits(judged)
    own = judged.select("conv_id", "place", "role", "text")
    placed = steps.join(own, ["conv_id", "place"], "left").withColumn("stands", F.col("edit") != "D")
    # The pattern alternates, so the place among the turns that stand tells the role of a new one.
    first = F.first(F.when(F.col("stands"), F.when(F.col("edit") == "K", _initial("role")).otherwise("u")), ignorenulls=True)
    order = Window.partitionBy("conv_id").orderBy("step")
    number = F.count_if("stands").over(order) + F.when(first.over(order) == "s", 1).otherwise(0)
    wanted = F.when(number % 2 == 1, "user").otherwise("assistant")
    return placed.select(
        "conv_id", "step", "edit", "cost",
        F.when(F.col("edit") == "K", F.col("role")).when(F.col("stands"), wanted).alias("role"),
        F.when(F.col("edit") == "I", "").when(F.col("stands"), F.col("text")).alias("text"))


def _digests(repaired: DataFrame) -> DataFrame:
    """conv_id, cost, audit (all edits) and repaired_sha256, reading each conversation in order without holding its texts."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "step")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, costs, audits, digest, hashes, id_type = [], [], [], None, [], None

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), pa.array(costs, pa.int64()), pa.array(["".join(x) for x in audits], pa.string()),
                 pa.array([x.hexdigest() for x in hashes], pa.string())], names=["conv_id", "cost", "audit", "repaired_sha256"])

        for conv_id, part, new in sorted_groups(batches):
            if new:
                if len(ids) >= 10_000:
                    yield rows()
                    ids, costs, audits, hashes = [], [], [], []
                id_type = part.column(0).type
                ids.append(conv_id)
                costs.append(0)
                audits.append([])
                hashes.append(hashlib.sha256())
                digest = b""
            for edit, cost, role, text in zip(*(part.column(i).to_pylist() for i in range(2, 6))):
                audits[-1].append(edit)
                costs[-1] += cost
                if edit != "D":
                    hashes[-1].update(digest + f"{role}:{text}".encode())
                    digest = b"\n"
        if ids:
            yield rows()

    return ordered.select("conv_id", "step", "edit", "cost", "role", "text").mapInArrow(
        read, f"conv_id {kind}, cost long, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, and its cheapest repair.

    ``turns`` has conv_id, turn, role and text; other columns are ignored, and so are rows without
    conv_id.  Turns go by number, NULL first, equal ones by
    role and text.  gaps counts missing turn numbers; blank, duplicate and truncated count turns by
    their first fault, illegal those whose role can't follow the one before.  Keeping a turn costs
    nothing, a new role 1, deleting 2 (blank turns and duplicates must go), an inserted empty turn 5, and
    a truncated turn that stays 5 more.  audit has the edits in order by their initials, cost their sum, and
    repaired_sha256 is the digest of the repaired ``role:text`` lines.  NULL roles and texts are empty.

    ``conversations`` (conv_id) names conversations that get a row even if no turn of theirs is left.
    """
    judged = materialize(judge_turns(turns.where("conv_id is not null")), "judged-turns")
    count = {name: F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")}
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps")
    faults = judged.groupBy("conv_id").agg(gaps, *count.values(), F.count_if("illegal").alias("illegal"))
    report = faults.join(_digests(repaired_turns(judged)), "conv_id", "left")
    if conversations is not None:
        report = conversations.select("conv_id").distinct().join(report, "conv_id", "left")
    numbers = ["gaps", *count, "illegal", "cost"]
    return report.fillna(0, numbers).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}).select(
        "conv_id", *numbers, "audit", "repaired_sha256")
