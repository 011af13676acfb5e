"""Repair and shared beginnings of conversations against plain versions, on turns made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict
from functools import lru_cache

import pytest

from loglens.llm import conversation_repair as repair
from loglens.llm.conversation_trie import prefix_tree

WORD = re.compile(r"[^\x20\x09-\x0D]")
SHAPE = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, place string"


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _turns(seed: int, conversations: int) -> list[tuple]:
    """Few different turns, so that many repeat, are cut short, lack numbers or roles, or share beginnings."""
    pick = random.Random(seed)
    rows = []
    for conv in range(conversations):
        for turn in range(pick.choice([0, 1, 2, 3, 5, 9])):
            rows.append((conv, pick.choice([turn, turn, turn, turn + 1, None]), pick.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                         pick.choice(["Yes.", "No!", "Why? ", "cut off", "été…", " \t", "", None, "long. " * 9])))
    return [*rows, *rows[:4], (None, 1, "user", "nobody's turn")]


def _ordered(rows: list[tuple]) -> dict[int, list[tuple]]:
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: sorted(turns) for conv, turns in found.items()}


def _cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str, list[str]]:
    """The cheapest edits by trying all, for turns of (role, fault), and the roles they give."""
    places = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(at: int, last: str, inserted: int) -> tuple | None:
        found = [(0, "", ())] if at == len(turns) and last in ("", "a") else []
        wanted = places[last][-1]
        name = {"u": "user", "a": "assistant"}[wanted]

        def add(cost, edit, role, rest):
            if rest:
                found.append((cost + rest[0], edit + rest[1], ((role,) if role is not None else ()) + rest[2]))

        if at < len(turns):
            role, fault = turns[at]
            extra = 5 * (fault == "truncated")
            add(2, "D", None, best(at + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                if role[:1] and role[:1] in places[last]:
                    add(extra, "K", role, best(at + 1, role[:1], 0))
                add(1 + extra, "R", name, best(at + 1, wanted, 0))
        if inserted < 3:
            add(5, "I", name, best(at, wanted, inserted + 1))
        return min(found, default=None)

    return best(0, "", 0)


def test_every_plan_is_the_cheapest_and_first_in_letter_order():
    pick, tables = random.Random(5), repair.block_tables()
    for size in [*range(6), 9, 12, 13, 30] * 60:
        kinds = bytes(pick.choice([*range(repair.KINDS), 1, 2, 1, 2]) for _ in range(size))
        names = ["system", "user", "assistant", "tool"]
        turns = [("", "blank") if k == repair.MUST_GO else (names[k % 4], "truncated" if k > 3 else None) for k in kinds]
        cost, edits = tables.plan(kinds)
        expected = _cheapest(turns)
        assert (cost, "".join(edits)) == expected[:2]
        assert SHAPE.fullmatch("".join(role[0] for role in expected[2]))


def test_reports_of_repaired_conversations_equal_a_plain_version(spark):
    rows, expected = _turns(1, 150), {}
    for conv, turns in _ordered(rows).items():
        seen, judged, numbers = set(), [], [t[1] for t in turns if t[0]]
        for *_, role, text in turns:
            marks = WORD.findall(text)
            fault = "blank" if not marks else "duplicate" if (role, text) in seen else None if marks[-1] in ".!?" else "truncated"
            seen.add((role, text))
            judged.append((role, fault))
        cost, audit, roles = _cheapest(judged)
        texts = iter([*(t[3] for t in turns)])
        stand = [("" if e == "I" else next(texts)) for e in audit]
        lines = [f"{role}:{text}" for role, text in zip(roles, (t for e, t in zip(audit, stand) if e != "D"))]
        faults = [sum(f == name for _, f in judged) for name in ("blank", "duplicate", "truncated")]
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        expected[conv] = (gaps, *faults, illegal, cost, audit, _sha("\n".join(lines)))
    expected[999] = (0,) * 6 + ("", _sha(""))
    table = spark.createDataFrame([(*r, "an extra column") for r in rows], SCHEMA).repartition(5)
    known = spark.createDataFrame([(c,) for c in [*expected, 999, None]], "conv_id long").where("conv_id is not null")
    assert {r.conv_id: tuple(r)[1:] for r in repair.repair_report(table, known).collect()} == expected
    assert repair.repair_report(table.limit(0)).count() == 0


@pytest.mark.parametrize("container", [1000, 5, 1])
def test_the_tree_of_beginnings_equals_a_plain_search(spark, container):
    rows = _turns(2, 60)
    # Copies of one conversation, and of its beginning, under other ids.
    rows += [(conv, turn, role, text) for conv in range(100, 140) for turn, (role, text) in enumerate([("user", "Hi."), ("assistant", "Yes?"), ("user", "Go.")][:1 + conv % 3])]
    built = {conv: [t[2:] for t in turns] for conv, turns in _ordered(rows).items()} | {997: [], 998: []}
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in sorted(built.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        children[node[:-1]] += bool(node)
    expected = set()
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        ends = ",".join(str(c) for c in convs if len(built[c]) == len(node))
        expected.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], sum(not children[x] for x in below),
                      sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x), _sha(ends)))
    table = spark.createDataFrame([(*r, "an extra column") for r in rows], SCHEMA).repartition(5)
    silent = spark.createDataFrame([(997,), (998,), (998,), (100,)], "conv_id long")
    tree = prefix_tree(table, silent, container).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    got = [tuple(r) for r in tree.collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_no_conversations_have_no_tree(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
