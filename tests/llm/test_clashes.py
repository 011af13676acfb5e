"""Texts built to share a weak hash, columns with the names of helpers, and texts with very many matches."""

import re

import pytest

from loglens.llm import decontamination, line_runs, near_duplicates, personal_data, repeated_passages


def _pattern(length: int) -> str:
    """The Thue-Morse sequence in a and b: sums of powers can't tell it from its mirror image."""
    return "".join("ab"[i.bit_count() % 2] for i in range(length))


@pytest.mark.parametrize("length", [1024, 4096])
def test_different_long_words_and_lines_are_not_taken_for_one(spark, length):
    word = _pattern(length)
    mirror = word.translate(str.maketrans("ab", "ba"))
    around = " ".join(f"w{i}" for i in range(12))
    rows = [(1, f"{around} {word} {around}"), (2, f"{around} {mirror} {around}"), (3, word), (4, mirror)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in repeated_passages.remove_copied_passages(table).collect()} == dict.fromkeys(range(1, 5), 0)
    groups = near_duplicates.group_near_duplicates(table.where("doc_id > 2")).collect()
    assert all(r.kept for r in groups)
    lines = spark.createDataFrame([(1, f"{word} a b c d e"), (2, f"{mirror} a b c d e")], "doc_id long, text string")
    assert all(r.n_removed == 0 for r in line_runs.remove_repeated_runs(lines).collect())


def test_columns_with_helper_names_pass_through(spark):
    names = ["copy", "best", "found", "cuts", "row", "kept_row", "copy_number", "found_row", "cut_row", "cut_runs", "spans"]
    long = " ".join(f"word{i}" for i in range(30))
    rows = [(1, long, *range(11)), (2, long, *range(11, 22)), (3, f"other {long[::-1]}", *range(22, 33)), (4, None, *range(33, 44))]
    table = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} long" for n in names))
    kept = near_duplicates.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], *rows[2:]]
    bench = spark.createDataFrame([(1, long[::-1])], "item_id long, text string")
    assert sorted(map(tuple, decontamination.drop_contaminated(table, bench).collect())) == [rows[0], rows[1], rows[3]]
    cut = line_runs.remove_repeated_runs(table).select(table.columns).collect()
    assert sorted(map(tuple, cut)) == [rows[0], (2, "", *rows[1][2:]), *rows[2:]]
    with pytest.raises(ValueError, match="spans"):
        personal_data.find_personal_data(table)


def test_many_addresses_in_one_text(spark):
    text = " ".join(f"10.{i // 62500 % 250}.{i // 250 % 250}.{i % 250}" for i in range(100_000))
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    assert [(s.start, s.end) for s in found] == [m.span() for m in re.finditer(r"\S+", text)]


def test_removed_bytes_of_shared_passages_in_clean_documents(spark):
    """Only the passage goes, wherever it stands; the document's size says nothing about that."""
    from loglens.llm import repeated_strings

    passage = " ".join(f"shared{i}" for i in range(60))[:450]
    own = lambda k: " ".join(f"own{k}x{i}" for i in range(100))
    rows = [(k, own(k)) for k in range(6)] + [(k, f"{own(k)}{k}{passage}{k}{own(k)[::-1]}") for k in (6, 7)]
    got = repeated_strings.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == dict.fromkeys(range(6), 0) | dict.fromkeys((6, 7), len(passage))


def test_large_groups_are_dealt_over_tasks_without_changing_a_result(spark, monkeypatch):
    from loglens.llm import repeated_strings, repeats

    line = " ".join(f"word{i}" for i in range(80))
    rows = [(i, f"{line} {i}\n{line}\nown {i}" if i % 3 else line[i:]) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    jobs = [repeated_passages.remove_copied_passages, repeated_strings.remove_repeated_strings, line_runs.remove_repeated_runs]
    expected = [sorted(map(tuple, job(table).collect())) for job in jobs]
    monkeypatch.setattr(repeats, "HOT_ROWS", 2)
    assert [sorted(map(tuple, job(table).collect())) for job in jobs] == expected


def test_alignment_in_a_band_finds_the_cheapest_place():
    import random

    import numpy as np

    pick = random.Random(8)
    for _ in range(400):
        word = [pick.choice("abc") for _ in range(pick.randrange(8, 20))]
        budget, copy = pick.randrange(4), list(word)
        for _ in range(pick.randrange(5)):
            at = pick.randrange(len(copy))
            copy[at:at + 1] = pick.choice([[], ["c"], ["a", "b"]])
        region = [pick.choice("abc") for _ in range(budget)] + copy + [pick.choice("abc") for _ in range(pick.randrange(budget + 2))]
        # All ways of placing the word: the first row is free, and so is what follows it.
        row = [0] * (len(region) + 1)
        for i, char in enumerate(word, 1):
            last, row = row, [i]
            for j, other in enumerate(region, 1):
                row.append(min(last[j - 1] + (char != other), last[j] + 1, row[-1] + 1))
        found = decontamination.align(*(np.frombuffer("".join(x).encode(), np.uint8) for x in (word, region)), budget)
        assert (found and found[2]) == (min(row) if min(row) <= budget else None)
