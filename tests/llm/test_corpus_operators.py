"""Corpus operators against plain Python versions, on small tables made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from loglens.llm import (decontamination, line_quality, line_runs, near_duplicates, personal_data, pieces,
                         repeated_passages, repeated_strings, token_counts, web_archive)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[tuple[int | None, str | None]]:
    """Prose of few words with copies, near copies, shared passages, and odd rows."""
    pick = random.Random(7)
    words = ["the", "of", "Stone", "river", "été", "x", "naïve,", "sum", "light", "漢字", "and", "!!"]
    fresh = lambda n: [pick.choice(words) + str(pick.randrange(60)) for _ in range(n)]
    shared = fresh(60)
    rows = []
    for _ in range(60):
        body = fresh(pick.randrange(0, 150))
        if pick.random() < 0.4:
            start = pick.randrange(30)
            body[len(body) // 2:len(body) // 2] = shared[start:start + pick.randrange(15, 60)]
        rows.append("".join(w + pick.choice([" ", " ", " ", "\n", "  "]) for w in body))
    for text in rows[:20]:
        copy = text.split(" ")
        copy[pick.randrange(len(copy))] = "changed"
        rows += [text, " ".join(copy)]
    rows += ["", " \n ", "one", "one two", "ONE two", "again and " * 300, "z" * 3000, None, None]
    table = list(enumerate(rows))
    return [*table, table[3], (None, rows[5]), (None, None), (4, "the key of another text")]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string").withColumn("row", F.lit("clash")).repartition(5)


def _same(frame, expected):
    assert sorted(map(tuple, frame.collect()), key=str) == sorted(expected, key=str)


def _sha(value: str | bytes) -> str:
    return hashlib.sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def _order(row):
    return row[0] is None, row[0] or 0, row[1] or ""


def test_near_duplicates_link_all_similar_pairs(docs):
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    sets = []
    for _, text in TEXTS:
        words = WORD.findall(lower(text))
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(TEXTS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    expected = []
    for (key, _), own, g in zip(TEXTS, sets, group):
        keys = [k for (k, _), h in zip(TEXTS, group) if h == g and k is not None]
        least = min(keys, default=None) if own else key
        expected.append((key, len(own), least, key == least))
    _same(near_duplicates.group_near_duplicates(docs), expected)


def test_one_row_of_each_group_stays(docs):
    docs = docs.where("text is null or text <> 'the key of another text'")
    kept = near_duplicates.drop_near_duplicates(docs, words=3, percent=85).collect()
    groups = near_duplicates.group_near_duplicates(docs).where("n_shingles > 0")
    assert sum(bool(WORD.search(r.text or "")) for r in kept) == groups.select("component_id").distinct().count()


def test_copied_passages_are_removed_but_for_the_first(docs):
    first, expected = {}, []
    for row in sorted(set(TEXTS), key=_order):
        words = WORD.findall(row[1] or "")
        for i in range(len(words) - 19):
            first.setdefault(tuple(words[i:i + 20]), (row, i))
    for row in TEXTS:
        words, gone = WORD.findall(row[1] or ""), set()
        for i in range(len(words) - 19):
            if first[tuple(words[i:i + 20])] != (row, i):
                gone.update(range(i, i + 20))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((row[0], len(words), len(gone), kept))
    _same(repeated_passages.remove_copied_passages(docs), expected)


@pytest.mark.parametrize("most", [20_000, 1])
def test_repeated_strings_are_removed_everywhere(docs, monkeypatch, most):
    monkeypatch.setattr(repeated_strings, "MOST_COPIES", most)
    seen, expected = {}, []
    for row in set(TEXTS):
        data = (row[1] or "").encode()
        for i in range(len(data) - 99):
            seen[data[i:i + 100]] = seen.get(data[i:i + 100], 0) + 1
    for key, text in TEXTS:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if seen[data[i:i + 100]] > 1:
                gone[i:i + 100] = b"\1" * 100
        kept = bytes(c for c, g in zip(data, gone) if not g)
        expected.append((key, len(data), sum(gone), len(re.findall(b"\1+", gone)), _sha(kept)))
    found = repeated_strings.remove_repeated_strings(docs, length=100)
    _same(found.withColumn("kept_bytes", F.sha2("kept_bytes", 256)), expected)


def test_repeated_runs_of_lines_stay_once(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\ny"), (3, "a\nb"), (4, "q\nq\nq\nq\nq"), (5, None), (6, ""), (2, "a\nb\nc")]
    got = line_runs.remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    _same(got, [(1, "a\nb\nc\nd", 4, 0), (2, "x\n\ny", 5, 3), (3, "a\nb", 2, 0), (4, "q", 5, 4),
                (5, None, 0, 0), (6, "", 0, 0), (2, "", 3, 3)])


def test_short_runs_stay_once_if_they_hold_enough_words(spark):
    long, wide = " ".join(f"word{i}" for i in range(62)), "漢字" * 12
    rows = [(1, f"one\n{long}\ntwo"), (2, f"three\n{long}\nfour"), (3, f"a b c\nd e\n{wide}"), (4, f"x\na b c\nd e\ny\n{wide}"),
            (5, "a b c\nz\nd e"), (6, f"{long}\ntwo")]
    got = line_runs.remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    _same(got, [(1, rows[0][1], 3, 0), (2, "three\nfour", 3, 1), (3, rows[2][1], 3, 0), (4, "x\ny", 5, 3),
                (5, rows[4][1], 3, 0), (6, "", 2, 2)])


@pytest.mark.parametrize("min_lines", [1, 3, 6])
def test_repeated_runs_equal_a_plain_search(spark, min_lines):
    pick = random.Random(3)
    lines = ["a", "b", "c d", "e f g", "h i j k l m n o", ""]
    rows = [(i, "\n".join(pick.choice(lines) for _ in range(pick.randrange(1, 12)))) for i in range(40)]
    seen, expected = set(), []
    for key, text in rows:
        parts = text.split("\n")
        worded, gone = [i for i, line in enumerate(parts) if line], set()
        for a in range(len(worded)):
            for b in range(a + 1, len(worded) + 1):
                run = tuple(parts[i] for i in worded[a:b])
                if b - a >= min_lines or len(" ".join(run).split()) >= 9:
                    if run in seen:
                        gone.update(worded[a:b])
                    seen.add(run)
        expected.append((key, "\n".join(x for i, x in enumerate(parts) if i not in gone), len(worded), len(gone)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    _same(line_runs.remove_repeated_runs(table, min_lines=min_lines, min_words=9), expected)


def test_pieces_and_counts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.read_model(path)
    ids = [library.encode(text or "") for _, text in TEXTS]
    coded = pieces.decode_texts(pieces.encode_texts(docs, model), model).select("doc_id", "piece_ids", "decoded")
    _same(coded, [(key, [*x, library.eos_id()], library.decode(x)) for (key, _), x in zip(TEXTS, ids)])
    _same(token_counts.count_tokens(docs, model),
          [(key, len((text or "").encode()), len(x)) for (key, text), x in zip(TEXTS, ids)])


def test_passages_are_found_with_edits_and_clean_texts_are_not(spark):
    item = "A quiet harbour lies north of the old town, where boats wait for the morning tide."
    edited = item.replace("quiet", "quiat").replace("boats", "boat").upper()
    rows = [(1, f"before {item} after"), (2, f"more  {edited}\n"), (3, item[:40]), (4, None), (5, ""), (6, "the old town " * 20)]
    bench = spark.createDataFrame([(9, item), (8, None), (7, "short")], "item_id long, text string")
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_passages(table, bench).collect()}
    assert found == {(1, 9, 0), (2, 9, 2)}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(table, bench).collect()) == [3, 4, 5, 6]
    assert decontamination.find_passages(table, bench.limit(0)).count() == 0


def test_archive_gives_back_every_page(spark):
    long = "<p>é</p>" * 30
    rows = [(3, "u", long), (1, None, long), (1, "v", long), (2, "w\r\nx", "small"), (4, "w", "small"), (5, "n", None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = f"{near_duplicates.materialize(table, 'test-pages').inputFiles()[0].rsplit('/', 2)[0]}/archive"
    web_archive.write_archive(table, path)
    records = web_archive.read_records(spark, path).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to or 0) for r in records) == [
        (1, "response", 0), (1, "revisit", 1), (2, "response", 0), (3, "revisit", 1), (4, "response", 0), (5, "response", 0)]
    for r in records:
        head, block = bytes(r.record).split(b"\r\n\r\n", 1)
        block = block[:-4]
        assert f"Content-Length: {len(block)}".encode() in head
        assert r.record_type == "revisit" or _sha(block) == r.digest
    pages = [(r.page_id, bytes(r.html).decode()) for r in web_archive.read_pages(spark, path).collect()]
    assert sorted(pages) == sorted((key, html or "") for key, _, html in rows)


def test_archived_pages_come_from_the_rebuilt_records(spark, data_root, monkeypatch):
    rebuilt = web_archive.read_records
    monkeypatch.setattr(web_archive, "read_records", lambda *place: rebuilt(*place).where("page_id < 5"))
    root = f"{data_root}/sf0.001"
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{root}/pages.parquet").where("page_id < 5").collect()}
    got = {r.page_id: (r.payload_bytes, r.payload_digest) for r in web_archive.archived_pages(spark, root).collect()}
    assert pages and got == {key: (len(html), _sha(html)) for key, html in pages.items()}


def test_personal_data_is_confirmed(spark):
    # Invented contact data, and numbers that only look like it.
    text = "Mail jo@mail.example.com, card 4713332104704538 not 4713332104704539, 10.0.0.300 or 10.0.0.30; +1 (323) 555-9830; DE89370400440532013000, DE89370400440532013001"
    table = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans] for r in personal_data.find_personal_data(table).collect()}
    assert found == {1: [("email", "jo@mail.example.com"), ("card", "4713332104704538"), ("ip", "10.0.0.30"),
                         ("phone", "+1 (323) 555-9830"), ("iban", "DE89370400440532013000")], 2: [], 3: []}


@pytest.mark.parametrize("number", ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32",
                                    "NO9386011117947", "MT84MALT011000012345MTLCAST001S"])
def test_account_numbers_end_before_what_follows(spark, number):
    # Published sample numbers in made-up sentences.
    texts = [f"Pay {number}{rest}" for rest in ("", " Please", " BIC COBADEFF", " 250 EUR", " 7", f" {number}", " A", ". Thanks")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find_personal_data(table).collect():
        found = [row.text[s.start:s.end] for s in row.spans if s.kind == "iban"]
        assert found == [number] * row.text.count(number), row.text


def test_quality_field_tells_labelled_documents_apart(spark, data_root):
    root = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    judged = line_quality.document_quality(spark, root).where("not base_failed").join(labels, "doc_id")
    right = judged.select(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double"))).first()[0]
    assert right > 0.95
    assert line_quality.keep_good_documents(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"),
                                            line_quality.fit_field([], [])).count() == 0


def test_parities_never_overstate_the_difference_of_two_sets():
    random = np.random.default_rng(7)
    shared = random.integers(0, 2**63, 300, np.uint64)
    for extra in (0, 1, 40, 900):
        hashes = np.concatenate([shared, shared, random.integers(0, 2**63, extra, np.uint64)])
        owner = np.repeat([0, 1], [300, 300 + extra])
        one, two = near_duplicates.parities(owner, hashes, 2).view(np.uint64).reshape(2, -1)
        apart = int(np.bitwise_count(one ^ two).sum())
        assert apart <= extra and (extra != 1 or apart == 1)
