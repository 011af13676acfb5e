"""Quality measures, personal data, benchmark passages, the archive and the pipeline against plain versions."""

import itertools
import random
import re

import numpy as np
import pytest
import sentencepiece

import corpus_pipeline
from loglens.llm import decontamination, line_quality, personal_data, pieces, repeated_passages, web_archive
from tests.llm.test_corpus_operators import TEXTS, WORD, _sha


def plain_measures(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, window in enumerate(windows) if windows.count(window) > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_measures_equal_plain_counts(spark):
    pick = random.Random(3)
    parts = ["a", "b#", "é*", "漢", "|", "<x>", "\xa0", "\x1f", " ", " ", " ", "\n", "\n", "\t", "\v", "\r\n", "a b a\n"]
    texts = [text or "" for _, text in TEXTS] + ["".join(pick.choices(parts, k=pick.randrange(200))) for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    judged = line_quality.judge_documents(table, line_quality.fit_field([], [])).collect()
    assert len(judged) == len(texts)
    for row in judged:
        want = plain_measures(texts[row.doc_id])
        assert tuple(row[name] for name in line_quality.MEASURES) == want, texts[row.doc_id]
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert row.kept == (not row.base_failed)


def test_decoded_labels_are_the_best_of_all():
    draw = np.random.default_rng(4)
    for _ in range(40):
        field = line_quality.LineField(draw.normal(size=3), draw.normal(size=(2, 2)))
        sizes = draw.integers(0, 8, 5)
        text, features = np.repeat(np.arange(5), sizes), draw.normal(size=(sizes.sum(), 3))
        labels, own = field.decode(text, features), features @ field.weights
        for one in np.unique(text):
            lines = np.flatnonzero(text == one)

            def score(ways):
                return sum(own[i] * y for i, y in zip(lines, ways)) + sum(field.pairs[a, b] for a, b in zip(ways, ways[1:]))

            assert score(tuple(labels[lines])) == pytest.approx(max(map(score, itertools.product((0, 1), repeat=len(lines)))))


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def plain_personal_data(text):
    digits = lambda match: re.sub("[^0-9]", "", match)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    found = [(match.start(), order, kind, match.end()) for order, (kind, pattern, valid) in enumerate(kinds)
             for match in re.finditer(pattern, text) if valid(match.group())]
    return sorted(found)


def test_personal_data_equals_a_plain_search(spark):
    # Made-up strings from pieces of addresses and numbers; the card number is a well-known test number.
    pick = random.Random(6)
    parts = ["a@b.co", "@", ".", "x", "-", " ", " ", "+", "12", "255", "256", "0", "7.", "10.0.0.1", "4111 1111 1111 1111",
             "4111111111111111", "+49 (30) 123-4567", "é", "漢", "\n", "(", "1.2.3", "٣"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(40))) for _ in range(1500)]
    table = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    seen = set()
    for row in personal_data.find_personal_data(table).collect():
        base = [(s.start, s.order, s.kind, s.end) for s in row.spans if s.order < len(personal_data.BASE_KINDS)]
        assert base == plain_personal_data(row.text or ""), row.text
        seen |= {kind for _, _, kind, _ in base}
    assert seen == set(personal_data.BASE_KINDS)


def fewest_edits(item, text):
    """Edits between ``item`` and the part of ``text`` that is most like it."""
    row = [0] * (len(text) + 1)
    for i, char in enumerate(item, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j - 1] + (char != other), last[j] + 1, row[-1] + 1))
    return min(row)


def test_benchmark_passages_equal_a_plain_search(spark):
    pick = random.Random(9)
    fresh = lambda n: "".join(pick.choices("abcdefgh ", k=n)).strip()
    items = [" ".join(fresh(pick.randrange(20, 160)).split()) for _ in range(12)]
    texts = []
    for _ in range(60):
        copy = list(pick.choice(items))
        for _ in range(pick.randrange(10)):
            at = pick.randrange(len(copy))
            copy[at:at + 1] = pick.choice([[], ["x"], [copy[at], "y"]])
        texts.append(" ".join((fresh(pick.randrange(60)) + "".join(copy) + fresh(pick.randrange(60))).split()))
    index = decontamination.Index(list(range(len(items))), items)
    want = {(i, j) for i, text in enumerate(texts) for j, item in enumerate(items) if fewest_edits(item, text) <= index.budget[j]}
    found = decontamination.find_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                          spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want
    assert 10 < len(want) < len(texts)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_archived_pages_equal_plain_digests(spark, data_root, data):
    root, first, want = f"{data_root}/{data}", {}, []
    for page in sorted(spark.read.parquet(f"{root}/pages.parquet").collect(), key=lambda r: r.page_id):
        html = (page.html or "").encode()
        kept = first.setdefault(html, page.page_id) if len(html) >= 100 else page.page_id
        again = kept != page.page_id
        want.append((page.page_id, len(html), _sha(html), "revisit" if again else "response", kept if again else None))
    got = web_archive.archived_pages(spark, root).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted(map(tuple, got.collect())) == want


def test_each_pipeline_stage_takes_effect_and_keeps_clean_documents(spark, data_root):
    root = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    item = max((r.text for r in spark.read.parquet(f"{root}/benchmark.parquet").collect() if r.text), key=len)
    pick = random.Random(2)
    fresh = lambda n: " ".join("".join(pick.choices("abcdefghij", k=pick.randrange(2, 9))) for _ in range(n))
    clean, shared = {key: fresh(90) for key in range(5)}, fresh(60)
    # Made-up documents: clean ones, a near copy, a shared line, a benchmark passage and a very short text.
    texts = clean | {5: clean[0] + " more", 6: f"{fresh(80)}\n{shared}", 7: f"{fresh(80)}\n{shared}", 8: f"{fresh(80)} {item}", 9: "short"}
    planted = spark.createDataFrame([(key, text, "en", "test", len(text)) for key, text in texts.items()], docs.schema)
    stages = dict(corpus_pipeline.STAGES)

    def after(name, frame=planted):
        out = stages[name](spark, frame, root)
        assert name == "piece encoding" or out.schema.names == docs.schema.names
        return {r.doc_id: r for r in out.collect()}

    lines = after("line dedup")
    assert lines.keys() == texts.keys() and lines[7].n_chars == len(lines[7].text)
    assert {key for key in texts if lines[key].text != texts[key]} == {7} and shared not in lines[7].text
    assert after("near-duplicate removal").keys() == texts.keys() - {5}
    assert after("benchmark decontamination").keys() == texts.keys() - {8}
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    ids = after("piece encoding")
    assert {key: list(r.piece_ids) for key, r in ids.items()} == {key: library.encode(text, add_eos=True) for key, text in texts.items()}
    kept = after("quality rules", docs)
    judged = line_quality.judge_documents(docs, line_quality.learn_field(docs, spark.read.parquet(f"{root}/labels.parquet")))
    assert kept.keys() == {r.doc_id for r in judged.where("kept").collect()}
    good = {r.doc_id for r in spark.read.parquet(f"{root}/labels.parquet").join(judged.where("not base_failed"), "doc_id").where("quality = 1").collect()}
    assert len(good & kept.keys()) > 0.95 * len(good)


def test_factors_run_on_over_blocks_and_are_confirmed_on_the_text():
    words = [b"w%d" % i for i in range(40)]
    part = lambda source, start, end: {"source": source, "shift": 7, "at": start, "words": b" ".join(words[start:end]).decode()}
    assert repeated_passages.parse(words, [part(1, 3, 10), part(1, 10, 30), part(2, 12, 25), part(2, 28, 40)], 12) == [(3, 30), (28, 40)]
    # A part that was only taken for a copy counts as far as its words agree.
    wrong = part(1, 0, 30) | {"words": part(1, 0, 30)["words"].replace("w14", "other")}
    assert repeated_passages.parse(words, [wrong], 15) == [(15, 30)]
    assert repeated_passages.parse(words, [wrong], 16) == []
