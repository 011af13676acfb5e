"""The language model: exact counts, a proper distribution, seats as a plain sampler finds them, and held-out accuracy."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import language_model as lm

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_base_scores_equal_plain_counts(spark):
    pick = random.Random(3)
    # Made-up prose of few words, with odd rows.
    texts = [" ".join(pick.choice(["The", "été", "ÉTÉ", "a", "of\n", "漢字", "x" * 300]) + pick.choice(["", "", "s"]) for _ in range(pick.randrange(80))) for _ in range(60)]
    rows = [*enumerate(texts), (60, None), (61, ""), (62, " \t"), (1, texts[0]), (None, "of nobody"), (63, "word " * 5000)]
    table = spark.createDataFrame([(*r, "clash", "clash") for r in rows], "doc_id long, text string, learn string, score string").repartition(4)
    counts = Counter(w for key, text in rows if key is not None and key % 3 for w in [*WORD.findall(_lower(text)), ""])
    total, distinct = sum(counts.values()), len(counts)
    expected = []
    for key, text in rows:
        words = [*WORD.findall(_lower(text)), ""]
        expected.append((key, bool(key is not None and key % 3), len(words), sum(counts[w] > 0 for w in words), total,
                         round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words), 6)))
    got = lm.score_texts(table, F.col("doc_id") % 3 > 0)
    assert all(r.score < 0 for r in got.collect())
    assert sorted((tuple(r) for r in got.select("doc_id", "learned", "n_tokens", "n_known", "train_tokens", F.round("base_score", 6)).collect()), key=str) == sorted(expected, key=str)
    assert lm.score_texts(table.limit(0), F.lit(True)).count() == 0
    assert lm.score_texts(table.where("doc_id < 3"), F.lit(False)).where("n_known > 0 or train_tokens > 0").count() == 0


def test_probabilities_of_all_words_after_one_context_sum_to_one():
    rng = np.random.default_rng(4)
    names = rng.integers(0, 2**63, 50, np.uint64)
    # Every word has a row for context 7, some without customers.
    word, context = np.meshgrid(np.arange(50), np.array([7, 263, 9, 4000]), indexing="ij")
    counts = rng.poisson(2.0 / (1 + word.ravel() / 5)) * (rng.random(200) < 0.7)
    counts[0] = 5000
    dishes = lm.Dishes(names, word.ravel(), context.ravel(), counts.astype(np.int64))
    known = len(np.unique(word.ravel()[counts > 0]))
    totals = lm.Totals()
    for number in range(3):
        dishes.sweep(totals, 1 / (known + 1), number)
        sums = [[np.bincount(dishes.contexts[k], x[k], size) for k, size in enumerate(lm.LEVELS)] for x in (dishes.customers, dishes.tables)]
        totals = lm.Totals(*map(tuple, sums), (0.6, 0.7, 0.8))
    # The words that were learned from, and one for all others.
    seen = dishes.customers[2] > 0
    chance = dishes.probabilities(totals, 1 / (known + 1))[0][context.ravel() == 7]
    unknown = lm.Dishes(names[:1] + np.uint64(1), np.array([0]), np.array([7]), np.array([0])).probabilities(totals, 1 / (known + 1))[0]
    assert chance[seen].sum() + unknown[0] == pytest.approx(1)


@pytest.mark.parametrize("customers, others, base, discount", [(2, 30, 0.05, 0.6), (9, 30, 0.05, 0.6), (60, 2000, 0.01, 0.8), (300, 8, 0.9, 0.5)])
def test_tables_agree_with_a_sampler_that_moves_one_customer_at_a_time(customers, others, base, discount):
    """The plain sampler takes single customers out of a restaurant and seats them again."""
    pick = random.Random(1)
    sizes, seen = [customers], []
    for step in range(max(20_000, 300 * customers)):
        at = pick.choices(range(len(sizes)), sizes)[0]
        sizes[at] -= 1
        sizes = [s for s in sizes if s]
        weights = [*(s - discount for s in sizes), (lm.CONCENTRATION + discount * (others + len(sizes))) * base]
        at = pick.choices(range(len(weights)), weights)[0]
        sizes = [*sizes, 1] if at == len(sizes) else [s + (i == at) for i, s in enumerate(sizes)]
        if step > 40 * customers:
            seen.append(len(sizes))
    many = 5_000
    names = np.random.default_rng(2).integers(0, 2**63, many, np.uint64)
    tables = lm.seat(np.full(many, customers), np.full(many, others), np.full(many, base), discount, names)
    assert tables.mean() == pytest.approx(np.mean(seen), rel=0.12)


def test_held_out_texts_are_less_surprising_than_by_word_counts(spark, data_root):
    scores = lm.document_scores(spark, f"{data_root}/sf0.01").where("held_out").cache()
    assert lm.perplexity(scores) < 0.7 * lm.perplexity(scores, "base_score")


def test_words_with_equal_endings_are_different_contexts(spark):
    # Made-up texts: each of two words with the same ending is always followed by a word of its own.
    texts = [*["station north", "nation south"] * 50, "station north", "station south", "nation north", "nation south"]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    usual, odd, odder, common = (r.score for r in lm.score_texts(table, F.col("doc_id") < 100).where("doc_id >= 100").orderBy("doc_id").collect())
    assert min(usual, common) > max(odd, odder) + 1


def test_scores_do_not_depend_on_the_number_of_buckets(spark, monkeypatch):
    pick = random.Random(5)
    # Made-up words with a few frequent ones.
    texts = [" ".join(f"w{int(pick.paretovariate(0.7)) % 500}" for _ in range(pick.randrange(60))) for _ in range(200)]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = []
    for number in (1, 5):
        monkeypatch.setattr(lm, "BUCKETS", number)
        found.append(lm.score_texts(table, F.col("doc_id") % 4 > 0).orderBy("doc_id").collect())
    assert found[0] == found[1]
