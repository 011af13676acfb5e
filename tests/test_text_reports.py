"""Word-frequency jobs against their DuckDB check statements."""

import gzip

import pytest

from loglens.plans import text_reports as T
from tests.compare import assert_same_rows, duck_rows

CASES = {
    "tokenize": (T.tokenize, T.TOKENIZE_SQL),
    "clean_tokens": (T.clean_tokens, T.CLEAN_TOKENS_SQL),
    "remove_stopwords": (T.remove_stopwords, T.REMOVE_STOPWORDS_SQL),
    "filter_long_words": (T.filter_long_words, T.FILTER_LONG_WORDS_SQL),
    "word_counts": (T.word_counts, T.WORD_COUNTS_SQL),
    "top_words": (T.top_words, T.TOP_WORDS_SQL),
    "top_long_words": (T.top_long_words, T.TOP_LONG_WORDS_SQL),
    "word_frequency_report": (T.word_frequency_report, T.WORD_FREQUENCY_REPORT_SQL),
    "word_pairs": (T.word_pairs, T.WORD_PAIRS_SQL),
    "word_weights": (T.word_weights, T.WORD_WEIGHTS_SQL),
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_text_job_matches_sql(spark, data_root, name, data):
    job, sql = CASES[name]
    root = f"{data_root}/{data}"
    assert_same_rows(job(spark, root), duck_rows(root, sql))


def test_word_report_of_plain_and_gzip_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("The Elephant, the elephant\r\nand a mouse")
    with gzip.open(tmp_path / "b.txt.gz", "wt") as f:
        f.write("mouse! elephants")
    got = {tuple(r) for r in T.word_report_of_files(spark, str(tmp_path)).collect()}
    assert got == {("all", 1, "elephant", 2), ("all", 2, "mouse", 2), ("all", 3, "elephants", 1),
                   ("long", 1, "elephant", 2), ("long", 2, "elephants", 1)}
