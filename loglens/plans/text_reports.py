"""Batch jobs over the text corpus (``text_lines``) and its stop list (``stop_words``).

Every row counts, repeated and empty lines included.  Beside each job sits its
check SQL in DuckDB's dialect, an independent statement of the result.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import words as W
from loglens.plans.workspace import materialize
from loglens.sources.tables import DOCUMENTS, STOP_WORDS, TEXT_LINES, read_table

TOP_K = 100
LONG_WORD_LENGTH = 7


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TEXT_LINES, spread=True)


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STOP_WORDS)


def corpus_words(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, non-stop words of the whole corpus (no positions)."""
    return W.remove_stopwords(W.words(text_lines(spark, root)), stop_words(spark, root))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    return W.tokenize(text_lines(spark, root))


# Pieces of every line in DuckDB.
PIECES_SQL = r"""
SELECT line_id, CAST(generate_subscripts(p, 1) AS INTEGER) AS pos, unnest(p) AS token
FROM (SELECT line_id, string_split_regex(lower(value), '[ \r\n]') AS p FROM text_lines)
"""

TOKENIZE_SQL = PIECES_SQL


def clean_tokens(spark: SparkSession, root: str) -> DataFrame:
    return W.clean_tokens(text_lines(spark, root))


CLEAN_TOKENS_SQL = (
    f"SELECT line_id, pos, word FROM (SELECT line_id, pos, regexp_replace(token, '[^a-z0-9]', '', 'g') AS word "
    f"FROM ({PIECES_SQL})) WHERE word <> ''")


def remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    return W.remove_stopwords(W.clean_tokens(text_lines(spark, root)), stop_words(spark, root))


REMOVE_STOPWORDS_SQL = (
    f"SELECT * FROM ({CLEAN_TOKENS_SQL}) WHERE word NOT IN (SELECT word FROM stop_words)")


def filter_long_words(spark: SparkSession, root: str) -> DataFrame:
    return W.filter_long_words(remove_stopwords(spark, root), LONG_WORD_LENGTH)


FILTER_LONG_WORDS_SQL = f"SELECT * FROM ({REMOVE_STOPWORDS_SQL}) WHERE length(word) >= 7"


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    return W.word_counts(corpus_words(spark, root))


WORD_COUNTS_SQL = f"SELECT word, count(*) AS count FROM ({REMOVE_STOPWORDS_SQL}) GROUP BY word"


def top_words(spark: SparkSession, root: str) -> DataFrame:
    return W.top_words(corpus_words(spark, root), TOP_K)


TOP_WORDS_SQL = f"SELECT word, count FROM ({WORD_COUNTS_SQL}) ORDER BY count DESC, word LIMIT 100"


def top_long_words(spark: SparkSession, root: str) -> DataFrame:
    return W.top_words(corpus_words(spark, root), TOP_K, min_length=LONG_WORD_LENGTH)


TOP_LONG_WORDS_SQL = (
    f"SELECT word, count FROM ({WORD_COUNTS_SQL}) WHERE length(word) >= 7 "
    f"ORDER BY count DESC, word LIMIT 100")


def word_frequency_report(spark: SparkSession, root: str) -> DataFrame:
    """The word-frequency job: the top 100 words and the top 100 long words, from one count."""
    return W.frequency_lists(corpus_words(spark, root), TOP_K, LONG_WORD_LENGTH)


WORD_FREQUENCY_REPORT_SQL = f"""
WITH counts AS ({WORD_COUNTS_SQL})
SELECT list, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT 'all' AS list, row_number() OVER (ORDER BY count DESC, word) AS rank, word, count FROM counts
  UNION ALL
  SELECT 'long', row_number() OVER (ORDER BY count DESC, word), word, count FROM counts WHERE length(word) >= 7
) WHERE rank <= 100"""



def word_report_of_files(spark: SparkSession, paths: str | Iterable[str],
                         stops: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """``word_frequency_report`` of the text files under ``paths``, plain or compressed."""
    lines = spark.read.text(paths if isinstance(paths, str) else list(paths))
    return W.frequency_lists(W.remove_stopwords(W.words(lines), stops), TOP_K, LONG_WORD_LENGTH)


def word_weights(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF: how much each word of each document sets it apart from the others.

    The words of every document are counted once and written, as both the number of documents
    per word and the weights read them.
    """
    docs = read_table(spark, root, DOCUMENTS, spread=True)
    words = W.remove_stopwords(W.words(docs, "text", keep=["doc_id"]), stop_words(spark, root))
    return W.word_weights(materialize(words.groupBy("doc_id", "word").count(), "document-words"), docs.count())


def word_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Which words stand together in the corpus, and how much more often than by chance."""
    return W.word_pairs(text_lines(spark, root), stop_words(spark, root))


WORD_PAIRS_SQL = f"""
WITH ordered AS (SELECT word AS first, lead(word) OVER (PARTITION BY line_id ORDER BY pos) AS second FROM ({CLEAN_TOKENS_SQL})),
counts AS (
  SELECT first, second, count(*) AS count FROM ordered
  WHERE second IS NOT NULL AND first NOT IN (SELECT word FROM stop_words) AND second NOT IN (SELECT word FROM stop_words) GROUP BY ALL)
SELECT *, count * (sum(count) OVER ())::DOUBLE / ((sum(count) OVER (PARTITION BY first))::DOUBLE * sum(count) OVER (PARTITION BY second)) AS ratio
FROM counts"""


WORD_WEIGHTS_SQL = r"""
WITH pieces AS (
  SELECT doc_id, regexp_replace(unnest(string_split_regex(lower(text), '[ \r\n]')), '[^a-z0-9]', '', 'g') AS word
  FROM documents
), counts AS (
  SELECT doc_id, word, count(*) AS count FROM pieces
  WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words) GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY word) AS documents,
  count * ln(((SELECT count(*) FROM documents) + 1) / (count(*) OVER (PARTITION BY word) + 1)) AS weight
FROM counts"""
