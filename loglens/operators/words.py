"""Word frequency over a table of text lines.

Pipeline: lower-case and cut each line into pieces, clean the pieces to
ASCII letters and digits, drop empty pieces and stop words, count, rank.
Stop words are removed after cleaning, so ``Through,`` is the stop word
``through`` while ``don't`` becomes ``dont``, which is not one.

Everything runs as built-in expressions: two regex passes per line (keep
the word characters and separators, then take the runs of word characters),
``explode`` (a ``Generate`` node), an ``InSet`` filter for the stop words,
and a partial + final hash aggregate for the counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import text
from loglens.operators.joins import broadcast_if_small
from loglens.plans.workspace import materialize
from loglens.operators.topk import top_k

# Stop lists longer than this are applied with an anti join instead of an
# in-memory set inside the filter.
MAX_INLINE_STOP_WORDS = 100_000
# The classic English list holds the first 127 entries of Spark's English
# default list, from "i" to "now".
CLASSIC_ENGLISH_STOP_WORD_COUNT = 127


def classic_english_stop_words() -> list[str]:
    return StopWordsRemover.loadDefaultStopWords("english")[:CLASSIC_ENGLISH_STOP_WORD_COUNT]


def tokenize(lines: DataFrame, keep: Sequence[str] = ("line_id",), value: str = "value",
             out: str = "token") -> DataFrame:
    """One row per piece: ``keep`` columns, 1-based ``pos`` and the piece."""
    return lines.select(*keep, F.posexplode(text.pieces(F.col(value))).alias("pos", out)
                        ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def clean_tokens(lines: DataFrame, keep: Sequence[str] = ("line_id",),
                 value: str = "value") -> DataFrame:
    """One row per non-empty cleaned piece, with the position of its piece."""
    exploded = lines.select(*keep, F.posexplode(text.cleaned_pieces(F.col(value))).alias("pos", "word"))
    return (exploded.where(F.col("word") != "")
            .withColumn("pos", (F.col("pos") + 1).cast("int")))


def words(lines: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned, non-empty words of every line, without positions (for counting)."""
    return lines.select(*keep, F.explode(text.cleaned_words(F.col(value))).alias("word"))


def stop_word_list(stop_words: DataFrame | Iterable[str] | None, col: str = "word") -> list[str] | DataFrame:
    """The stop words as a list when the list is small, else the DataFrame itself.

    A stop list is a small, fixed vocabulary; the size is still checked (at
    most ``MAX_INLINE_STOP_WORDS`` rows are read) before it is inlined.
    """
    if stop_words is None:
        return classic_english_stop_words()
    if isinstance(stop_words, DataFrame):
        head = [r[0] for r in stop_words.select(col).limit(MAX_INLINE_STOP_WORDS + 1).collect()]
        if len(head) <= MAX_INLINE_STOP_WORDS:
            return [w for w in head if w is not None]
        return stop_words.select(F.col(col).alias("word"))
    return list(stop_words)


def remove_stopwords(words_df: DataFrame, stop_words: DataFrame | Iterable[str] | None = None,
                     col: str = "word") -> DataFrame:
    """Drop rows whose ``col`` equals a stop word (default: the classic English list)."""
    stops = stop_word_list(stop_words)
    if isinstance(stops, DataFrame):
        return words_df.join(stops.withColumnRenamed("word", col), on=col, how="left_anti")
    return words_df.where(~F.col(col).isin(stops))


def filter_long_words(words_df: DataFrame, min_length: int = 7, col: str = "word") -> DataFrame:
    return words_df.where(F.length(col) >= min_length)


def word_counts(words_df: DataFrame, col: str = "word") -> DataFrame:
    return words_df.groupBy(col).count()


def word_weights(counts: DataFrame, total: int) -> DataFrame:
    """Add ``documents`` (rows with the word) and the TF-IDF ``weight`` to (document, word, count) rows.

    ``total`` is the number of documents.  A word of every document weighs 0.  The table of words
    is broadcast while it is small; beyond that, adaptive execution splits a frequent word's rows.
    """
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    weight = F.col("count") * F.log(F.lit(total + 1.0) / (F.col("documents") + 1))
    rest = [c for c in counts.columns if c not in ("word", "count")]
    return counts.join(broadcast_if_small(spread), "word").select(
        *rest, "word", "count", "documents", weight.alias("weight"))


def word_pairs(lines: DataFrame, stop_words: DataFrame | Iterable[str] | None = None, value: str = "value") -> DataFrame:
    """Pairs of neighbouring words that are no stop words: first, second, count and ratio.

    Words are neighbours if no other word stands between them in their line; a stop word does separate them.
    ``ratio`` tells how many times more often the pair occurs than if its two places were filled
    independently.  Pairs are counted once and written, as the counts of both places are sums over them.
    """
    words = lines.select(text.cleaned_words(F.col(value)).alias("words")).where(F.size("words") > 1)
    rest = F.size("words") - 1
    pairs = words.select(F.explode(F.arrays_zip(F.slice("words", F.lit(1), rest).alias("first"), F.slice("words", F.lit(2), rest).alias("second"))).alias("pair"))
    stops = stop_word_list(stop_words)
    pairs = remove_stopwords(remove_stopwords(pairs.select("pair.*"), stops, "first"), stops, "second")
    counts = materialize(pairs.groupBy("first", "second").count(), "word-pairs")
    total = counts.agg(F.sum("count")).first()[0] or 0
    for place in ("first", "second"):
        counts = counts.join(broadcast_if_small(counts.groupBy(place).agg(F.sum("count").alias(f"n_{place}"))), place)
    ratio = F.col("count") * F.lit(float(total)) / (F.col("n_first").cast("double") * F.col("n_second"))
    return counts.select("first", "second", "count", ratio.alias("ratio"))


def top_words(words_df: DataFrame, k: int = 100, min_length: int | None = None) -> DataFrame:
    counts = word_counts(words_df)
    if min_length is not None:
        counts = filter_long_words(counts, min_length)
    return top_k(counts, "count", ["word"], k)


def frequency_lists(words_df: DataFrame, k: int = 100, min_length: int = 7) -> DataFrame:
    """Both reports from one count: list 'all' and list 'long' (words of >= min_length).

    Each counted word is tagged with the lists it belongs to, and one
    ``row_number`` per list keeps the top ``k``; Spark applies that limit
    partially before the shuffle, so only k rows per list and partition move.
    """
    counts = word_counts(words_df)
    lists: Column = F.when(F.length("word") >= min_length, F.array(F.lit("all"), F.lit("long"))
                           ).otherwise(F.array(F.lit("all")))
    tagged = counts.select(F.explode(lists).alias("list"), "word", "count")
    w = Window.partitionBy("list").orderBy(F.col("count").desc(), F.col("word").asc())
    return (tagged.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("list", "rank", "word", "count"))
