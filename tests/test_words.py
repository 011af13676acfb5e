"""Word pieces, cleaning and stop words on hand-written lines."""

from loglens.operators import words as W

# Made-up corpus lines, one per rule of cutting and cleaning.
LINES = [
    (1, "Through, the WINDOW!"),
    (2, "well-known café"),
    (3, "don't -- stop"),
    (4, "one\ttwo\nthree"),
    (5, "planet planets"),
    (6, "A  b"),
    (7, ""),
    (8, "end\r"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "line_id bigint, value string")


def _by_line(rows, col):
    out = {}
    for r in rows:
        out.setdefault(r.line_id, []).append((r.pos, r[col]))
    return {k: [w for _, w in sorted(v)] for k, v in out.items()}


def test_pieces_keep_empty_ones(spark):
    got = _by_line(W.tokenize(_lines(spark)).collect(), "token")
    assert got[4] == ["one\ttwo", "three"]
    assert got[6] == ["a", "", "b"]
    assert got[7] == [""]
    assert got[8] == ["end", ""]


def test_cleaning_then_stop_words(spark):
    cleaned = W.clean_tokens(_lines(spark))
    kept = _by_line(W.remove_stopwords(cleaned).collect(), "word")
    assert kept[1] == ["window"]
    assert kept[2] == ["wellknown", "caf"]
    assert kept[3] == ["dont", "stop"]
    assert kept[4] == ["onetwo", "three"]


def test_positions_survive_cleaning(spark):
    rows = {(r.line_id, r.pos): r.word for r in W.clean_tokens(_lines(spark)).collect()}
    assert rows[(3, 1)] == "dont" and rows[(3, 3)] == "stop" and (3, 2) not in rows


def test_long_words(spark):
    long_words = W.filter_long_words(W.remove_stopwords(W.clean_tokens(_lines(spark))))
    assert {r.word for r in long_words.collect()} == {"planets", "wellknown"}


def test_classic_stop_list():
    stops = W.classic_english_stop_words()
    assert len(stops) == 127 and stops[0] == "i" and stops[-1] == "now"
    assert "through" in stops and "dont" not in stops


def test_upper_casing_changes_nothing(spark):
    lower = W.word_counts(W.remove_stopwords(W.words(_lines(spark))))
    upper = W.word_counts(W.remove_stopwords(W.words(
        _lines(spark).selectExpr("line_id", "upper(value) AS value"))))
    assert sorted(lower.collect()) == sorted(upper.collect())


def test_large_stop_list_uses_a_join(spark):
    words = W.words(_lines(spark))
    stops = spark.range(W.MAX_INLINE_STOP_WORDS + 5).selectExpr("CAST(id AS STRING) AS word")
    stops = stops.union(spark.createDataFrame([("window",)], "word string"))
    kept = {r.word for r in W.remove_stopwords(words, stops).collect()}
    assert "window" not in kept and "planets" in kept
