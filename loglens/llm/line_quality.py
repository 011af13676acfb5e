"""Document quality by labelling the sequence of lines.

A linear-chain conditional random field labels every line of a document as content or boilerplate
from the line's own look and the label before it.  Viterbi decoding finds the best labels, and the
share of words in content lines decides whether the document stays.  The field is fitted on a
bounded sample of labelled documents, whose lines all take the document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import textarrays as A
from loglens.sources.tables import read_table

SAMPLE_DOCUMENTS = 1_000
SAMPLE_LINES = 40
CONTENT_SHARE = 0.5
LEAST_WORDS = 50
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOL, _UPPER, _DIGIT = (np.isin(np.arange(256), np.frombuffer(x, np.uint8)) for x in (
    b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"))
_CHARACTER = (np.arange(256) & 0xC0) != 0x80


@dataclass
class Lines:
    """Measures of each text, and of its lines with a word: text, words and features."""

    measures: np.ndarray
    text: np.ndarray
    words: np.ndarray
    features: np.ndarray


def _between(mask: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Set places of ``mask`` before each edge."""
    return np.concatenate([[0], np.cumsum(mask)])[edges]


def read_lines(texts: A.Texts) -> Lines:
    """Measure the texts of a block."""
    starts, ends, text = texts.lines
    first, last = np.searchsorted(texts.starts, starts), np.searchsorted(texts.starts, ends)
    worded = last > first
    starts, ends, text, first, last = (x[worded] for x in (starts, ends, text, first, last))
    head, _ = A.first_in_group(text, texts.span_hash(starts, ends))
    again = head != np.arange(len(head))

    words = len(texts.starts)
    names = A.window_hash(texts.word_hash, 3)
    inside = np.flatnonzero(texts.word_text[: len(names)] == texts.word_text[2: 2 + len(names)])
    _, times = A.first_in_group(texts.word_text[inside], names[inside])
    repeated = A.covered(inside[times > 1], 3, words)

    character = _CHARACTER[texts.data]
    letters = character & ~texts.space
    symbols = _SYMBOL[texts.data]
    per_text = [np.diff(texts.word_offsets), *(np.diff(_between(mask, texts.offsets)) for mask in (letters, symbols)),
                np.bincount(text[again], minlength=len(texts)), np.diff(_between(repeated, texts.word_offsets))]

    size, count = _between(letters, ends) - _between(letters, starts), last - first
    share = [np.minimum(10 * (_between(mask, ends) - _between(mask, starts)) / size, 2)
             for mask in (symbols, _UPPER[texts.data], _DIGIT[texts.data], texts.data == ord("!"))]
    spread = (_between(repeated, last) - _between(repeated, first)) / count
    features = np.stack([np.ones(len(text)), *share, spread, again, size / count / 10, np.log1p(count) / 5], 1)
    return Lines(np.stack(per_text, 1).astype(np.int64), text, count, features)


@dataclass
class LineField:
    """Weights of a line's features for content against boilerplate, and of each pair of labels."""

    weights: np.ndarray
    pairs: np.ndarray

    def decode(self, text: np.ndarray, features: np.ndarray) -> np.ndarray:
        """The best label (1: content) of every line; all texts advance by one line at a time."""
        labels = np.zeros(len(text), np.int64)
        if not len(text):
            return labels
        heads = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        sizes = np.diff(np.append(heads, len(text)))
        order = np.argsort(-sizes, kind="stable")
        heads, sizes = heads[order], sizes[order]
        own = features @ self.weights
        came, score = np.zeros((len(text), 2), np.int64), np.zeros((len(heads), 2))
        score[:, 1] = own[heads]
        longer = lambda step: int(np.searchsorted(-sizes, -step, "left"))
        for step in range(1, sizes[0]):
            n = longer(step)
            ways = score[:n, :, None] + self.pairs
            came[heads[:n] + step] = ways.argmax(1)
            score[:n] = ways.max(1)
            score[:n, 1] += own[heads[:n] + step]
        last = score.argmax(1)
        for step in range(sizes[0] - 1, -1, -1):
            n = longer(step)
            labels[heads[:n] + step] = last[:n]
            last[:n] = came[heads[:n] + step, last[:n]]
        return labels


def fit_field(features: list[np.ndarray], labels: list[int], steps: int = 300, rate: float = 0.2,
              penalty: float = 1e-4) -> LineField:
    """Fit by gradient ascent on the conditional likelihood of label sequences.

    ``features`` has one array of lines for each document.  Without documents of both labels
    nothing can be learned, and every line counts as content.
    """
    width = len(MEASURES) + 4
    if len(set(labels)) < 2:
        return LineField(np.eye(width)[0], np.zeros((2, 2)))
    longest = max(map(len, features))
    x, mask = np.zeros((len(features), longest, width)), np.zeros((len(features), longest), bool)
    for at, lines in enumerate(features):
        x[at, : len(lines)], mask[at, : len(lines)] = lines, True
    y = np.array(labels)
    truth = np.zeros((2, 2))
    for label in (0, 1):
        truth[label, label] = mask[y == label, 1:].sum()
    seen = np.einsum("ntd,nt->d", x, mask * y[:, None])
    theta = np.zeros(width + 4)
    moment, square, total = np.zeros_like(theta), np.zeros_like(theta), mask.sum()
    for step in range(1, steps + 1):
        pairs = theta[width:].reshape(2, 2)
        own = np.stack([np.zeros(mask.shape), x @ theta[:width]], 2)
        forward, backward = own.copy(), np.zeros_like(own)
        for t in range(1, longest):
            forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, :, None] + pairs, 1)
        for t in range(longest - 2, -1, -1):
            ways = np.logaddexp.reduce(pairs + (own[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(mask[:, t + 1, None], ways, 0)
        both = forward + backward
        norm = np.logaddexp.reduce(both, 2)
        content = np.exp(both[..., 1] - norm) * mask
        joint = forward[:, :-1, :, None] + pairs + (own + backward)[:, 1:, None, :] - norm[:, :-1, None, None]
        expected = (np.exp(np.minimum(joint, 0)) * mask[:, 1:, None, None]).sum((0, 1))
        slope = np.concatenate([seen - np.einsum("ntd,nt->d", x, content), (truth - expected).ravel()]) / total
        slope -= penalty * theta
        moment, square = 0.9 * moment + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        theta = theta + rate * moment / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return LineField(theta[:width], theta[width:].reshape(2, 2))


def learn_field(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                quality: str = "quality", most: int = SAMPLE_DOCUMENTS) -> LineField:
    """Fit a field on at most ``most`` labelled documents, half of each label, and 40 lines of each."""
    chosen = labels.where(F.col(quality).isin(0, 1)).select(F.col(key).alias("label_key"), F.col(quality).cast("int").alias("label"))
    order = F.xxhash64("label_key")
    chosen = (chosen.where("label = 0").orderBy(order).limit(most // 2)
              .union(chosen.where("label = 1").orderBy(order).limit(most // 2)))
    sample = docs.join(F.broadcast(chosen), F.col(key) == F.col("label_key")).select("label", text)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in A.blocks(batch.column(1)):
                lines = read_lines(texts)
                ends = np.searchsorted(lines.text, np.arange(len(texts) + 1))
                rows = [lines.features[a: min(b, a + SAMPLE_LINES)].tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), pa.array(rows, pa.binary())],
                                                 names=["label", "lines"])

    rows = sample.mapInArrow(measure, "label int, lines binary").where(F.length("lines") > 0).limit(2 * most).collect()
    rows.sort(key=lambda r: (r["label"], bytes(r["lines"])))
    return fit_field([np.frombuffer(r["lines"]).reshape(-1, len(MEASURES) + 4) for r in rows], [r["label"] for r in rows])


def _judge(texts: A.Texts, field: LineField) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Measures, share of content words, and the two verdicts on each text of a block."""
    lines = read_lines(texts)
    words, repeated = lines.measures[:, 0], lines.measures[:, 4]
    content = lines.words * field.decode(lines.text, lines.features)
    share = np.bincount(lines.text, content, len(texts)) / np.maximum(words, 1)
    failed = (words < LEAST_WORDS) | (repeated * 100 > words * 50)
    return lines.measures, share, failed, ~failed & (share >= CONTENT_SHARE)


def judge_documents(docs: DataFrame, field: LineField, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key``, the measures of each text, content_share, base_failed and kept.

    Measures count words, code points in words, the symbols ``#*$%&|<>``, lines with a word that
    equal an earlier line, and words in three-word windows found twice or more in the text.  A text
    of fewer than 50 words, or with over half of its words in such windows, fails; a NULL text has
    no words.  Other texts stay if at least half of their words are in content lines.
    """
    names = [key, *MEASURES, "content_share", "base_failed", "kept"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in A.blocks(batch.column(1)):
                measures, *rest = _judge(texts, field)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), *map(pa.array, measures.T.copy()), *map(pa.array, rest)],
                    names=names)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"{key} {kind}, {' long, '.join(MEASURES)} long, content_share double, base_failed boolean, kept boolean"
    return docs.select(key, text).mapInArrow(judge, schema)


def keep_good_documents(docs: DataFrame, field: LineField, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with all their columns."""
    where = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in A.blocks(batch.column(where)):
                yield batch.slice(texts.first, len(texts)).filter(pa.array(_judge(texts, field)[3]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document, by a field fitted on the folder's labels."""
    docs = read_table(spark, root, "documents", spread=True)
    return judge_documents(docs, learn_field(docs, read_table(spark, root, "labels")))
