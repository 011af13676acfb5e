"""Exact SentencePiece encoding and decoding for merge-type (BPE) models.

A BPE result is the only sequence of pieces in which every two neighbours are compatible: merging
their joined text again gives the same two pieces.  So a text needs no merge queue.  The encoder
walks left to right, takes the longest piece that an Aho-Corasick automaton found at the position,
and keeps it if its end is not known to fail and it is compatible with the piece before.
Otherwise it tries the next shorter piece, and with none left it marks the position as failed in a
bit field and steps back.  Every position fails at most once, so the time stays linear.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
_ROWS_OUT = 500


class PieceModel:
    """A BPE model of pieces, read from the bytes of a ``.model`` file.

    Models with user-defined pieces, text normalisation or without byte fallback are refused:
    the compatibility rule does not cover them.
    """

    KNOWN_WORDS = 400_000
    KNOWN_PAIRS = 500_000

    def __init__(self, model: bytes) -> None:
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.texts = [lib.id_to_piece(i) for i in range(lib.get_piece_size())]
        plain = [i for i in range(len(self.texts))
                 if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.ids = {self.texts[i]: i for i in plain}
        self.rank = {self.texts[i]: -lib.get_score(i) for i in plain}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end_id = lib.eos_id()
        self._byte_of = {i: b for b, i in enumerate(self.bytes)}
        self._control = {i for i in range(len(self.texts)) if lib.is_control(i)}
        if not all(map(lib.is_byte, self.bytes)) or lib.normalize(" ﬁ  ") != f"{SPACE * 2}ﬁ{SPACE * 2}":
            raise ValueError("the model must have byte fallback and leave texts as they are")
        self.characters = {c for t in self.ids for c in t}
        if not self.characters <= self.ids.keys():
            raise ValueError("every character of a piece must be a piece")
        self.pairs: dict[tuple[str, str], bool] = {}
        self.finder = ahocorasick.Automaton()
        usable = [t for t in self.ids if len(t) == 1 or self.merge(t) == [t]]
        for text in usable:
            self.finder.add_word(text, text)
        self.finder.make_automaton()
        known = set(usable)
        self.shorter = {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in known), "")
                        for t in usable}
        self.pretoken = re.compile(self._cuts())
        self.words = _Words(self)

    def _cuts(self) -> str:
        """A pattern for the parts of a text that no merge joins, as no piece spans their borders.

        Cuts lie before a space mark, around a line feed, and between a letter and a sign that
        never follows a letter inside a piece.
        """
        if any(SPACE in t.lstrip(SPACE) or "\n" in t for t in self.ids):
            return r"(?s).+"
        follow = {b for t in self.ids for a, b in zip(t, t[1:]) if a.isalpha()}
        signs = "".join(re.escape(c) for c in string.punctuation if c not in follow)
        word = rf"[^\W\d_]+(?=[{signs}])|" if signs else ""
        return rf"{SPACE}*(?:{word}[^{SPACE}\n]+)|{SPACE}+|\n"

    def merge(self, text: str) -> list[str]:
        """Merge characters by the model's own order: best pair first, leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == np.inf:
                break
            at = ranks.index(best)
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the joined text gives these two pieces again; remembered in ``pairs``."""
        if len(self.pairs) >= self.KNOWN_PAIRS:
            self.pairs.clear()
        found = self.pairs[left, right] = self.merge(left + right) == [left, right]
        return found

    def _encode_known(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all pieces."""
        longest = [""] * len(text)
        for end, piece in self.finder.iter(text):  # of the pieces with one start, the longest ends last
            longest[end + 1 - len(piece)] = piece
        if longest[0] == text:
            return [text]
        pairs, shorter = self.pairs, self.shorter
        failed = bytearray(len(text) // 8 + 1)
        taken, at, piece, before = [""], 0, longest[0], ""
        while True:
            while piece:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1:
                    fits = pairs.get((before, piece)) if before else True
                    if fits or fits is None and self.compatible(before, piece):
                        break
                piece = shorter[piece]
            if piece:
                taken.append(piece)
                if end == len(text):
                    return taken[1:]
                at, before, piece = end, piece, longest[end]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = shorter[taken.pop()]
                at -= len(before)
                before = taken[-1]

    def encode_pretoken(self, text: str) -> list[int]:
        """Ids of a text with spaces written as marks, by runs of known characters."""
        out: list[int] = []
        start = 0
        if self.characters.issuperset(text):
            return [self.ids[p] for p in self._encode_known(text)]
        for at, char in enumerate(text):
            if char not in self.characters:
                if start < at:
                    out += [self.ids[p] for p in self._encode_known(text[start:at])]
                out += [self.bytes[b] for b in char.encode()]
                start = at + 1
        if start < len(text):
            out += [self.ids[p] for p in self._encode_known(text[start:])]
        return out

    def pretokens(self, text: str) -> list[str]:
        """Cut a text, with the leading space that the model adds, where no merge can cross."""
        return self.pretoken.findall(f" {text}".replace(" ", SPACE)) if text else []

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(b"".join(map(self.words.__getitem__, self.pretokens(text))), np.int32).tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids: control ids vanish, bytes join to characters, marks become spaces."""
        out = b"".join(bytes([self._byte_of[i]]) if i in self._byte_of else
                       b"" if i in self._control else self.texts[i].replace(SPACE, " ").encode() for i in ids)
        return out.decode("utf-8", "replace").removeprefix(" ")


class _Words(dict):
    """Pre-token -> its ids as int32 bytes; emptied when full."""

    LONGEST = 64

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self.model.encode_pretoken(word)).tobytes()
        if len(word) <= self.LONGEST:
            if len(self) >= self.model.KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def load_model(model: bytes) -> PieceModel:
    """The model of these bytes, built once in each worker process."""
    return PieceModel(model)


def read_model(path: str) -> bytes:
    """The bytes of a model file, read where the job is planned and sent along with its tasks."""
    with open(path, "rb") as file:
        return file.read()


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _with_column(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    if name in schema.names:
        raise ValueError(f"the input already has a column {name}")
    return T.StructType([*schema.fields, T.StructField(name, kind)])


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", ids: str = "piece_ids",
                 end: bool = True) -> DataFrame:
    """Add ``ids``: the piece ids of column ``text``, as the library gives them, whole texts.

    A NULL or empty text has the end id alone (or none without ``end``).  All other columns and
    all rows pass through; a clash with the name ``ids`` is an error.
    """
    where = docs.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_model(model)
        last = np.array([known.end_id] * end, np.int32).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_OUT):
                part = batch.slice(at, _ROWS_OUT)
                rows = [b"".join([*map(known.words.__getitem__, known.pretokens(x or "")), last])
                        for x in part.column(where).to_pylist()]
                offsets = np.cumsum([0, *map(len, rows)]) // 4
                column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                  pa.array(np.frombuffer(b"".join(rows), np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, ids])

    return docs.mapInArrow(encode, _with_column(docs.schema, ids, T.ArrayType(T.IntegerType())))


def decode_texts(docs: DataFrame, model: bytes, ids: str = "piece_ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``: the text of the ids in column ``ids``; NULL ids give an empty text."""
    where = docs.columns.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_model(model)
        table = pa.array([t.replace(SPACE, " ").encode() for t in known.texts], pa.binary())
        odd = np.zeros(len(known.texts), bool)
        odd[[*known._byte_of, *known._control]] = True
        table = pa.array([bytes([known._byte_of[i]]) if i in known._byte_of else b"" if odd[i] else x.as_py()
                          for i, x in enumerate(table)], pa.binary())
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_OUT):
                part = batch.slice(at, _ROWS_OUT)
                column = part.column(where).fill_null([]) if part.column(where).null_count else part.column(where)
                offsets = np.asarray(column.offsets)
                flat = table.take(column.values.slice(offsets[0], offsets[-1] - offsets[0]))
                ends = np.frombuffer(flat.buffers()[1], np.int32, len(flat) + 1) if len(flat) else np.zeros(1, int)
                data = flat.buffers()[2].to_pybytes() if len(flat) else b""
                ends = ends[offsets - offsets[0]]
                texts = [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*part.schema.names, decoded])

    return docs.mapInArrow(decode, _with_column(docs.schema, decoded, T.StringType()))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of both.

    doc_id, n_tokens (all ids, the end id included), ids_sha256 (of the decimal ids joined by one
    space), decoded_sha256 (of the decoded text).
    """
    model = read_model(default_model())
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, model).drop("text")
    return decode_texts(encoded, model).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
