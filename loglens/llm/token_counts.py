"""Token counts of whole texts, with every distinct pre-token cut into pieces only once.

Documents are cut into pre-tokens at places that no merge crosses.  The distinct pre-tokens of the
corpus are counted in pieces once, joined back to how often each document has them, and summed per
document.  No list of token ids is ever made.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.pieces import default_model, load_model, read_model
from loglens.llm.word_slices import cut_slices, sum_over_texts
from loglens.sources.tables import read_table


def count_tokens(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key``, n_bytes (UTF-8) and n_tokens (pieces, no begin or end id) for every row.

    A NULL text counts as empty and has no tokens.  NULL and repeated keys keep their rows, and
    other columns are ignored.
    """
    def pieces(units: pa.Array, _: np.ndarray) -> list[np.ndarray]:
        known = load_model(model)
        return [np.array([len(known.encode_pretoken(word.decode())) for word in units.to_pylist()], np.int64)]

    slices = cut_slices(docs.select(key, text), lambda: load_model(model).pretokens)
    return sum_over_texts(slices, pieces, [np.int32], lambda n: [n.astype(np.int64)], "n_tokens long").select(F.col("key").alias(key), "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, root: str, limit: int = 4096) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    counts = count_tokens(read_table(spark, root, "documents"), read_model(default_model()))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
