"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup table is broadcast explicitly.
BROADCAST_MAX_ROWS = 100_000
# Bound of its text form, so that a few very long values don't slip through.
BROADCAST_MAX_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows and 64 MB, else ``df``.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the join
    is left to the planner, which shuffles both sides (and, with adaptive
    execution, still broadcasts if the runtime size turns out small).
    """
    size = F.octet_length(F.to_json(F.struct(*(df[c] for c in df.columns))))
    rows, size = df.limit(max_rows + 1).agg(F.count("*"), F.sum(size)).first()
    if rows <= max_rows and (size or 0) <= BROADCAST_MAX_BYTES:
        return F.broadcast(df)
    return df
