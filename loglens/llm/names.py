"""Names for helper columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the same with underscores behind it if ``df`` has such a column already."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def refuse_columns(df: DataFrame, *names: str) -> None:
    """Raise an error if ``df`` already has one of the columns that an operator adds."""
    if clash := {name.lower() for name in names} & {column.lower() for column in df.columns}:
        raise ValueError(f"the input already has the columns {sorted(clash)}")
