"""Reading text files (plain or compressed) as a table of numbered lines.

``spark.read.text`` gives one row per line and picks the decompression codec
from the file name (``.gz``, ``.bz2``, ...); plain files are split into byte
ranges and read in parallel, a gzip file is read by one task.  Line numbers
are not part of a text scan, so they are rebuilt without ever gathering a
file into one task:

1. each row is tagged with its file, the start of its split and a row id that
   grows by one inside a partition (``monotonically_increasing_id``);
2. the tagged rows are written to the shared folder once, because a second scan
   may cut the files into other splits, and the lines of every split are counted
   from that table (one row per split);
3. a running sum over the splits of a file gives the number of lines before
   each split, and a join puts that offset back on the rows.

The split table has one row per split (a 128 MB split per row by default),
so it grows with the data, slowly.  It is written to the shared folder once,
then broadcast to the rows after a row-count check; beyond the bound the join
shuffles instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators.joins import broadcast_if_small
from loglens.plans.workspace import materialize

# The ASCII record separator; a line separator for files whose lines may
# themselves hold CR or LF characters.
RECORD_SEPARATOR = "\x1e"


def read_lines(spark: SparkSession, paths: str | Iterable[str],
               line_sep: str | None = None, path_col: str = "path",
               name_filter: str | None = None, parts_of: Sequence[str] = ()) -> DataFrame:
    """One row per line of the files under ``paths``: partition columns, then
    ``path`` (the file), ``line_no`` (1-based) and ``value`` (the line).

    ``line_sep`` None accepts LF, CR LF and CR as line ends, like Hadoop; give
    a separator to read files written with another one.  ``name_filter`` is a
    glob that file names must match, such as ``*.gz``.  ``parts_of`` names the
    partition columns that identify a log stored in several files: its lines
    are numbered through all of them, in the order of their paths.
    """
    reader = spark.read.format("text")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if name_filter is not None:
        reader = reader.option("pathGlobFilter", name_filter)
    raw = reader.load(paths if isinstance(paths, str) else list(paths))
    return number_lines(with_file_split(raw, path_col), path_col, parts_of=parts_of)


def with_file_split(raw: DataFrame, path_col: str = "path", time_col: str | None = None) -> DataFrame:
    """Tag the rows of a text scan with their file and the start of their split.

    With ``time_col`` they get the file's modification time too.

    Works on a streaming text source too, where the tags have to be taken
    before the rows reach a ``foreachBatch`` handler.
    """
    extra = [c for c in raw.columns if c != "value"]
    if time_col is not None:
        extra.append(F.col("_metadata.file_modification_time").alias(time_col))
    return raw.select(*extra, F.col("_metadata.file_path").alias(path_col),
                      F.col("_metadata.file_block_start").alias("_split"), "value")


def number_lines(tagged: DataFrame, path_col: str = "path", out_col: str = "line_no",
                 across_files: bool = False, parts_of: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based row number to rows tagged by ``with_file_split``.

    Numbers restart in every file, or, with ``across_files``, run on through
    the files in the order of their paths.  With ``parts_of`` they run on
    through the files that agree in these columns.  ``tagged`` must come straight
    from a scan (no shuffle in between), so that a partition's rows are in
    file order.  The split tag is dropped; all other columns are kept.
    """
    rows = materialize(tagged.withColumn("_row", F.monotonically_increasing_id()), "tagged-lines")
    splits = (rows.groupBy(*parts_of, path_col, "_split")
              .agg(F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first")))
    if parts_of:
        earlier = Window.partitionBy(*parts_of).orderBy(path_col, "_split")
    elif across_files:
        earlier = Window.orderBy(path_col, "_split")
    else:
        earlier = Window.partitionBy(path_col).orderBy("_split")
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    splits = materialize(splits.drop("_lines", *parts_of), "line-splits")
    numbered = rows.join(broadcast_if_small(splits), [path_col, "_split"])
    number = (F.col("_before") + (F.col("_row") - F.col("_first")) + 1).cast("bigint")
    keep = [c for c in tagged.columns if c not in ("_split", "value")]
    tail = ["value"] if "value" in tagged.columns else []
    return numbered.select(*keep, number.alias(out_col), *tail)
