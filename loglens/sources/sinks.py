"""Per-batch report folders and the topic writer.

A report of micro-batch N is written to ``<root>/<report>/batch_id=N`` with
mode ``overwrite``: a batch replayed after a failure or a restart replaces its
own folder and never adds to it, and ``batch_id`` reads back as a partition
column that readers can prune on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loglens.functions.messages import END_MARKER, payload


def report_path(root: str, name: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/batch_id={batch_id}"


def write_report(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(report_path(root, name, batch_id))


def read_reports(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Every batch folder of report ``name``, with ``batch_id`` from the folder name."""
    full = StructType([StructField("batch_id", LongType()), *schema.fields])
    from loglens.plans.workspace import path_exists

    folder = f"{root.rstrip('/')}/{name}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(folder).select(*full.fieldNames())


def publish_lines(lines: DataFrame, fmt: str = "kafka", options: dict[str, str] | None = None,
                  path: str | None = None, end_marker: str | None = END_MARKER,
                  order: list[str] | None = None, parts: int = 1) -> None:
    """Publish every non-NULL line as one keyless UTF-8 message, then the end marker.

    Each payload is the line without outer white space.  The lines go out in
    one distributed write; the marker is a second write that starts only after
    the first has finished, so it follows every line.  For Kafka, pass
    ``topic`` and ``kafka.bootstrap.servers`` in ``options``; for a file
    stand-in, pass ``path``.  ``order`` names the columns that fix the publish
    order; with a file stand-in they are kept as the ``seq`` column, and the lines
    go out in ``parts`` writes one after another, so that a consumer can start on the first.
    """
    from loglens.plans.workspace import materialize

    opts = dict(options or {})
    src = lines.where(F.col("value").isNotNull())
    if fmt == "kafka":
        msgs = src.select(payload("value").alias("value"))
        msgs.write.format("kafka").options(**opts).save()
        if end_marker is not None:
            marker = lines.sparkSession.createDataFrame([(bytearray(end_marker.encode()),)], "value binary")
            marker.write.format("kafka").options(**opts).save()
        return
    msgs = with_sequence(src, order or []).select(
        "seq", payload("value").alias("payload"))
    if parts == 1:
        msgs.write.format(fmt).options(**opts).mode("append").save(path)
    else:
        msgs = materialize(msgs, "numbered-messages")
        each = max(1, -(-msgs.count() // parts))
        for part in range(parts):
            own = msgs.where((F.col("seq") > part * each) & (F.col("seq") <= (part + 1) * each))
            own.write.format(fmt).options(**opts).mode("append").save(path)
    if end_marker is not None:
        last = lines.sparkSession.read.format(fmt).load(path).agg(F.max("seq").alias("m"))
        marker = last.select((F.coalesce(F.col("m"), F.lit(0)) + 1).alias("seq"),
                             F.lit(end_marker).cast("binary").alias("payload"))
        marker.write.format(fmt).options(**opts).mode("append").save(path)


def with_sequence(df: DataFrame, order: list[str]) -> DataFrame:
    """Number rows from 1 in the order of ``order`` without a single-task window.

    The rows are range-partitioned by ``order`` and written, each partition
    sorted, to the shared folder; part files are named by partition number,
    so file-name order is range order.  Rows are then numbered through the
    files (see ``number_lines``): a light pass counts the rows of every file
    split, and each row's number is the count of all earlier splits plus its
    place in its own.
    """
    from loglens.plans.workspace import materialize
    from loglens.sources.text_files import number_lines

    if not order:
        order = df.columns
    sorted_df = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order), "sequence")
    tagged = sorted_df.select("*", F.col("_metadata.file_path").alias("_file"),
                              F.col("_metadata.file_block_start").alias("_split"))
    return number_lines(tagged, "_file", out_col="seq", across_files=True).drop("_file")
