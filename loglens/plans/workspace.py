"""Where jobs write their output, stream checkpoints and fitted models.

The folder is the one the cluster names in ``spark.checkpoint.dir``: it is
shared by all executors and survives the loss of any one of them.  A local
session without that setting gets a fresh temporary folder; a cluster session
without it is an error, because a machine-local folder would not be visible
to the other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="loglens-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/loglens/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def materialize(df: DataFrame, job: str, by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new run folder and return it read back.

    This cuts the lineage in one job (a ``checkpoint`` of an uncached plan
    runs it twice), and the table lives in the shared folder, so losing an
    executor afterwards costs nothing.  A table written ``by`` a column is
    bucketed, so joins on that column do not shuffle it again.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, job)}/table"
    if by is None:
        df.write.parquet(path)
        return spark.read.parquet(path)
    name = f"loglens_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, by).saveAsTable(name, format="parquet", path=path)
    table = spark.table(name)
    # Only the name is dropped: the files are outside the warehouse and stay.
    spark.sql(f"DROP TABLE {name}")
    return table
