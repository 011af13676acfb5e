"""Cleans a corpus of documents for training and turns it into token ids.

Each stage works on all that the stage before it kept, and its result is written to the run's folder
before the next one starts, so a lost executor never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontamination, line_quality, line_runs, near_duplicates, pieces
from loglens.plans.workspace import run_folder
from loglens.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or are mostly boilerplate."""
    field = line_quality.learn_field(docs, read_table(spark, sf_dir, "labels"))
    return line_quality.keep_good_documents(docs, field)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of runs of lines, and documents of which nothing is left."""
    kept = line_runs.remove_repeated_runs(docs).where("n_removed = 0 or n_removed < n_lines")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, each closed by the end id."""
    return pieces.encode_texts(docs, pieces.read_model(pieces.default_model())).drop("text")


STAGES = [
    ("quality rules", quality),
    ("line dedup", repeated_lines),
    ("near-duplicate removal", near_copies),
    ("benchmark decontamination", benchmark_copies),
    ("piece encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
