"""From raw documents to training tokens, in five stages.

Toxic documents go, then repeated passages, near copies and documents that
overlap the benchmark; what is left is encoded.  Each stage works on what the
one before it kept, written as Parquet, so a lost executor repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikeweave.llm import decontaminate, jobs, line_dedup, near_dedup, pieces, toxicity
from spikeweave.session import new_run_dir


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the ids of ``rejected``; rows without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    model = jobs.toxicity_model(spark, folder, docs)
    return docs.where(toxicity.score_column(F.col("text"), model) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of passages; one that was copied whole goes."""
    return line_dedup.dedup_lines(docs).where("lines_left > 0 or lines_removed = 0").select("doc.*").withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return without(docs, near_dedup.near_duplicates(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return without(docs, decontaminate.contamination(docs, jobs.table(spark, folder, "benchmark")).where("n_hit > 0"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Subword ids of every document left."""
    return pieces.encode_texts(docs, pieces.load_pieces(jobs.vocabulary_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each one's output is written and read again."""
    docs, out = jobs.table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
