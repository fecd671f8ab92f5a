"""From raw documents to packed training sequences, one stage after the other.

``STAGES`` lists the stages in order.  Each takes (spark, docs, tables_dir)
and returns what it keeps, with the columns of ``documents``; the last one
returns the packed pieces.  :func:`run` writes every stage's result as Parquet
below ``spark.checkpoint.dir`` and gives the next stage the table it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.lines import without_repeated_lines
from matchday.llm.mixing import mixed_documents
from matchday.llm.near_duplicates import drop_near_duplicates
from matchday.llm.packing import pack_documents
from matchday.llm.repetition import repetition
from matchday.llm.text import read_documents
from matchday.operators.iterative import StepStore


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop very short documents and those made of repetition."""
    return docs.where(repetition(F.col("text"))["kept"])


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier line; documents left without words go."""
    left = without_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the mix into sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    store = StepStore(spark, "corpus-pipeline")
    docs = read_documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = store.put(stage(spark, docs, tables_dir))
    return docs
