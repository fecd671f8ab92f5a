"""Corpus jobs of (spark, tables_dir) over the ``documents`` and ``conversations`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.decontamination import benchmark_passages
from matchday.llm.near_duplicates import near_duplicate_groups
from matchday.llm.fingerprints import edited_fingerprints, similar_fingerprints
from matchday.llm.lines import without_repeated_lines
from matchday.llm.manifest import dataset_manifest, document_digest, folded_root, proof_digest
from matchday.llm.mixing import mix_sources
from matchday.llm.packing import pack_documents
from matchday.llm.passages import shared_passages
from matchday.llm.repetition import repetition
from matchday.llm.suffixes import without_repeats
from matchday.llm.text import read_documents
from matchday.llm.toxicity import toxicity_scores
from matchday.llm.transcripts import render, train_roles, turns
from matchday.operators.iterative import StepStore


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash (three-word shingles) and its group at three bits or fewer."""
    groups = near_duplicate_groups(read_documents(spark, tables_dir), shingle_words=3, max_distance=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's repetition counts and whether the quality rules keep it."""
    return read_documents(spark, tables_dir).select("doc_id", repetition(F.col("text")).alias("m")).select("doc_id", "m.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    documents, _ = mix_sources(read_documents(spark, tables_dir))
    return documents.select("doc_id", "size", "source_size", "target",
                            (F.col("size") * F.col("repetitions")).alias("taken"), "source", "repetitions")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, one row per piece."""
    return pack_documents(read_documents(spark, tables_dir))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's removed lines and a digest of the text that is left."""
    left = without_repeated_lines(read_documents(spark, tables_dir))
    return left.select("doc_id", "n_lines", "n_exact", "n_near", F.char_length("text").alias("chars_left"),
                       F.sha2("text", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return toxicity_scores(read_documents(spark, tables_dir), labels, held_out)


def document_fingerprints(spark: SparkSession, tables_dir: str, query_every: int = 100) -> DataFrame:
    """Fingerprints of every text and its edited version, with a similarity search.

    ``similar`` lists, for documents whose id is a multiple of ``query_every``,
    one document (the smallest id) for each other fingerprint within three bits.
    """
    store = StepStore(spark, "fingerprints")
    marked = store.put(edited_fingerprints(read_documents(spark, tables_dir)), pin=True)
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    queries = marked.where(F.col("doc_id") % query_every == 0).select("fingerprint").distinct()
    found = (similar_fingerprints(queries, distinct, radius=3)
             .join(distinct.withColumnRenamed("fingerprint", "match"), "match")
             .groupBy(F.col("query").alias("fingerprint")).agg(F.sort_array(F.collect_list("first_id")).alias("similar")))
    similar = F.when(F.col("doc_id") % query_every == 0, F.coalesce("similar", F.array().cast("array<bigint>")))
    return marked.join(found, "fingerprint", "left").select(*marked.columns, similar.alias("similar"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of fifty words or more that an earlier document has, exactly or with edits."""
    return shared_passages(read_documents(spark, tables_dir))


def formatted_chats(transcripts: DataFrame) -> DataFrame:
    """Recover the turns of every transcript and render them in the chat format.

    ``transcripts`` has ``conv_id``, ``transcript`` and ``states`` (the known
    state of each line).  The model learns from four fifths of the
    conversations; ``n_right`` counts the lines per transcript whose role it
    finds, and ``held_out`` marks those it has not seen.
    """
    held_out = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 5 == 0
    model = train_roles(transcripts.where(~held_out))
    parsed = transcripts.withColumns({"held_out": held_out, "turns": turns(F.col("transcript"), model)})
    found = F.flatten(F.transform("turns", lambda t: F.array_repeat(t["role"], t["n_lines"])))
    right = F.zip_with(found, "states", lambda a, b: (a == F.rtrim(b, F.lit("+"))).cast("int"))
    return parsed.select("conv_id", "held_out", F.size("turns").alias("n_turns"), F.size("states").alias("n_lines"),
                         F.aggregate(right, F.lit(0), lambda n, x: n + F.coalesce(x, F.lit(0))).alias("n_right"),
                         render(F.col("turns")).alias("chat"))


def without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that start earlier."""
    left = without_repeats(read_documents(spark, tables_dir), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in ten-word passages of benchmark items, and of which."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    marked = benchmark_passages(read_documents(spark, tables_dir), benchmark, window=10)
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))


def verified_documents(docs: DataFrame, arrived: Column) -> DataFrame:
    """The manifest of ``docs``, and whether the text that ``arrived`` for each leads to the same root."""
    manifest = dataset_manifest(docs, arrived=document_digest(arrived))
    return manifest.withColumn("folded_root", folded_root(F.col("arrived"), F.col("path"))).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
