"""The corpus jobs over a folder of stored tables, with the settings used in production.

Each function takes a session and the folder that holds ``documents``,
``embeddings``, ``benchmark`` and ``labels``, one Parquet file or folder each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.encoder import tokenizer_json
from cardrisk.llm.folds import held_out
from cardrisk.llm.language_id import learn_languages, predict_language
from cardrisk.llm.lattice import near_duplicate_vectors
from cardrisk.llm.line_dedup import drop_shared_lines
from cardrisk.llm.packing import pack_documents
from cardrisk.llm.positional_index import benchmark_matches
from cardrisk.llm.quality_rules import plan_cascade, rate_quality
from cardrisk.llm.simhash import near_duplicate_groups
from cardrisk.llm.substring_dedup import drop_repeated_passages
from cardrisk.llm.token_files import ids_crc32, read_token_files, write_token_files
from cardrisk.llm.toxicity import learn_toxicity, toxicity_score
from cardrisk.session import scratch_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines other documents repeat, and a digest of the text without them."""
    kept = drop_shared_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat an earlier passage, and a digest of the words that remain."""
    kept = drop_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = learn_toxicity(docs, labels.where(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report each one's place and digest from the files."""
    path = scratch_dir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), path, tokenizer_json("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32(F.col("ids")).alias("ids_crc32"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words and items of the benchmark that it contains."""
    found = benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in training sequences of 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_json("word_bpe_49k.json"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most 4 bits from one to the next."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label whose cosine is at least 0.98 from one to the next."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the known languages is held out from training."""
    docs = _table(spark, folder, "documents")
    known = learn_languages(docs.where(~held_out("doc_id")))
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), predict_language(docs, known).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it passes all rules."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", rate_quality(F.col("text"), plan_cascade(docs)).alias("rated")).select("doc_id", "rated.*")
