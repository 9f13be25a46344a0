"""A training corpus from raw documents: filtered, deduplicated, decontaminated and packed.

Every stage takes the documents that the stage before it kept.  Each result is
stored, so a stage that fails can start again from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.encoder import tokenizer_json
from cardrisk.llm.folds import held_out
from cardrisk.llm.line_dedup import drop_shared_lines
from cardrisk.llm.packing import pack_documents
from cardrisk.llm.positional_index import benchmark_matches
from cardrisk.llm.simhash import near_duplicate_groups
from cardrisk.llm.toxicity import learn_toxicity, toxicity_score
from cardrisk.session import write_and_reread, scratch_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn_toxicity(docs, labels.where(~held_out("doc_id")))
    return docs.where(toxicity_score(model, F.col("text")) < 0.5)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that three or more of them share; the last one keeps them."""
    others = F.struct(F.lit(0), *[c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]).alias("others")
    kept = drop_shared_lines(docs.select("doc_id", "text", others), carried_columns=["others"])
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text").cast("long").alias("n_chars")}
    return kept.select(*[own.get(c, F.col("others")[c].alias(c)) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near duplicates.

    Of rows that repeat an id, the one that is least by its columns in order
    stays.  Documents without an id all stay.
    """
    doc = F.struct(*docs.columns).alias("doc")
    known = docs.where(F.col("doc_id").isNotNull())
    first = near_duplicate_groups(known).where(F.col("doc_id") == F.col("component_id"))
    ids = first.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    kept = known.select("doc_id", doc).join(ids, "doc_id")
    repeated = kept.where(F.col("rows") > 1).groupBy("doc_id").agg(F.min("doc").alias("doc"))
    once = kept.where(F.col("rows") == 1).select("doc.*").unionByName(repeated.select("doc.*"))
    return once.unionByName(docs.where(F.col("doc_id").isNull()))


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no passage of the benchmark; those without an id are told apart by their text."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = benchmark_matches(docs.where(F.col("doc_id").isNotNull()), benchmark).where(F.col("n_hit") > 0)
    known = docs.where(F.col("doc_id").isNotNull()).join(found, "doc_id", "left_anti")
    texts = docs.where(F.col("doc_id").isNull()).select(
        F.struct(*docs.columns).alias("doc"), "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    )
    found = benchmark_matches(texts, benchmark, id_column="digest").where(F.col("n_hit") > 0)
    return known.unionByName(texts.join(found, "digest", "left_anti").select("doc.*"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in training sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_shared_lines),
    ("SimHash near-dedup", keep_one_of_similar),
    ("benchmark decontamination", remove_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing each result before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_reread(stage(spark, docs, folder), scratch_dir(spark, f"corpus-{number}"))
    return docs
