"""Preparing a corpus for training, stage by stage.

``run(spark, tables_dir)`` takes the table ``documents`` through all stages.
Each stage gets what the one before it kept, read back from the shared
checkpoint folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from dinestar.llm import language_id, near_copies, quality_rules
from dinestar.llm.queries import packed
from dinestar.sources.tables import materialize


def _whole(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, ``doc``, so that columns an operator adds
    never replace those of the documents."""
    return docs.select("text", F.struct("*").alias("doc"))


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document the language its text shows; documents without any
    (no text, no letters) go."""
    found = language_id.identify(_whole(docs), language_id.fit(docs)).where("language.lang_pred != 'und'")
    return found.select(F.col("doc").withField("lang", F.col("language.lang_pred")).alias("doc")).select("doc.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that pass the current quality policy."""
    return quality_rules.apply_policy(quality_rules.ledger(_whole(docs), ["doc"]), "v1").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest
    id.  Rows with one id but different contents are different documents; of
    rows that are the same throughout one stays."""
    row = F.struct("doc_id", F.xxhash64("*").alias("content"))
    groups = near_copies.near_copies(docs.select(row.alias("row"), "text"), "row", shingle_words=3, max_bits=3)
    first = groups.where("row = component_id").groupBy("row").agg(F.count("*").alias("times"))
    kept = docs.select(row.alias("row"), F.struct("*").alias("doc")).join(first, "row")
    once, repeated = (kept.where(times).select("doc.*") for times in ("times = 1", "times > 1"))
    return once.unionAll(repeated.dropDuplicates())


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packed(docs)


STAGES = [
    ("language ID", identify_language),
    ("quality rules", apply_quality_rules),
    ("SimHash near-dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
