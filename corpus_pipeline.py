"""Prepare a text corpus for training: clean, filter, deduplicate, encode.

Every stage takes the documents that the one before kept, ``(spark, docs,
tables)``, and returns those that it keeps.  Stages are joined by written
tables, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm import bpe, decontaminate, near_duplicates, quality, toxicity
from gustline.llm.words import read_table
from gustline.workspace import fresh_path


def clean(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the lines that fail the quality rules, and documents with too little left."""
    verdict = "_".join(["verdict", *docs.columns])  # no column of the documents has this name
    judged = quality.judge(docs, into=verdict)
    kept, text = judged.where(F.col(verdict)["kept"]), F.col(verdict)["cleaned"]
    changed = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {})
    return kept.withColumns(changed).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.train(docs, read_table(spark, tables, "labels"))
    toxic = toxicity.score(docs, model).where("score >= 0.5").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    others = near_duplicates.near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    found = decontaminate.find_passages(docs, read_table(spark, tables, "benchmark"))
    hit = found.where(F.size("matches") > 0).select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode every text; ``token_ids`` packs 32-bit little-endian ids."""
    encoded = docs.select("doc_id", bpe.Tokenizer(spark).encode("text").alias("token_ids"))
    return encoded.select("doc_id", bpe.token_count("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", clean),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of ``tables`` and return the encoded corpus."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus/{name.replace(' ', '-')}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
