"""Prepare a corpus for training: language, near-duplicates, benchmark leaks, packing.

Each stage takes the documents that the one before it kept. All but the last return the
columns of ``documents``; the last returns each document's places in training sequences.
Decisions are made on ids; the texts themselves are not shuffled to be filtered. Documents
with a null id can't be told apart, so no stage but the first drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, language_id, packing, queries, simhash
from ledgerline.session import materialize

#: A text that has less than this in common with every language's profile is in none of them.
LEAST_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language of the labelled ones: without letters, or unlike them all.

    Null and empty texts go, too; repeated rows stay. Without any labelled document nothing is known
    and all documents go.
    """
    known = language_id.profiles(docs)
    return docs.where(language_id.language_of(F.col("text"), known)["score"] >= LEAST_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates, once, also if its row is repeated."""
    groups = materialize(simhash.near_duplicates(docs, distance=3, shingle=3), "groups")
    dropped = materialize(groups.where("doc_id <> component_id").select("doc_id").distinct(), "dropped")
    kept = docs.join(dropped, "doc_id", "left_anti")
    repeated = materialize(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept.select(docs.columns)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; an empty benchmark drops none."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(materialize(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences of 1024 tokens; null and empty texts are an end of text."""
    return packing.pack_documents(docs, queries.vocabulary(), queries.END_OF_TEXT, 1024)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written once."""
    docs = queries.documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), "documents")
    return STAGES[-1][1](spark, docs, sf_dir)
