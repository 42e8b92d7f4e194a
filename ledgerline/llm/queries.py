"""Ready-to-run corpus jobs: (spark, folder of Parquet tables) -> DataFrame.

Each applies one operator of this package to its whole table with the parameters used in
production, and adds the columns that let its result be checked without the texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, html_text, language_id, lattice_lm, packing, sharding, simhash, token_counts, tree_bpe, warc
from ledgerline.session import work_path

END_OF_TEXT = 2


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out(parts: int) -> Column:
    """Whether a document is kept from learning: its id's hash leaves 2 when divided by ``parts``."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == 2, F.lit(False))


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(documents(spark, folder), vocabulary(), 512)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = documents(spark, folder)
    known = language_id.profiles(docs.where(~held_out(4)))
    return language_id.identify_languages(docs, known).select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most 3 differing bits."""
    return simhash.near_duplicates(documents(spark, folder), distance=3, shingle=3)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, folder), vocabulary(), END_OF_TEXT, 1024)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    found = tree_bpe.encode_texts(documents(spark, folder), vocabulary())
    text = tree_bpe.decoded("ids", vocabulary())
    return found.select("doc_id", F.shiftright(F.octet_length("ids"), 2).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(text, 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes; equal texts stay together."""
    placed = sharding.shard_documents(documents(spark, folder), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files in the shared folder, read them back and report each record.

    Length and digest of a response are those of the payload read back; a revisit has none, and
    states those of the page that it refers to."""
    path = work_path(spark, f"warc-{uuid.uuid4().hex}")
    warc.write_warc(spark.read.parquet(f"{folder}/pages.parquet"), path)
    found = warc.read_warc(spark, path).where("kind = 'record'")
    read = F.col("type") == "response"
    page = lambda header: F.regexp_extract(F.col("headers")[header], r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return found.select(
        page("warc-record-id").alias("page_id"),
        F.when(read, F.octet_length("payload")).otherwise(F.col("headers")["payload-length"]).cast("long").alias("payload_bytes"),
        F.when(read, warc.sha1_base32(F.col("payload"))).otherwise(F.regexp_replace(F.col("headers")["warc-payload-digest"], "^sha1:", "")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("warc-refers-to").alias("refers_to"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under a model learnt from six sevenths of them."""
    scored = lattice_lm.score_texts(documents(spark, folder), ~held_out(7), vocabulary())
    return scored.select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    model = html_text.train(html_text.labelled_pages())
    return html_text.extract_text(spark.read.parquet(f"{folder}/pages.parquet"), model)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
