"""Vouchers that don't agree with their documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import money, zero_if_null


def ledger_document_audit(gl: DataFrame, documents: Mapping[str, DataFrame]) -> DataFrame:
    """One row per voucher and problem, with the voucher's posted debit and credit.

    ``documents`` maps a voucher type to the table that holds its documents. Problems are
    ``unbalanced`` (debit and credit differ), ``no_document``, ``not_submitted`` (the document
    is a draft or cancelled) and ``no_postings`` (a submitted document without postings).
    Postings are summed per voucher before they meet the documents. Voucher types without a
    table are only checked for balance.
    """
    posted = gl.filter(F.col("is_cancelled") == F.lit(False)).groupBy("voucher_type", "voucher_no").agg(
        money(F.sum(zero_if_null("debit"))).alias("debit"), money(F.sum(zero_if_null("credit"))).alias("credit"),
        F.lit(True).alias("_posted"))
    named = None
    for voucher_type, table in documents.items():
        part = table.select(F.lit(voucher_type).alias("voucher_type"), F.col("name").alias("voucher_no"),
                            F.coalesce(F.col("docstatus") == 1, F.lit(False)).alias("_submitted"))
        named = part if named is None else named.unionByName(part)
    both = posted.join(named, ["voucher_type", "voucher_no"], "full")
    is_posted, has_document = F.col("_posted").isNotNull(), F.col("_submitted").isNotNull()
    problems = F.array_compact(F.array(
        F.when(is_posted & (F.col("debit") != F.col("credit")), F.lit("unbalanced")),
        F.when(~has_document & F.col("voucher_type").isin(*documents), F.lit("no_document")),
        F.when(is_posted & ~F.col("_submitted"), F.lit("not_submitted")),
        F.when(~is_posted & F.col("_submitted"), F.lit("no_postings"))))
    return both.select(F.explode(problems).alias("problem"), "voucher_type", "voucher_no",
                       zero_if_null("debit").alias("debit"), zero_if_null("credit").alias("credit"))
