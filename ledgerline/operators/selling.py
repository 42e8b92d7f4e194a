"""Progress of sales orders through deliveries and invoices; sales over the item group tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import blank_to_null, money, non_opening, zero_if_null
from ..sources.lines import document_lines
from .accounts import walk_up


def sales_order_progress(orders: DataFrame, deliveries: DataFrame, invoices: DataFrame) -> DataFrame:
    """Value delivered and billed so far for every submitted sales order.

    Delivery lines name their order; invoice lines name the delivery line they bill. Only
    submitted documents count, returns with their negative amounts. Both sides are summed
    before they meet the orders, so an order with very many lines is combined on the map side.
    """
    submitted = F.col("docstatus") == 1
    delivered = document_lines(deliveries.filter(submitted), "posting_date").filter(
        F.col("against_sales_order").isNotNull())
    notes = delivered.groupBy("against_sales_order", "parent").agg(
        F.sum(zero_if_null("amount")).alias("delivered"), F.max("posting_date").alias("last"))
    billed = document_lines(invoices.filter(submitted)).filter(F.col("dn_detail").isNotNull()).groupBy(
        "dn_detail").agg(F.sum(zero_if_null("amount")).alias("billed"))
    of_order = delivered.select("against_sales_order", F.col("line").alias("dn_detail")).distinct()
    figures = notes.select("against_sales_order", "delivered", F.lit(1).alias("notes"), "last").unionByName(
        billed.join(of_order, "dn_detail").select("against_sales_order", "billed"), allowMissingColumns=True)
    progress = figures.groupBy(F.col("against_sales_order").alias("name")).agg(
        money(F.sum("delivered")).alias("delivered"), money(F.sum("billed")).alias("billed"),
        F.sum("notes").alias("deliveries"), F.max("last").alias("last_delivery"))
    return orders.filter(submitted).join(progress, "name", "left").select(
        "name", "customer", F.col("grand_total").alias("ordered"), zero_if_null("delivered").alias("delivered"),
        zero_if_null("billed").alias("billed"), F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
        "last_delivery")


def sales_by_item_group(invoices: DataFrame, items: DataFrame, groups: DataFrame) -> DataFrame:
    """Monthly sales per company and item group, each group with all that lies below it.

    Submitted invoices count, opening ones don't. A line counts once in its item's group and in
    every group above, also where parents form a cycle; lines of unknown items and of items without
    a group have a null group. An invoice's lines meet in one task before they are repeated for the
    groups above, where its first line in each group counts it. Lines are summed per customer, then
    per group, so that distinct customers are a plain count and no group is counted in one task.
    """
    none = F.array().cast("array<string>")
    above = walk_up(groups.select("name", F.col("parent_item_group").alias("parent_account")), none, cycles=True)
    counted_in = above.select(F.col("account").alias("own"), F.array_distinct(F.concat(F.array("account"), "path")).alias("groups"))
    own = items.select(F.col("name").alias("item_code"), blank_to_null("item_group").alias("own"))
    lines = document_lines(invoices.filter((F.col("docstatus") == 1) & non_opening()), "company", "customer", "posting_date")
    lines = lines.join(own, "item_code", "left").select(
        "company", F.trunc("posting_date", "month").alias("month"), "parent", "customer", "own", zero_if_null("amount").alias("amount"))
    lines = lines.repartition("parent").join(counted_in, "own", "left").select(
        "company", "month", "parent", "customer", F.explode(F.coalesce("groups", F.array("own"))).alias("item_group"), "amount")
    cell = ["company", "month", "item_group"]
    # Numbers in a sorted window take less memory than a second hash table of all invoices and groups.
    in_group = Window.partitionBy("month", "parent", "item_group", "company", "customer").orderBy("month")
    per_customer = lines.withColumn("nth", F.row_number().over(in_group)).groupBy(*cell, "customer").agg(
        F.sum("amount").alias("amount"), F.count_if(F.col("nth") == 1).alias("invoices"))
    return per_customer.groupBy(*cell).agg(
        money(F.sum("amount")).alias("amount"), F.sum("invoices").alias("invoices"), F.count("customer").alias("customers"))
