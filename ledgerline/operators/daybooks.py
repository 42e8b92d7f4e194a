"""Day books: the journal book and the invoice (sales and purchase) books.

Rows are numbered over the whole book with ``number_rows`` (range partitions on the
book's unique sort key plus offsets per partition), so no step needs a window over
the whole book in one task, whatever share of the rows one day or voucher holds.
The journal book looks at each posting's successor within its range partition, and
from a partition's last row at where the next one begins. Inputs that are read more
than once are written once to the shared folder (``materialize``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import item_particular, ledger_particular, non_opening, time_of_day_text, usable_remark
from ..session import materialize
from ..sources.lines import document_lines
from .ledger import live_ledger
from .numbering import number_rows, with_next, written_in_order

JOURNAL_TYPES = ("Journal Entry", "Payment Entry")
INVOICE_BOOK_COLUMNS = ("row_kind", "voucher_date", "voucher_no", "particular", "qty", "uom", "rate",
                        "amount", "debit", "credit")
def _money0():
    return F.lit(0).cast("decimal(18,2)")



def _ledger_cells(postings: DataFrame) -> list[Column]:
    return [
        F.lit("ledger").alias("row_kind"), F.col("posting_date").alias("voucher_date"), F.col("voucher_no"),
        ledger_particular().alias("particular"), F.lit(None).cast("decimal(18,6)").alias("qty"),
        F.lit(None).cast("string").alias("uom"), F.lit(None).cast("decimal(18,6)").alias("rate"),
        F.lit(None).cast("decimal(18,2)").alias("amount"),
        F.coalesce("debit", _money0()).alias("debit"), F.coalesce("credit", _money0()).alias("credit"),
    ]


def _item_cells() -> list[Column]:
    return [
        F.lit("item").alias("row_kind"), F.col("_hdate").alias("voucher_date"),
        F.col("parent").alias("voucher_no"), item_particular().alias("particular"),
        F.col("qty"), F.col("uom"), F.col("rate"), F.col("amount"), _money0().alias("debit"),
        _money0().alias("credit"),
    ]


def _header_keys(headers: DataFrame) -> DataFrame:
    return headers.select(F.col("name").alias("_h"), F.col("posting_date").alias("_hdate"),
                          time_of_day_text().alias("_htime"), "is_opening")


def invoice_book_lines(gl: DataFrame, headers: DataFrame, from_date, to_date, voucher_type: str,
                       first_flag: str | None = None) -> DataFrame:
    """Ordered rows of an invoice day book, numbered ``position`` from 1.

    Postings: uncancelled ledger rows of ``voucher_type`` in the period whose header is
    not an opening entry (no docstatus test). Vouchers follow the header's date, then
    its posting time (or creation time of day), then the voucher number. Within a
    voucher: postings with a positive debit by name, the other postings by name, then
    the header's lines by ``idx``.
    """
    postings = live_ledger(gl, from_date, to_date, [voucher_type])
    hdr = _header_keys(headers).filter(non_opening())
    p = postings.join(hdr, postings["voucher_no"] == hdr["_h"], "inner")
    ledger = p.select(
        *_ledger_cells(p), "_hdate", "_htime",
        F.when(F.col("debit") > 0, F.lit(0)).otherwise(F.lit(1)).alias("_section"),
        F.lit(None).cast("int").alias("_idx"), F.col("name").alias("_sub"),
    )
    used = headers.filter(non_opening()).join(postings, headers["name"] == postings["voucher_no"], "left_semi")
    lines = document_lines(used, "posting_date", "posting_time", "creation").select(
        "*", F.col("posting_date").alias("_hdate"), time_of_day_text().alias("_htime"))
    items = lines.select(*_item_cells(), "_hdate", "_htime", F.lit(2).alias("_section"),
                         F.col("idx").alias("_idx"), F.col("line").alias("_sub"))
    rows = ledger.unionByName(items)
    order = [F.col("_hdate").asc_nulls_first(), F.col("_htime").asc_nulls_first(),
             F.col("voucher_no").asc_nulls_first(), F.col("_section"), F.col("_idx").asc_nulls_first(),
             F.col("_sub").asc_nulls_first()]
    # A voucher's rows stand together, so its first row is one whose predecessor has another voucher.
    return number_rows(rows, order, "position", firsts={first_flag: "voucher_no"} if first_flag else None)


def inline_book_lines(gl: DataFrame, headers: DataFrame, from_date, to_date, voucher_type: str,
                      include_opening: bool = False, order_by_time: bool = False,
                      first_flag: str | None = None) -> DataFrame:
    """The older invoice book layout: a voucher's first posting, then its lines, then
    its other postings; no debit-first rule.

    Without ``order_by_time`` vouchers follow their first posting date and number;
    with it, the header's date, time (or creation time of day) and number. With
    ``include_opening`` every posting is kept, with or without a header.
    """
    postings = live_ledger(gl, from_date, to_date, [voucher_type])
    hdr = _header_keys(headers)
    if include_opening:
        p = postings.join(hdr, postings["voucher_no"] == hdr["_h"], "left")
        used = headers.join(postings, headers["name"] == postings["voucher_no"], "left_semi")
    else:
        hdr = hdr.filter(non_opening())
        p = postings.join(hdr, postings["voucher_no"] == hdr["_h"], "inner")
        used = headers.filter(non_opening()).join(postings, headers["name"] == postings["voucher_no"], "left_semi")
    per_voucher = p.groupBy(F.col("voucher_no").alias("_v")).agg(
        F.min("posting_date").alias("_vdate"), F.min("name").alias("_first"),
        F.first("_hdate", ignorenulls=True).alias("_vhdate"), F.first("_htime", ignorenulls=True).alias("_vhtime"))
    if order_by_time:
        udate = F.coalesce("_vhdate", "_vdate")
        utime = F.coalesce("_vhtime", F.lit(""))
    else:
        udate = F.col("_vdate")
        utime = F.lit("")
    keys = per_voucher.select("_v", udate.alias("_udate"), utime.alias("_utime"), "_first")
    pk = p.join(keys, p["voucher_no"] == keys["_v"])
    ledger = pk.select(
        *_ledger_cells(pk), "_udate", "_utime",
        F.when(F.col("name") == F.col("_first"), F.lit(0)).otherwise(F.lit(2)).alias("_section"),
        F.lit(None).cast("int").alias("_idx"), F.col("name").alias("_sub"),
    )
    lines = document_lines(used, "posting_date").select("*", F.col("posting_date").alias("_hdate"))
    lines = lines.join(keys, lines["parent"] == keys["_v"])
    items = lines.select(*_item_cells(), "_udate", "_utime", F.lit(1).alias("_section"),
                         F.col("idx").alias("_idx"), F.col("line").alias("_sub"))
    rows = ledger.unionByName(items)
    order = [F.col("_udate").asc_nulls_first(), F.col("_utime").asc_nulls_first(),
             F.col("voucher_no").asc_nulls_first(), F.col("_section"), F.col("_idx").asc_nulls_first(),
             F.col("_sub").asc_nulls_first()]
    # A voucher's rows stand together, so its first row is one whose predecessor has another voucher.
    return number_rows(rows, order, "position", firsts={first_flag: "voucher_no"} if first_flag else None)


def paged_invoice_book(lines: DataFrame, rows_per_page: int = 40) -> DataFrame:
    """Line and page numbers, headers blanked after a voucher's first row, and a
    closing total row (sums of ledger debit and credit) at line N + 1 on page
    floor(N / rows_per_page) + 1. An empty book has no rows at all."""
    first = F.col("_first_row")
    body = lines.select(
        F.col("position").cast("int").alias("line_no"),
        (F.floor((F.col("position") - 1) / rows_per_page) + 1).cast("int").alias("page_no"),
        "row_kind",
        F.when(first, F.col("voucher_date")).alias("voucher_date"),
        F.when(first, F.col("voucher_no")).alias("voucher_no"),
        "particular", "qty", "uom", "rate", "amount", "debit", "credit",
    )
    led = F.col("row_kind") == "ledger"
    total = lines.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(led, F.col("debit"))).alias("_d"), F.sum(F.when(led, F.col("credit"))).alias("_c"),
    ).filter(F.col("_n") > 0).select(
        (F.col("_n") + 1).cast("int").alias("line_no"),
        (F.floor(F.col("_n") / rows_per_page) + 1).cast("int").alias("page_no"),
        F.lit("total").alias("row_kind"), F.lit(None).cast("date").alias("voucher_date"),
        F.lit(None).cast("string").alias("voucher_no"), F.lit(None).cast("string").alias("particular"),
        F.lit(None).cast("decimal(18,6)").alias("qty"), F.lit(None).cast("string").alias("uom"),
        F.lit(None).cast("decimal(18,6)").alias("rate"), F.lit(None).cast("decimal(18,2)").alias("amount"),
        F.coalesce(F.col("_d"), _money0()).cast("decimal(18,2)").alias("debit"),
        F.coalesce(F.col("_c"), _money0()).cast("decimal(18,2)").alias("credit"),
    )
    return body.unionByName(total)


def invoice_day_book(gl: DataFrame, headers: DataFrame, from_date, to_date, voucher_type: str) -> DataFrame:
    """Sales or purchase day book: ``invoice_book_lines`` paged by 40 with a total."""
    return paged_invoice_book(invoice_book_lines(gl, headers, from_date, to_date, voucher_type,
                                                 first_flag="_first_row"))


def invoice_book_table(gl: DataFrame, headers: DataFrame, from_date, to_date, voucher_type: str) -> DataFrame:
    """The invoice book's rows as a plain table: every voucher cell filled, no pages
    or total."""
    lines = invoice_book_lines(gl, headers, from_date, to_date, voucher_type)
    return lines.select(F.col("position").cast("int").alias("line_no"), *INVOICE_BOOK_COLUMNS)


def journal_remarks(gl: DataFrame, journals: DataFrame, from_date, to_date) -> DataFrame:
    """Journal and payment postings of the period with the remark of the journal
    voucher of the same number (whatever the voucher type), and whether it is usable."""
    postings = live_ledger(gl, from_date, to_date, JOURNAL_TYPES)
    je = journals.select(F.col("name").alias("_je"), "user_remark")
    out = postings.join(je, postings["voucher_no"] == je["_je"], "left").drop("_je")
    return out.withColumn("usable", usable_remark("user_remark"))


def journal_lines(gl: DataFrame, journals: DataFrame, from_date, to_date) -> DataFrame:
    """Journal postings ``written_in_order`` of the book (date ascending, voucher number
    descending, posting name ascending) and whether a remark row follows them
    (``remark_follows``): this and the next posting have usable remarks that differ,
    case-sensitively. The last posting never has one."""
    order = [F.col("posting_date"), F.col("voucher_no").desc(), F.col("name")]
    rows = written_in_order(journal_remarks(gl, journals, from_date, to_date), order)
    follows = F.col("usable") & F.col("_next.usable") & (F.col("user_remark") != F.col("_next.user_remark"))
    return with_next(rows, ["user_remark", "usable"]).withColumn(
        "remark_follows", F.coalesce(follows, F.lit(False))).drop("_next")


def journal_remark_rows(gl: DataFrame, journals: DataFrame, from_date, to_date) -> DataFrame:
    """Postings after which the book prints a remark: this and the next posting both
    have usable remarks and they differ, case-sensitively. The last posting never does."""
    lines = journal_lines(gl, journals, from_date, to_date)
    return lines.filter("remark_follows").select(F.col("name").alias("after_posting"),
                                                 F.col("user_remark").alias("remark"))


def journal_day_book(gl: DataFrame, journals: DataFrame, from_date, to_date, rows_per_page: int = 30) -> DataFrame:
    """Journal and payment day book: postings with remark rows, voucher cells only on
    the first row of each voucher number in the book, pages breaking before every
    30th line, and a closing total on the page of the last line."""
    # A posting takes one line, or two with its remark. Lines are counted within each range
    # partition, and one row per partition says how many came before.
    taken = F.lit(1) + F.col("remark_follows").cast("int")
    lines = journal_lines(gl, journals, from_date, to_date)
    lines = materialize(lines.withColumn(
        "_upto", F.sum(taken).over(Window.partitionBy("_part").orderBy("_rowid"))), "journal-lines")
    earlier = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lines.groupBy(F.col("_part").alias("_p")).agg(F.max("_upto").alias("_n")).select(
        "_p", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    # Each voucher's first posting: a grouped minimum joined back on the unique row id (no
    # per-voucher task, however many postings a voucher has).
    firsts = lines.groupBy("voucher_no").agg(F.min("_rowid").alias("_first_id")).select("_first_id")
    placed = lines.join(firsts, F.col("_rowid") == F.col("_first_id"), "left").join(
        F.broadcast(offsets), F.col("_part") == F.col("_p"))
    first = F.col("_first_id").isNotNull()
    null_date, null_text = F.lit(None).cast("date"), F.lit(None).cast("string")
    null_money = F.lit(None).cast("decimal(18,2)")
    ledger = F.struct(
        (F.col("_off") + F.col("_upto") - taken + 1).alias("line"), F.lit("ledger").alias("row_kind"),
        F.when(first, F.col("posting_date")).alias("voucher_date"), F.when(first, F.col("voucher_no")).alias("voucher_no"),
        F.when(first, F.col("voucher_type")).alias("voucher_type"), ledger_particular().alias("particular"),
        F.coalesce("debit", _money0()).alias("debit"), F.coalesce("credit", _money0()).alias("credit"),
    )
    remark = F.struct(
        (F.col("_off") + F.col("_upto")).alias("line"), F.lit("remark").alias("row_kind"), null_date.alias("voucher_date"),
        null_text.alias("voucher_no"), null_text.alias("voucher_type"), F.col("user_remark").alias("particular"),
        null_money.alias("debit"), null_money.alias("credit"),
    )

    def page(c):
        return (F.floor(c / rows_per_page) + 1).cast("int")

    cells = ["row_kind", "voucher_date", "voucher_no", "voucher_type", "particular", "debit", "credit"]
    # One pass over the postings: each yields its ledger row and, when due, its remark row.
    body = placed.select(F.inline(F.when(F.col("remark_follows"), F.array(ledger, remark)).otherwise(F.array(ledger))))
    body = body.select(F.col("line").cast("int").alias("line_no"), page(F.col("line")).alias("page_no"), *cells)
    total = lines.agg(F.sum(taken).alias("_n"), F.sum("debit").alias("_d"), F.sum("credit").alias("_c")).filter(
        F.col("_n") > 0).select(
        (F.col("_n") + 1).cast("int").alias("line_no"), page(F.col("_n")).alias("page_no"),
        F.lit("total").alias("row_kind"), null_date.alias("voucher_date"), null_text.alias("voucher_no"),
        null_text.alias("voucher_type"), null_text.alias("particular"),
        F.coalesce(F.col("_d"), _money0()).cast("decimal(18,2)").alias("debit"),
        F.coalesce(F.col("_c"), _money0()).cast("decimal(18,2)").alias("credit"),
    )
    return body.unionByName(total)


def book_ledger_rows(gl: DataFrame, book: str, from_date, to_date, headers: DataFrame | None = None) -> DataFrame:
    """The ledger rows of a book ('journal', 'sales' or 'purchase'): posting date,
    voucher number, debit and credit (null as 0)."""
    if book == "journal":
        rows = live_ledger(gl, from_date, to_date, JOURNAL_TYPES)
        return rows.select("posting_date", "voucher_no", F.coalesce("debit", _money0()).alias("debit"),
                           F.coalesce("credit", _money0()).alias("credit"))
    vtype = {"sales": "Sales Invoice", "purchase": "Purchase Invoice"}[book]
    postings = live_ledger(gl, from_date, to_date, [vtype])
    hdr = _header_keys(headers).filter(non_opening())
    p = postings.join(hdr, postings["voucher_no"] == hdr["_h"], "left_semi")
    return p.select("posting_date", "voucher_no", F.coalesce("debit", _money0()).alias("debit"),
                    F.coalesce("credit", _money0()).alias("credit"))


def book_totals(ledger_rows: DataFrame) -> DataFrame:
    """Grand debit and credit of a book's ledger rows; no row for an empty book."""
    return ledger_rows.agg(F.count(F.lit(1)).alias("_n"), F.sum("debit").alias("debit"),
                           F.sum("credit").alias("credit")).filter(F.col("_n") > 0).select(
        F.col("debit").cast("decimal(18,2)").alias("debit"), F.col("credit").cast("decimal(18,2)").alias("credit"))


def daily_book_totals(ledger_rows: DataFrame) -> DataFrame:
    """Debit, credit and number of ledger rows per posting day."""
    return ledger_rows.groupBy("posting_date").agg(
        F.sum("debit").cast("decimal(18,2)").alias("debit"), F.sum("credit").cast("decimal(18,2)").alias("credit"),
        F.count(F.lit(1)).alias("rows"))


def distinct_vouchers(lines: DataFrame) -> DataFrame:
    """Distinct voucher numbers, neither null nor '', of a book's ledger rows."""
    led = lines.filter((F.col("row_kind") == "ledger") & F.col("voucher_no").isNotNull()
                       & (F.col("voucher_no") != ""))
    return led.select("voucher_no").distinct()
