"""Typed scans of the accounting tables.

Every table has one declared schema. ``read_table`` reads a Parquet folder or file,
keeps only the declared columns (extra columns are ignored) and casts them to the
declared types, so that later operators never see a float where money is expected.
The read stays lazy: column pruning and filters written downstream reach the
Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
NUM = T.DecimalType(18, 6)
S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
I = T.IntegerType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SALES_INVOICE_LINE = _struct(
    ("name", S), ("idx", I), ("item_code", S), ("item_name", S), ("qty", NUM), ("uom", S),
    ("rate", NUM), ("amount", MONEY), ("delivery_note", S), ("dn_detail", S),
)
PURCHASE_INVOICE_LINE = _struct(
    ("name", S), ("idx", I), ("item_code", S), ("item_name", S), ("qty", NUM), ("uom", S),
    ("rate", NUM), ("amount", MONEY), ("purchase_receipt", S),
)
DELIVERY_NOTE_LINE = _struct(
    ("name", S), ("idx", I), ("item_code", S), ("qty", NUM), ("uom", S), ("rate", NUM),
    ("amount", MONEY), ("against_sales_order", S), ("cost_center", S),
)
PURCHASE_RECEIPT_LINE = _struct(
    ("name", S), ("idx", I), ("item_code", S), ("qty", NUM), ("rate", NUM), ("amount", MONEY),
)
ITEM_DEFAULT = _struct(
    ("company", S), ("default_warehouse", S), ("buying_cost_center", S), ("selling_cost_center", S),
)
CREDIT_LIMIT = _struct(
    ("idx", I), ("company", S), ("credit_limit", MONEY), ("bypass_credit_limit_check", B),
)

SCHEMAS: dict[str, T.StructType] = {
    "gl_entry": _struct(
        ("name", S), ("posting_date", D), ("account", S), ("party_type", S), ("party", S),
        ("voucher_type", S), ("voucher_no", S), ("cost_center", S), ("debit", MONEY),
        ("credit", MONEY), ("is_cancelled", B), ("company", S), ("creation", TS),
    ),
    "journal_entry": _struct(
        ("name", S), ("voucher_type", S), ("company", S), ("docstatus", I), ("posting_date", D),
        ("creation", TS), ("user_remark", S), ("total_debit", MONEY),
    ),
    "ledger_account": _struct(
        ("name", S), ("account_name", S), ("parent_account", S), ("root_type", S),
        ("is_group", B), ("company", S),
    ),
    "sales_invoice": _struct(
        ("name", S), ("customer", S), ("company", S), ("docstatus", I), ("posting_date", D),
        ("posting_time", S), ("creation", TS), ("modified", TS), ("is_opening", S),
        ("is_return", B), ("due_date", D), ("grand_total", MONEY), ("outstanding_amount", MONEY),
        ("payment_terms_template", S), ("custom_grace_days", I),
        ("custom_manual_payment_terms", B), ("custom_disable_overdue_check", B),
        ("items", T.ArrayType(SALES_INVOICE_LINE)),
    ),
    "purchase_invoice": _struct(
        ("name", S), ("supplier", S), ("company", S), ("docstatus", I), ("posting_date", D),
        ("posting_time", S), ("creation", TS), ("is_opening", S), ("is_return", B),
        ("bill_no", S), ("grand_total", MONEY), ("outstanding_amount", MONEY),
        ("custom_purchase_partner", S), ("items", T.ArrayType(PURCHASE_INVOICE_LINE)),
    ),
    "delivery_note": _struct(
        ("name", S), ("customer", S), ("company", S), ("docstatus", I), ("posting_date", D),
        ("posting_time", S), ("creation", TS), ("is_return", B), ("base_grand_total", MONEY),
        ("custom_disable_overdue_check", B), ("items", T.ArrayType(DELIVERY_NOTE_LINE)),
    ),
    "purchase_receipt": _struct(
        ("name", S), ("supplier", S), ("company", S), ("docstatus", I), ("posting_date", D),
        ("posting_time", S), ("creation", TS), ("custom_purchase_partner", S),
        ("items", T.ArrayType(PURCHASE_RECEIPT_LINE)),
    ),
    "sales_order": _struct(
        ("name", S), ("customer", S), ("company", S), ("docstatus", I), ("transaction_date", D),
        ("delivery_date", D), ("creation", TS), ("grand_total", MONEY), ("per_billed", NUM),
        ("custom_disable_overdue_check", B),
    ),
    "stock_ledger_entry": _struct(
        ("name", S), ("item_code", S), ("warehouse", S), ("company", S), ("posting_date", D),
        ("posting_time", S), ("voucher_type", S), ("voucher_no", S), ("actual_qty", NUM),
        ("stock_value_difference", MONEY), ("is_cancelled", B),
    ),
    "item_master": _struct(
        ("name", S), ("item_code", S), ("item_name", S), ("item_group", S), ("stock_uom", S),
        ("is_stock_item", B), ("disabled", B), ("standard_rate", MONEY),
        ("item_defaults", T.ArrayType(ITEM_DEFAULT)),
    ),
    "item_group": _struct(
        ("name", S), ("parent_item_group", S), ("is_group", B),
        ("custom_payment_terms_template", S), ("custom_grace_days", I),
    ),
    "customer_master": _struct(
        ("name", S), ("customer_name", S), ("customer_group", S), ("territory", S),
        ("credit_limit", MONEY), ("disabled", B), ("credit_limits", T.ArrayType(CREDIT_LIMIT)),
    ),
    "purchase_order": _struct(
        ("name", S), ("supplier", S), ("company", S), ("docstatus", I), ("transaction_date", D),
        ("schedule_date", D), ("creation", TS), ("net_total", MONEY), ("grand_total", MONEY),
        ("custom_purchase_partner", S),
    ),
    "purchase_partner": _struct(("name", S), ("purchase_partner_name", S), ("creation", TS)),
    "fiscal_year": _struct(("name", S), ("year_start_date", D), ("year_end_date", D)),
}

TABLE_NAMES = tuple(SCHEMAS)


class MissingColumnError(ValueError):
    """A stored table lacks a column its declared schema requires."""


def table_path(root: str, name: str) -> str:
    """Location of a table under ``root``: ``name.parquet`` or a folder ``name``."""
    candidate = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(candidate):
        return candidate
    return os.path.join(root, name)


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Project ``df`` onto ``schema``: declared columns only, cast to declared types.

    A declared column missing from ``df`` raises ``MissingColumnError``; this check is on
    the schema only and runs no job.
    """
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise MissingColumnError(f"{table}: missing declared columns {missing}")
    return df.select(*[
        _typed(F.col(f.name), df.schema[f.name].dataType, f.dataType, f"{table}.{f.name}").alias(f.name)
        for f in schema.fields])


def _typed(value: Column, stored: T.DataType, declared: T.DataType, where: str) -> Column:
    """``value`` as the declared type; fields of nested structs are taken by name, not by place."""
    if stored == declared:
        return value
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return F.transform(value, lambda x: _typed(x, stored.elementType, declared.elementType, where))
    if isinstance(declared, T.StructType) and isinstance(stored, T.StructType):
        missing = [f.name for f in declared.fields if f.name not in stored.names]
        if missing:
            raise MissingColumnError(f"{where}: missing declared fields {missing}")
        fields = [_typed(value[f.name], stored[f.name].dataType, f.dataType, where).alias(f.name) for f in declared.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value.cast(declared)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed, lazy scan of one accounting table stored as Parquet under ``root``.

    The stored schema is checked: a missing declared column raises
    ``MissingColumnError``, other types are cast. Finding it takes Spark a job, so it is
    kept for the next read of the same path in the session."""
    path = table_path(root, name)
    known = _stored_schemas.setdefault(spark.sparkContext.applicationId, {})
    if path not in known:
        known[path] = spark.read.parquet(path).schema
    return conform(spark.read.schema(known[path]).parquet(path), SCHEMAS[name], name)


#: Schemas that tables were stored with, by application and path.
_stored_schemas: dict[str, dict[str, T.StructType]] = {}



@dataclass
class Books:
    """The bundle of input tables that reports and controls read.

    Tables are scanned lazily on first use; any table may be replaced by an already
    built DataFrame (for example a filtered or streamed one) through ``with_table``.
    """

    spark: SparkSession
    root: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.root is None:
            raise KeyError(f"table {name} was not given and no root folder is set")
        df = read_table(self.spark, self.root, name)
        self.overrides[name] = df
        return df

    def with_table(self, name: str, df: DataFrame) -> "Books":
        merged = dict(self.overrides)
        merged[name] = conform(df, SCHEMAS[name], name) if name in SCHEMAS else df
        return Books(self.spark, self.root, merged)


def books_from_frames(spark: SparkSession, **frames: DataFrame) -> Books:
    """A bundle built from DataFrames, for callers that hold tables in memory."""
    return Books(spark, None, {n: conform(df, SCHEMAS[n], n) for n, df in frames.items()})


def _fill(value, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, T.StructType) and isinstance(value, dict):
        return tuple(_fill(value.get(f.name), f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return [_fill(v, dtype.elementType) for v in value]
    if isinstance(dtype, T.DecimalType):
        from decimal import Decimal
        return Decimal(str(value))
    if isinstance(dtype, T.DateType) and isinstance(value, str):
        import datetime
        return datetime.date.fromisoformat(value)
    if isinstance(dtype, T.TimestampNTZType) and isinstance(value, str):
        import datetime
        return datetime.datetime.fromisoformat(value)
    return value


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A typed DataFrame of table ``name`` from a few dict rows; absent keys are null.

    Nested lines are given as lists of dicts, dates and stamps as ISO text, money as
    numbers. Meant for small hand-built inputs such as worked examples.
    """
    schema = SCHEMAS[name]
    data = [tuple(_fill(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
