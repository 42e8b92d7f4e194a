"""Child lines of documents as flat DataFrames.

Documents carry their lines as an array of structs. Flattening is a narrow
``inline`` on each document row: no shuffle, and the header columns a caller asks
for travel with every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def document_lines(docs: DataFrame, *header_cols: str, keep_empty: bool = False) -> DataFrame:
    """One row per line: ``parent`` (the document name), chosen header columns and
    the line's own fields. Documents without lines give no rows unless
    ``keep_empty``, which keeps one row of null line fields for them."""
    line_fields = docs.schema["items"].dataType.elementType.fieldNames()
    inline = F.inline_outer if keep_empty else F.inline
    exploded = docs.select(
        F.col("name").alias("parent"),
        *[F.col(c).alias(f"h_{c}") for c in header_cols],
        inline(F.col("items")),
    )
    return exploded.select(
        "parent",
        *[F.col(f"h_{c}").alias(c) for c in header_cols],
        *[F.col(f).alias("line" if f == "name" else f) for f in line_fields],
    )
