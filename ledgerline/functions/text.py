"""Display texts for printed books: money, quantities, dates and escaped HTML.

Formatting happens as Column expressions at the end of a plan, never per row in
Python. Locale choices (currency symbol, digit grouping, date pattern) are
parameters because they are site settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .rules import col_or_lit

# Characters escaped in HTML text cells, ampersand first so that escapes are not escaped again.
HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;"))


def html_text(c) -> Column:
    """HTML-escaped text; null becomes ''."""
    out = F.coalesce(col_or_lit(c).cast("string"), F.lit(""))
    for raw, esc in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def _grouped_western(c: Column, decimals: int) -> Column:
    """Thousands grouping (1,234,567.89), rounded half up like the lakh grouping; an
    amount that rounds to zero shows no minus."""
    rounded = F.round(c.cast("decimal(38,6)"), decimals)
    return F.format_number(F.when(rounded == 0, F.abs(rounded)).otherwise(rounded), decimals)


def _grouped_indian(c: Column, decimals: int) -> Column:
    """Lakh grouping: last three digits, then groups of two (12,34,567.89)."""
    plain = F.round(F.abs(c).cast("decimal(38,6)"), decimals).cast(f"decimal(38,{decimals})").cast("string")
    int_part = F.regexp_extract(plain, r"^(\d+)", 1)
    frac = F.regexp_extract(plain, r"(\.\d+)$", 1)
    last3 = F.substring(int_part, -3, 3)
    lead = F.substring(int_part, 1, F.greatest(F.length(int_part) - 3, F.lit(0)))
    lead_grouped = F.regexp_replace(F.reverse(F.regexp_replace(F.reverse(lead), r"(\d{2})(?=\d)", "$1,")), r"^,", "")
    body = F.when(F.length(int_part) > 3, F.concat(lead_grouped, F.lit(","), last3)).otherwise(int_part)
    # The sign of the rounded value: an amount that rounds to zero shows no minus.
    sign = F.when(F.round(c.cast("decimal(38,6)"), decimals) < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, body, frac) if decimals > 0 else F.concat(sign, body)


def money_text(c, symbol: str | None = None, grouping: str = "indian", decimals: int = 2) -> Column:
    """Currency text such as '₹ 12,34,567.80'; null becomes ''."""
    v = col_or_lit(c)
    grouped = _grouped_indian(v, decimals) if grouping == "indian" else _grouped_western(v, decimals)
    if symbol:
        grouped = F.concat(F.lit(symbol + " "), grouped)
    return F.when(v.isNull(), F.lit("")).otherwise(grouped)


def quantity_text(c, precision: int = 3) -> Column:
    """Fixed decimals with no grouping, rounded half up; null becomes ''."""
    v = col_or_lit(c)
    return F.when(v.isNull(), F.lit("")).otherwise(
        F.round(v.cast("decimal(38,6)"), precision).cast(f"decimal(38,{precision})").cast("string")
    )


def date_text(c, pattern: str = "dd-MM-yyyy") -> Column:
    """Date for display; null becomes ''."""
    return F.coalesce(F.date_format(col_or_lit(c), pattern), F.lit(""))
