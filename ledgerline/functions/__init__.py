"""Column expressions: business rules and display formats."""

from .rules import (
    as_date, blank_to_null, effective_grace, fiscal_year_end, fiscal_year_start, flag,
    in_period, item_particular, ledger_particular, money, non_opening, positive_or,
    time_of_day_text, usable_remark, zero_if_null,
)
from .text import date_text, html_text, money_text, quantity_text
