"""Reference SQL for the standard runs in ``ledgerline.jobs``.

Each constant states, in plain SQL over the tables registered as views under their
own names, what the job of the same name returns with the standard parameters. The
statements are written the straightforward way (fan-out joins, windows over the
whole result) so that they check the distributed plans independently. They use
DuckDB's dialect (``unnest`` of nested lines, ``list`` functions, ``strftime``).
"""

from __future__ import annotations

F = "DATE '2024-04-01'"
T = "DATE '2025-03-31'"
AS_OF = "DATE '2025-01-01'"
INC = "'Income - HLT'"
EXP = "'Expenses - HLT'"
CCS = "('CC-0 - HLT', 'CC-1 - HLT')"

# --- account tree and ledger ----------------------------------------------------

_ANCESTORS_CTE = f"""
walk(account, ancestor, level) AS (
  SELECT name, parent_account, 1 FROM ledger_account
  WHERE parent_account IS NOT NULL AND parent_account <> ''
  UNION ALL
  SELECT w.account, p.parent_account, w.level + 1
  FROM walk w JOIN ledger_account p ON p.name = w.ancestor
  WHERE w.ancestor NOT IN ({INC}, {EXP}) AND p.parent_account IS NOT NULL AND p.parent_account <> ''
),
walk_top AS (SELECT account, max(level) AS top, arg_max(ancestor, level) AS top_name FROM walk GROUP BY account),
anc AS (
  SELECT w.account, w.ancestor, CAST(t.top - w.level + 1 AS INTEGER) AS depth,
         CASE WHEN t.top_name = {INC} THEN 'income' WHEN t.top_name = {EXP} THEN 'expense' END AS class
  FROM walk w JOIN walk_top t USING (account)
),
cls AS (
  SELECT account, any_value(class) AS class, max(depth) - 1 AS pdepth FROM anc
  WHERE class IS NOT NULL GROUP BY account
)"""


def _balances_cte(cost_filter: str = "") -> str:
    return f"""
totals AS (
  SELECT account, SUM(COALESCE(debit, 0)) AS d, SUM(COALESCE(credit, 0)) AS c FROM gl_entry
  WHERE NOT is_cancelled AND posting_date BETWEEN {F} AND {T} {cost_filter}
  GROUP BY account
),
bal AS (
  SELECT t.account, c.class, la.parent_account, c.pdepth,
         CAST(CASE WHEN c.class = 'income' THEN t.c - t.d ELSE t.d - t.c END AS DECIMAL(18,2)) AS balance
  FROM totals t JOIN cls c USING (account) JOIN ledger_account la ON la.name = t.account
)"""


LIVE_LEDGER_SQL = f"""
SELECT name, posting_date, account, party, voucher_type, voucher_no, cost_center, debit, credit
FROM gl_entry
WHERE NOT is_cancelled AND posting_date BETWEEN {F} AND {T}
  AND voucher_type IN ('Sales Invoice', 'Purchase Invoice')
"""

ACCOUNT_TOTALS_SQL = f"""
SELECT account, CAST(SUM(COALESCE(debit, 0)) AS DECIMAL(18,2)) AS debit,
       CAST(SUM(COALESCE(credit, 0)) AS DECIMAL(18,2)) AS credit
FROM gl_entry WHERE NOT is_cancelled AND posting_date BETWEEN {F} AND {T}
GROUP BY account
"""

ACCOUNT_ANCESTORS_SQL = f"""
WITH RECURSIVE {_ANCESTORS_CTE}
SELECT account, ancestor, depth, class FROM anc
"""

ACCOUNT_BALANCES_SQL = f"""
WITH RECURSIVE {_ANCESTORS_CTE}, {_balances_cte()}
SELECT account, class, parent_account, balance FROM bal
"""

OPERATING_PROFIT_SQL = f"""
WITH RECURSIVE {_ANCESTORS_CTE}, {_balances_cte()},
s AS (
  SELECT COALESCE(SUM(balance) FILTER (WHERE class = 'income'), 0) AS i,
         COALESCE(SUM(balance) FILTER (WHERE class = 'expense'), 0) AS e FROM bal
)
SELECT CAST(i AS DECIMAL(18,2)) AS total_income, CAST(e AS DECIMAL(18,2)) AS total_expense,
       CAST(i - e AS DECIMAL(18,2)) AS profit FROM s
"""

PNL_ACCOUNT_ORDER_SQL = f"""
WITH RECURSIVE {_ANCESTORS_CTE}, {_balances_cte()},
k AS (SELECT *, min(account) OVER (PARTITION BY class, parent_account) AS cluster FROM bal)
SELECT account, class,
       CAST(row_number() OVER (PARTITION BY class ORDER BY cluster, pdepth, account) AS INTEGER) AS position
FROM k
"""

# --- unbilled goods and stock -----------------------------------------------------


def _unbilled_delivery_cte(period: str = f"dn.posting_date BETWEEN {F} AND {T}", ccs: str | None = None) -> str:
    cc = f"AND d.selling_cost_center IN {ccs}" if ccs else ""
    return f"""
dl AS (SELECT dn.name AS delivery_note, dn.posting_date, unnest(dn.items) AS l FROM delivery_note dn
       WHERE dn.docstatus = 1 AND {period}),
cand AS (SELECT delivery_note, posting_date, l.name AS delivery_line, l.item_code, l.amount FROM dl WHERE l.qty > 0),
sil AS (SELECT x.dn_detail, x.docstatus, 1 AS hit FROM
        (SELECT si.docstatus, unnest(si.items, recursive := true) FROM sales_invoice si) x),
idf AS (SELECT name AS item_code, unnest(item_defaults) AS d FROM item_master),
udl AS (
  SELECT c.delivery_line, any_value(c.delivery_note) AS delivery_note, any_value(c.posting_date) AS posting_date,
         any_value(c.item_code) AS item_code, any_value(c.amount) AS amount, count(*) AS weight
  FROM cand c
  LEFT JOIN sil ON sil.dn_detail = c.delivery_line
  JOIN idf ON idf.item_code = c.item_code {cc}
  WHERE sil.hit IS NULL OR sil.docstatus = 0
  GROUP BY c.delivery_line
)"""


def _unbilled_receipt_cte(period: str = f"pr.posting_date BETWEEN {F} AND {T}", ccs: str | None = None) -> str:
    cc = f"AND d2.buying_cost_center IN {ccs}" if ccs else ""
    return f"""
rl AS (SELECT pr.name AS purchase_receipt, pr.posting_date, unnest(pr.items) AS l FROM purchase_receipt pr
       WHERE pr.docstatus = 1 AND {period}),
rcand AS (SELECT purchase_receipt, posting_date, l.name AS receipt_line, l.item_code, l.amount FROM rl WHERE l.qty > 0),
pil AS (SELECT x.purchase_receipt, x.item_code, x.docstatus, 1 AS hit FROM
        (SELECT pi.docstatus, unnest(pi.items, recursive := true) FROM purchase_invoice pi) x),
idf2 AS (SELECT name AS item_code, unnest(item_defaults) AS d2 FROM item_master),
url AS (
  SELECT c.receipt_line, any_value(c.purchase_receipt) AS purchase_receipt, any_value(c.posting_date) AS posting_date,
         any_value(c.item_code) AS item_code, any_value(c.amount) AS amount, count(*) AS weight
  FROM rcand c
  LEFT JOIN pil ON pil.purchase_receipt = c.purchase_receipt AND pil.item_code = c.item_code
  JOIN idf2 ON idf2.item_code = c.item_code {cc}
  WHERE pil.hit IS NULL OR pil.docstatus = 0
  GROUP BY c.receipt_line
)"""


UNBILLED_DELIVERY_LINES_SQL = f"""
WITH {_unbilled_delivery_cte()}
SELECT delivery_line, delivery_note, item_code, amount, CAST(weight AS BIGINT) AS weight,
       CAST(amount * weight AS DECIMAL(18,2)) AS value FROM udl
"""

UNBILLED_RECEIPT_LINES_SQL = f"""
WITH {_unbilled_receipt_cte()}
SELECT receipt_line, purchase_receipt, item_code, amount, CAST(weight AS BIGINT) AS weight,
       CAST(amount * weight AS DECIMAL(18,2)) AS value FROM url
"""

UNBILLED_TOTALS_SQL = f"""
WITH {_unbilled_delivery_cte()}, {_unbilled_receipt_cte()}
SELECT CAST(COALESCE((SELECT SUM(amount * weight) FROM udl), 0) AS DECIMAL(18,2)) AS unbilled_deliveries,
       CAST(COALESCE((SELECT SUM(amount * weight) FROM url), 0) AS DECIMAL(18,2)) AS unbilled_receipts
"""


def _opening_stock_expr(ccs: str | None = None) -> str:
    if ccs:
        mult = (f"(SELECT count(*) FROM item_master i, unnest(i.item_defaults) AS u(d) WHERE i.name = s.item_code "
                f"AND (d.buying_cost_center IN {ccs} OR d.selling_cost_center IN {ccs}))")
    else:
        mult = "GREATEST(COALESCE((SELECT len(i.item_defaults) FROM item_master i WHERE i.name = s.item_code), 0), 1)"
    return f"""
SELECT CAST(COALESCE(SUM(COALESCE(s.stock_value_difference, 0) * {mult}), 0) AS DECIMAL(18,2)) AS opening_stock
FROM stock_ledger_entry s
WHERE s.voucher_no ILIKE '%opening%' OR (NOT s.is_cancelled AND s.posting_date < {F})"""


STOCK_OPENING_TOTAL_SQL = _opening_stock_expr()

_ITEM_BALANCES_CTE = f"""
idrows AS (
  SELECT name AS item_code, CAST(unnest(generate_series(1, len(item_defaults))) AS INTEGER) AS default_index
  FROM item_master WHERE len(item_defaults) > 0
  UNION ALL
  SELECT name, CAST(NULL AS INTEGER) FROM item_master WHERE item_defaults IS NULL OR len(item_defaults) = 0
),
moves AS (
  SELECT item_code,
    SUM(CASE WHEN voucher_no ILIKE '%opening%' OR posting_date < {F} THEN COALESCE(stock_value_difference, 0)
             ELSE 0 END) AS op,
    SUM(CASE WHEN NOT (voucher_no ILIKE '%opening%') AND posting_date BETWEEN {F} AND {T}
             THEN COALESCE(stock_value_difference, 0) ELSE 0 END) AS ch
  FROM stock_ledger_entry WHERE NOT is_cancelled GROUP BY item_code
),
isb AS (
  SELECT r.item_code, r.default_index, CAST(COALESCE(op, 0) AS DECIMAL(18,2)) AS opening,
         CAST(COALESCE(ch, 0) AS DECIMAL(18,2)) AS change,
         CAST(COALESCE(op, 0) + COALESCE(ch, 0) AS DECIMAL(18,2)) AS closing
  FROM idrows r LEFT JOIN moves m USING (item_code)
)"""

ITEM_STOCK_BALANCES_SQL = f"WITH {_ITEM_BALANCES_CTE}\nSELECT * FROM isb"

STOCK_CLOSING_TOTAL_SQL = f"""
WITH {_ITEM_BALANCES_CTE}
SELECT CAST(COALESCE(SUM(closing), 0) AS DECIMAL(18,2)) AS closing_stock FROM isb
"""

PNL_SUMMARY_SQL = f"""
WITH RECURSIVE {_ANCESTORS_CTE}, {_balances_cte()}, {_unbilled_delivery_cte()}, {_unbilled_receipt_cte()},
{_ITEM_BALANCES_CTE},
f AS (
  SELECT
    CAST(COALESCE((SELECT SUM(balance) FROM bal WHERE class = 'income'), 0) AS DECIMAL(18,2)) AS total_income,
    CAST(COALESCE((SELECT SUM(balance) FROM bal WHERE class = 'expense'), 0) AS DECIMAL(18,2)) AS total_expense,
    CAST(COALESCE((SELECT SUM(amount * weight) FROM udl), 0) AS DECIMAL(18,2)) AS unbilled_deliveries,
    CAST(COALESCE((SELECT SUM(amount * weight) FROM url), 0) AS DECIMAL(18,2)) AS unbilled_receipts,
    ({_opening_stock_expr()}) AS opening_stock,
    CAST(COALESCE((SELECT SUM(closing) FROM isb), 0) AS DECIMAL(18,2)) AS closing_stock
)
SELECT total_income, total_expense, CAST(total_income - total_expense AS DECIMAL(18,2)) AS profit,
       unbilled_deliveries, unbilled_receipts, opening_stock, closing_stock,
       CAST(unbilled_deliveries + closing_stock - unbilled_receipts - opening_stock AS DECIMAL(18,2)) AS adjustment,
       CAST(total_income - total_expense + unbilled_deliveries + closing_stock - unbilled_receipts - opening_stock
            AS DECIMAL(18,2)) AS net
FROM f
"""


def _statement_sql(ccs: str | None) -> str:
    cost = f"AND cost_center IN {ccs}" if ccs else ""
    if ccs:
        isb = f"""
idrows AS (
  SELECT item_code, default_index FROM (
    SELECT name AS item_code, unnest(generate_series(1, len(item_defaults))) AS default_index,
           unnest(item_defaults) AS d
    FROM item_master WHERE len(item_defaults) > 0)
  WHERE d.buying_cost_center IN {ccs} OR d.selling_cost_center IN {ccs}
),
moves AS (
  SELECT item_code,
    SUM(CASE WHEN voucher_no ILIKE '%opening%' OR posting_date < {F} THEN COALESCE(stock_value_difference, 0)
             ELSE 0 END) AS op,
    SUM(CASE WHEN NOT (voucher_no ILIKE '%opening%') AND posting_date BETWEEN {F} AND {T}
             THEN COALESCE(stock_value_difference, 0) ELSE 0 END) AS ch
  FROM stock_ledger_entry WHERE NOT is_cancelled GROUP BY item_code
),
isb AS (SELECT COALESCE(op, 0) + COALESCE(ch, 0) AS closing FROM idrows r LEFT JOIN moves m USING (item_code))"""
    else:
        isb = _ITEM_BALANCES_CTE
    return f"""
WITH RECURSIVE {_ANCESTORS_CTE}, {_balances_cte(cost)},
{_unbilled_delivery_cte(ccs=ccs)}, {_unbilled_receipt_cte(ccs=ccs)}, {isb},
f AS (
  SELECT
    CAST(COALESCE((SELECT SUM(balance) FROM bal WHERE class = 'income'), 0) AS DECIMAL(18,2)) AS ti,
    CAST(COALESCE((SELECT SUM(balance) FROM bal WHERE class = 'expense'), 0) AS DECIMAL(18,2)) AS te,
    CAST(COALESCE((SELECT SUM(amount * weight) FROM udl), 0) AS DECIMAL(18,2)) AS ud,
    CAST(COALESCE((SELECT SUM(amount * weight) FROM url), 0) AS DECIMAL(18,2)) AS ur,
    ({_opening_stock_expr(ccs)}) AS os,
    CAST(COALESCE((SELECT SUM(closing) FROM isb), 0) AS DECIMAL(18,2)) AS cs
),
g AS (SELECT *, ti - te AS pr, ud + cs - ur - os AS adj, ti - te + ud + cs - ur - os AS net FROM f),
k AS (SELECT *, min(account) OVER (PARTITION BY class, parent_account) AS cluster FROM bal),
rows AS (
  SELECT CASE WHEN class = 'income' THEN 1 ELSE 4 END AS section,
         row_number() OVER (PARTITION BY class ORDER BY cluster, pdepth, account) AS pos,
         'account' AS row_kind, account AS label, balance FROM k
  UNION ALL SELECT 2, 0, 'total', 'Total Income (Credit)', ti FROM g WHERE ti <> 0
  UNION ALL SELECT 3, 0, 'spacer', '', NULL FROM g WHERE ti <> 0
  UNION ALL SELECT 5, 0, 'total', 'Total Expenses (Debit)', te FROM g WHERE te <> 0
  UNION ALL SELECT 6, 0, 'total', 'Profit Of The Year', pr FROM g WHERE ti <> 0 AND te <> 0
  UNION ALL SELECT 7, 0, 'spacer', '', NULL FROM g WHERE ti <> 0 AND te <> 0
  UNION ALL SELECT 8, 0, 'total', 'Sales Order Pending Amount', ud FROM g WHERE ud <> 0
  UNION ALL SELECT 9, 0, 'total', 'Purchase Order Pending Amount', ur FROM g WHERE ur <> 0
  UNION ALL SELECT 10, 0, 'total', 'Stock Ledger Opening Balance', os FROM g WHERE os <> 0
  UNION ALL SELECT 11, 0, 'total', 'Stock Ledger Closing Balance', cs FROM g WHERE cs <> 0
  UNION ALL SELECT 12, 0, 'spacer', '', NULL FROM g WHERE os <> 0
  UNION ALL SELECT 13, 0, 'total', 'Net Stock Adjustment', adj FROM g WHERE adj <> 0
  UNION ALL SELECT 14, 0, 'total', 'Net Profit And Loss', net FROM g WHERE net <> 0
)
SELECT CAST(row_number() OVER (ORDER BY section, pos) AS INTEGER) AS line_no, row_kind, label,
       CAST(balance AS DECIMAL(18,2)) AS balance
FROM rows
"""


PERIODIC_PNL_STATEMENT_SQL = _statement_sql(None)
PNL_BY_COST_CENTER_SQL = _statement_sql(CCS)

MONTHLY_PNL_SERIES_SQL = f"""
WITH RECURSIVE {_ANCESTORS_CTE},
months AS (SELECT CAST(m AS DATE) AS month, CAST(last_day(m) AS DATE) AS month_end
           FROM generate_series(DATE '2023-04-01', DATE '2026-03-01', INTERVAL 1 MONTH) AS g(m)),
led AS (
  SELECT m.month,
    SUM(CASE WHEN c.class = 'income' THEN COALESCE(g.credit, 0) - COALESCE(g.debit, 0) END) AS ti,
    SUM(CASE WHEN c.class = 'expense' THEN COALESCE(g.debit, 0) - COALESCE(g.credit, 0) END) AS te
  FROM months m JOIN gl_entry g ON g.posting_date BETWEEN m.month AND m.month_end AND NOT g.is_cancelled
  JOIN cls c ON c.account = g.account
  GROUP BY m.month
),
{_unbilled_delivery_cte("TRUE")}, {_unbilled_receipt_cte("TRUE")},
ud AS (SELECT m.month, SUM(amount * weight) AS v FROM months m JOIN udl ON udl.posting_date BETWEEN m.month AND m.month_end
       GROUP BY m.month),
ur AS (SELECT m.month, SUM(amount * weight) AS v FROM months m JOIN url ON url.posting_date BETWEEN m.month AND m.month_end
       GROUP BY m.month),
op AS (
  SELECT m.month, SUM(COALESCE(s.stock_value_difference, 0)
         * GREATEST(COALESCE((SELECT len(i.item_defaults) FROM item_master i WHERE i.name = s.item_code), 0), 1)) AS v
  FROM months m JOIN stock_ledger_entry s
    ON s.voucher_no ILIKE '%opening%' OR (NOT s.is_cancelled AND s.posting_date < m.month)
  GROUP BY m.month
),
cl AS (
  SELECT m.month, SUM(COALESCE(s.stock_value_difference, 0) * GREATEST(len(i.item_defaults), 1)) AS v
  FROM months m JOIN stock_ledger_entry s
    ON NOT s.is_cancelled AND (s.voucher_no ILIKE '%opening%' OR s.posting_date <= m.month_end)
  JOIN item_master i ON i.name = s.item_code
  GROUP BY m.month
),
f AS (
  SELECT m.month, CAST(COALESCE(led.ti, 0) AS DECIMAL(18,2)) AS ti, CAST(COALESCE(led.te, 0) AS DECIMAL(18,2)) AS te,
         CAST(COALESCE(ud.v, 0) AS DECIMAL(18,2)) AS ud, CAST(COALESCE(ur.v, 0) AS DECIMAL(18,2)) AS ur,
         CAST(COALESCE(op.v, 0) AS DECIMAL(18,2)) AS os, CAST(COALESCE(cl.v, 0) AS DECIMAL(18,2)) AS cs
  FROM months m LEFT JOIN led USING (month) LEFT JOIN ud USING (month) LEFT JOIN ur USING (month)
  LEFT JOIN op USING (month) LEFT JOIN cl USING (month)
)
SELECT month, ti AS total_income, te AS total_expense, CAST(ti - te AS DECIMAL(18,2)) AS profit,
       ud AS unbilled_deliveries, ur AS unbilled_receipts, os AS opening_stock, cs AS closing_stock,
       CAST(ud + cs - ur - os AS DECIMAL(18,2)) AS adjustment,
       CAST(ti - te + ud + cs - ur - os AS DECIMAL(18,2)) AS net
FROM f
"""

# --- day books ---------------------------------------------------------------------

_JOURNAL_CTE = f"""
jr AS (
  SELECT g.*, je.user_remark,
         (je.user_remark IS NOT NULL AND je.user_remark NOT IN ('', 'None')) AS usable
  FROM gl_entry g LEFT JOIN journal_entry je ON je.name = g.voucher_no
  WHERE NOT g.is_cancelled AND g.posting_date BETWEEN {F} AND {T}
    AND g.voucher_type IN ('Journal Entry', 'Payment Entry')
),
jp AS (
  SELECT *, row_number() OVER (ORDER BY posting_date, voucher_no DESC, name) AS p,
         lead(user_remark) OVER (ORDER BY posting_date, voucher_no DESC, name) AS next_remark,
         lead(usable) OVER (ORDER BY posting_date, voucher_no DESC, name) AS next_usable
  FROM jr
)"""

JOURNAL_REMARKS_SQL = f"WITH {_JOURNAL_CTE}\nSELECT name, voucher_no, user_remark, usable FROM jr"

JOURNAL_REMARK_ROWS_SQL = f"""
WITH {_JOURNAL_CTE}
SELECT name AS after_posting, user_remark AS remark FROM jp
WHERE usable AND COALESCE(next_usable, false) AND user_remark <> next_remark
"""

JOURNAL_DAY_BOOK_SQL = f"""
WITH {_JOURNAL_CTE},
rows AS (
  SELECT p, 0 AS sub, 'ledger' AS row_kind, posting_date AS voucher_date, voucher_no, voucher_type,
         COALESCE(NULLIF(party, ''), account) AS particular,
         CAST(COALESCE(debit, 0) AS DECIMAL(18,2)) AS debit, CAST(COALESCE(credit, 0) AS DECIMAL(18,2)) AS credit
  FROM jp
  UNION ALL
  SELECT p, 1, 'remark', NULL, voucher_no, NULL, user_remark, NULL, NULL FROM jp
  WHERE usable AND COALESCE(next_usable, false) AND user_remark <> next_remark
),
num AS (SELECT *, row_number() OVER (ORDER BY p, sub) AS line_no FROM rows),
fst AS (SELECT *, min(CASE WHEN row_kind = 'ledger' THEN line_no END) OVER (PARTITION BY voucher_no) AS first_line FROM num),
n AS (SELECT count(*) AS n, SUM(debit) AS d, SUM(credit) AS c FROM num)
SELECT CAST(line_no AS INTEGER) AS line_no, CAST(floor(line_no / 30) + 1 AS INTEGER) AS page_no, row_kind,
       CASE WHEN line_no = first_line THEN voucher_date END AS voucher_date,
       CASE WHEN line_no = first_line THEN voucher_no END AS voucher_no,
       CASE WHEN line_no = first_line THEN voucher_type END AS voucher_type,
       particular, debit, credit
FROM fst
UNION ALL
SELECT CAST(n + 1 AS INTEGER), CAST(floor(n / 30) + 1 AS INTEGER), 'total', NULL, NULL, NULL, NULL,
       CAST(COALESCE(d, 0) AS DECIMAL(18,2)), CAST(COALESCE(c, 0) AS DECIMAL(18,2))
FROM n WHERE n > 0
"""


def _invoice_lines_cte(header: str, vtype: str) -> str:
    return f"""
hdr AS (
  SELECT name, posting_date AS hd, COALESCE(posting_time, strftime(creation, '%H:%M:%S.%f')) AS ht, items
  FROM {header} WHERE is_opening IS NULL OR is_opening = 'No'
),
post AS (
  SELECT g.*, h.hd, h.ht FROM gl_entry g JOIN hdr h ON h.name = g.voucher_no
  WHERE NOT g.is_cancelled AND g.voucher_type = '{vtype}' AND g.posting_date BETWEEN {F} AND {T}
),
il AS (SELECT hd, ht, name, unnest(items) AS l FROM hdr WHERE name IN (SELECT voucher_no FROM post)),
brows AS (
  SELECT hd, ht, CASE WHEN debit > 0 THEN 0 ELSE 1 END AS sec, CAST(NULL AS INTEGER) AS idx, name AS sub,
         'ledger' AS row_kind, posting_date AS voucher_date, voucher_no,
         COALESCE(NULLIF(party, ''), account) AS particular,
         CAST(NULL AS DECIMAL(18,6)) AS qty, CAST(NULL AS VARCHAR) AS uom, CAST(NULL AS DECIMAL(18,6)) AS rate,
         CAST(NULL AS DECIMAL(18,2)) AS amount,
         CAST(COALESCE(debit, 0) AS DECIMAL(18,2)) AS debit, CAST(COALESCE(credit, 0) AS DECIMAL(18,2)) AS credit
  FROM post
  UNION ALL
  SELECT hd, ht, 2, l.idx, l.name, 'item', hd, name,
         COALESCE(NULLIF(l.item_code, ''), NULLIF(l.item_name, ''), ''), l.qty, l.uom, l.rate, l.amount,
         CAST(0 AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))
  FROM il
),
lines AS (
  SELECT row_number() OVER (ORDER BY hd, ht NULLS FIRST, voucher_no, sec, idx NULLS FIRST, sub NULLS FIRST) AS position,
         * FROM brows
)"""


_LINE_COLUMNS = "row_kind, voucher_date, voucher_no, particular, qty, uom, rate, amount, debit, credit"


def _paged_book(lines_cte: str) -> str:
    return f"""
WITH {lines_cte},
fst AS (SELECT *, row_number() OVER (PARTITION BY voucher_no ORDER BY position) AS k FROM lines),
n AS (SELECT count(*) AS n, SUM(debit) FILTER (WHERE row_kind = 'ledger') AS d,
             SUM(credit) FILTER (WHERE row_kind = 'ledger') AS c FROM lines)
SELECT CAST(position AS INTEGER) AS line_no, CAST(floor((position - 1) / 40) + 1 AS INTEGER) AS page_no, row_kind,
       CASE WHEN k = 1 THEN voucher_date END AS voucher_date, CASE WHEN k = 1 THEN voucher_no END AS voucher_no,
       particular, qty, uom, rate, amount, debit, credit
FROM fst
UNION ALL
SELECT CAST(n + 1 AS INTEGER), CAST(floor(n / 40) + 1 AS INTEGER), 'total', NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       CAST(COALESCE(d, 0) AS DECIMAL(18,2)), CAST(COALESCE(c, 0) AS DECIMAL(18,2))
FROM n WHERE n > 0
"""


INVOICE_BOOK_LINES_SQL = f"""
WITH {_invoice_lines_cte('sales_invoice', 'Sales Invoice')}
SELECT CAST(position AS BIGINT) AS position, {_LINE_COLUMNS} FROM lines
"""

SALES_DAY_BOOK_TABLE_SQL = f"""
WITH {_invoice_lines_cte('sales_invoice', 'Sales Invoice')}
SELECT CAST(position AS INTEGER) AS line_no, {_LINE_COLUMNS} FROM lines
"""

SALES_DAY_BOOK_SQL = _paged_book(_invoice_lines_cte("sales_invoice", "Sales Invoice"))
PURCHASE_DAY_BOOK_SQL = _paged_book(_invoice_lines_cte("purchase_invoice", "Purchase Invoice"))

_INLINE_CTE = f"""
hdr AS (
  SELECT name, posting_date AS hd, COALESCE(posting_time, strftime(creation, '%H:%M:%S.%f')) AS ht, items
  FROM sales_invoice WHERE is_opening IS NULL OR is_opening = 'No'
),
post AS (
  SELECT g.*, h.hd, h.ht, min(g.name) OVER (PARTITION BY g.voucher_no) AS first_name
  FROM gl_entry g JOIN hdr h ON h.name = g.voucher_no
  WHERE NOT g.is_cancelled AND g.voucher_type = 'Sales Invoice' AND g.posting_date BETWEEN {F} AND {T}
),
il AS (SELECT hd, ht, name, unnest(items) AS l FROM hdr WHERE name IN (SELECT voucher_no FROM post)),
brows AS (
  SELECT hd, ht, CASE WHEN name = first_name THEN 0 ELSE 2 END AS sec, CAST(NULL AS INTEGER) AS idx, name AS sub,
         'ledger' AS row_kind, posting_date AS voucher_date, voucher_no,
         COALESCE(NULLIF(party, ''), account) AS particular,
         CAST(NULL AS DECIMAL(18,6)) AS qty, CAST(NULL AS VARCHAR) AS uom, CAST(NULL AS DECIMAL(18,6)) AS rate,
         CAST(NULL AS DECIMAL(18,2)) AS amount,
         CAST(COALESCE(debit, 0) AS DECIMAL(18,2)) AS debit, CAST(COALESCE(credit, 0) AS DECIMAL(18,2)) AS credit
  FROM post
  UNION ALL
  SELECT hd, ht, 1, l.idx, l.name, 'item', hd, name,
         COALESCE(NULLIF(l.item_code, ''), NULLIF(l.item_name, ''), ''), l.qty, l.uom, l.rate, l.amount,
         CAST(0 AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))
  FROM il
),
lines AS (
  SELECT row_number() OVER (ORDER BY hd, ht NULLS FIRST, voucher_no, sec, idx NULLS FIRST, sub NULLS FIRST) AS position,
         * FROM brows
)"""

SALES_DAY_BOOK_INLINE_SQL = _paged_book(_INLINE_CTE)

BOOK_PAGINATION_SQL = f"SELECT line_no, page_no, row_kind FROM ({JOURNAL_DAY_BOOK_SQL})"

_SALES_LEDGER_ROWS = f"""
SELECT g.posting_date, g.voucher_no, COALESCE(g.debit, 0) AS debit, COALESCE(g.credit, 0) AS credit
FROM gl_entry g JOIN sales_invoice h ON h.name = g.voucher_no AND (h.is_opening IS NULL OR h.is_opening = 'No')
WHERE NOT g.is_cancelled AND g.voucher_type = 'Sales Invoice' AND g.posting_date BETWEEN {F} AND {T}
"""

BOOK_TOTALS_SQL = f"""
SELECT CAST(SUM(debit) AS DECIMAL(18,2)) AS debit, CAST(SUM(credit) AS DECIMAL(18,2)) AS credit
FROM ({_SALES_LEDGER_ROWS}) HAVING count(*) > 0
"""

DAILY_BOOK_TOTALS_SQL = f"""
SELECT posting_date, CAST(SUM(debit) AS DECIMAL(18,2)) AS debit, CAST(SUM(credit) AS DECIMAL(18,2)) AS credit,
       CAST(count(*) AS BIGINT) AS rows
FROM ({_SALES_LEDGER_ROWS}) GROUP BY posting_date
"""

DISTINCT_VOUCHERS_SQL = f"""
SELECT DISTINCT voucher_no FROM ({_SALES_LEDGER_ROWS}) WHERE voucher_no IS NOT NULL AND voucher_no <> ''
"""

NON_OPENING_INVOICES_SQL = """
SELECT name, is_opening FROM sales_invoice WHERE is_opening IS NULL OR is_opening = 'No'
"""

REPORT_DEFAULT_PERIOD_SQL = """
WITH a AS (SELECT max(posting_date) AS as_of FROM gl_entry),
fy AS (SELECT as_of, make_date(CAST(year(as_of) - CASE WHEN month(as_of) < 4 THEN 1 ELSE 0 END AS BIGINT), 4, 1) AS s
       FROM a)
SELECT as_of, 'periodic_pnl' AS report, as_of AS from_date, as_of AS to_date FROM a
UNION ALL SELECT as_of, 'journal_day_book', as_of, as_of FROM a
UNION ALL SELECT as_of, 'sales_day_book', CAST(date_trunc('month', as_of) AS DATE), as_of FROM a
UNION ALL SELECT as_of, 'purchase_day_book', CAST(date_trunc('month', as_of) AS DATE), as_of FROM a
UNION ALL SELECT as_of, 'sales_day_book_table', CAST(date_trunc('month', as_of) AS DATE), as_of FROM a
UNION ALL SELECT as_of, 'purchase_broker_register', s, CAST(s + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) FROM fy
"""

# --- purchasing ----------------------------------------------------------------------

_PURCHASE_LINES = f"""
pl AS (SELECT name AS parent, posting_date, supplier, custom_purchase_partner, unnest(items) AS l
       FROM purchase_invoice WHERE docstatus = 1 AND posting_date BETWEEN {F} AND {T})"""

PURCHASE_BROKER_REGISTER_SQL = f"""
WITH {_PURCHASE_LINES}
SELECT CAST(row_number() OVER (ORDER BY posting_date DESC, parent DESC, l.idx NULLS FIRST, l.name) AS INTEGER) AS line_no,
       posting_date, custom_purchase_partner, supplier, parent AS purchase_invoice, l.item_code, l.item_name,
       l.qty, l.rate, l.amount
FROM pl
"""

PURCHASE_LINES_FILTERED_SQL = f"""
WITH {_PURCHASE_LINES}
SELECT parent AS invoice, l.name AS line, l.idx, posting_date, supplier, custom_purchase_partner, l.item_code,
       l.qty, l.amount
FROM pl
"""

FISCAL_YEAR_BOUNDS_SQL = """
WITH y AS (SELECT name, posting_date,
                  make_date(CAST(year(posting_date) - CASE WHEN month(posting_date) < 4 THEN 1 ELSE 0 END AS BIGINT), 4, 1)
                  AS year_start FROM purchase_invoice)
SELECT name, posting_date, year_start, CAST(year_start + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) AS year_end FROM y
"""

CONSTRAINT_VIOLATIONS_SQL = """
WITH brokers AS (SELECT 'BRK-' || lpad(CAST(i AS VARCHAR), 3, '0') AS b FROM range(1, 41) AS r(i))
SELECT 'duplicate_broker' AS kind, 'broker' AS table_name, b AS name, CAST(count(*) AS VARCHAR) AS value
FROM brokers GROUP BY b HAVING count(*) > 1
UNION ALL
SELECT 'unknown_broker', 'purchase_invoice', name, custom_purchase_partner FROM purchase_invoice
WHERE custom_purchase_partner IS NOT NULL AND custom_purchase_partner NOT IN (SELECT b FROM brokers)
UNION ALL
SELECT 'unknown_broker', 'purchase_receipt', name, custom_purchase_partner FROM purchase_receipt
WHERE custom_purchase_partner IS NOT NULL AND custom_purchase_partner NOT IN (SELECT b FROM brokers)
UNION ALL
SELECT 'negative_grace', 'item_group', name, CAST(custom_grace_days AS VARCHAR) FROM item_group
WHERE custom_grace_days < 0
UNION ALL
SELECT 'negative_grace', 'sales_invoice', name, CAST(custom_grace_days AS VARCHAR) FROM sales_invoice
WHERE custom_grace_days < 0
"""

# --- receivables ----------------------------------------------------------------------

_OVERDUE = f"""
od AS (SELECT name, customer, due_date, outstanding_amount, custom_grace_days FROM sales_invoice
       WHERE docstatus = 1 AND outstanding_amount > 0 AND due_date < {AS_OF})"""

OVERDUE_INVOICES_SQL = f"WITH {_OVERDUE}\nSELECT * FROM od"

AGED_OVERDUE_INVOICES_SQL = f"""
WITH {_OVERDUE},
a AS (SELECT name, customer, due_date,
             CAST(CASE WHEN custom_grace_days > 0 THEN custom_grace_days ELSE 0 END AS INTEGER) AS grace FROM od)
SELECT name, customer, due_date, grace, CAST(due_date + grace AS DATE) AS deadline,
       {AS_OF} > CAST(due_date + grace AS DATE) AS beyond
FROM a
"""

CUSTOMER_OVERDUE_STATUS_SQL = f"""
WITH a AS ({AGED_OVERDUE_INVOICES_SQL})
SELECT customer, CAST(count(*) AS BIGINT) AS overdue_count, CAST(count(*) FILTER (WHERE beyond) AS BIGINT) AS beyond_count,
       CAST(count(*) FILTER (WHERE NOT beyond) AS BIGINT) AS within_count,
       CASE WHEN count(*) FILTER (WHERE beyond) > 0 THEN 'red' ELSE 'orange' END AS status
FROM a GROUP BY customer
"""


def _gate_sql(docs: str, grace: str, status: str, blocked: str, columns: str) -> str:
    """All documents against all overdue invoices of their customer, counted directly."""
    return f"""
WITH {_OVERDUE},
c AS (
  SELECT d.name, any_value(d.customer) AS customer,
         CAST(count(od.name) AS BIGINT) AS overdue_count,
         CAST(count(od.name) FILTER (WHERE {AS_OF} > CAST(od.due_date + ({grace}) AS DATE)) AS BIGINT) AS beyond_count,
         bool_or(COALESCE(d.custom_disable_overdue_check, false)) AS ovr,
         bool_or(COALESCE(d.is_return, false)) AS ret
  FROM {docs} d LEFT JOIN od ON od.customer = d.customer
  GROUP BY d.name
),
s AS (SELECT *, overdue_count - beyond_count AS within_count FROM c)
SELECT name, customer, {columns},
       CASE WHEN customer IS NULL THEN NULL ELSE {status} END AS status,
       CASE WHEN customer IS NULL THEN false ELSE {blocked} END AS blocked
FROM s
"""


_COUNTS = "overdue_count, beyond_count, CAST(within_count AS BIGINT) AS within_count"
_RGO = "CASE WHEN beyond_count > 0 THEN 'red' WHEN overdue_count > 0 THEN 'orange' ELSE 'green' END"
_RG = "CASE WHEN overdue_count > 0 THEN 'red' ELSE 'green' END"

INVOICE_OVERDUE_GATE_SQL = _gate_sql(
    "sales_invoice",
    "CASE WHEN od.custom_grace_days > 0 THEN od.custom_grace_days "
    "WHEN d.custom_grace_days > 0 THEN d.custom_grace_days ELSE 0 END",
    _RGO, "beyond_count > 0 AND NOT ovr AND NOT ret", _COUNTS)

UNIFORM_GRACE_GATE_SQL = _gate_sql(
    "sales_invoice", "CASE WHEN d.custom_grace_days > 0 THEN d.custom_grace_days ELSE 0 END",
    _RGO, "beyond_count > 0 AND NOT ovr AND NOT ret", _COUNTS)

DELIVERY_OVERDUE_GATE_SQL = _gate_sql(
    "(SELECT name, customer, custom_disable_overdue_check, is_return, NULL AS custom_grace_days FROM delivery_note)",
    "CASE WHEN od.custom_grace_days > 0 THEN od.custom_grace_days ELSE 0 END",
    _RG, "beyond_count > 0 AND NOT ovr", _COUNTS)

NO_GRACE_GATE_SQL = _gate_sql(
    "(SELECT name, customer, custom_disable_overdue_check, is_return, NULL AS custom_grace_days FROM delivery_note)",
    "0", _RG, "overdue_count > 0 AND NOT ovr", "overdue_count, overdue_count AS beyond_count, CAST(0 AS BIGINT) AS within_count")

ORDER_OVERDUE_WARNING_SQL = _gate_sql(
    "(SELECT name, customer, custom_disable_overdue_check, false AS is_return FROM sales_order)",
    "0", _RG, "false", "CASE WHEN customer IS NULL THEN CAST(0 AS BIGINT) ELSE overdue_count END AS overdue_count")

OVERDUE_DIGEST_SQL = f"""
WITH {_OVERDUE}
SELECT customer, CAST(count(*) AS BIGINT) AS invoice_count,
       string_agg(name, ',' ORDER BY due_date, name) AS invoices,
       CAST(SUM(outstanding_amount) AS DECIMAL(18,2)) AS total_outstanding,
       string_agg(strftime(CASE WHEN custom_grace_days > 0 THEN CAST(due_date + custom_grace_days AS DATE)
                                ELSE due_date END, '%Y-%m-%d'), ',' ORDER BY due_date, name) AS grace_deadlines,
       customer || '|' || string_agg(name, ',' ORDER BY name) AS fingerprint
FROM od WHERE customer IS NOT NULL GROUP BY customer
"""

OVERDUE_ALERT_CHANGES_SQL = f"""
WITH a AS (
  SELECT customer, name, creation,
         COALESCE(docstatus = 1 AND outstanding_amount > 0 AND due_date < {AS_OF}, false) AS od,
         row_number() OVER (PARTITION BY customer ORDER BY creation, name) AS rn
  FROM sales_invoice WHERE customer IS NOT NULL
),
k AS (SELECT * FROM a WHERE rn = 1 OR od)
SELECT k.customer, CAST(k.creation AS TIMESTAMP) AS notice_time, k.name AS invoice,
       k.customer || '|' || COALESCE((SELECT string_agg(b.name, ',' ORDER BY b.name) FROM a b
                                      WHERE b.customer = k.customer AND b.od AND b.rn <= k.rn), '') AS fingerprint
FROM k
"""

# --- credit and terms ----------------------------------------------------------------------

_CREDIT_LIMIT = """
cl AS (SELECT c.name AS customer, unnest(c.credit_limits) AS e FROM customer_master c),
ecl AS (
  SELECT n.name, n.customer, n.company,
         CAST(COALESCE(
           (SELECT e.credit_limit FROM cl WHERE cl.customer = n.customer AND e.company = n.company
              AND e.credit_limit IS NOT NULL AND e.credit_limit <> 0 ORDER BY e.idx LIMIT 1),
           (SELECT cm.credit_limit FROM customer_master cm WHERE cm.name = n.customer), 0) AS DECIMAL(18,2)) AS credit_limit,
         COALESCE((SELECT e.bypass_credit_limit_check FROM cl WHERE cl.customer = n.customer AND e.company = n.company
                   ORDER BY e.idx LIMIT 1), false) AS bypass
  FROM delivery_note n WHERE n.customer IS NOT NULL
)"""

EFFECTIVE_CREDIT_LIMIT_SQL = f"WITH {_CREDIT_LIMIT}\nSELECT * FROM ecl"

CREDIT_CHECK_SCOPE_SQL = """
SELECT name, NOT COALESCE(is_return, false) AND customer IS NOT NULL AND company IS NOT NULL AS checked,
       COALESCE(base_grand_total, 0) AS amount
FROM delivery_note
"""

_OUTSTANDING = """
SELECT SUM(COALESCE(si.outstanding_amount, 0)) FROM sales_invoice si
WHERE si.docstatus = 1 AND si.customer = n.customer AND si.company = n.company"""

_OPEN_ORDERS = """
SELECT SUM(round(so.grand_total * (100 - so.per_billed) / 100, 2)) FROM sales_order so
WHERE so.docstatus = 1 AND so.per_billed < 100 AND so.customer = n.customer AND so.company = n.company"""

DELIVERY_CREDIT_CHECK_SQL = f"""
WITH {_CREDIT_LIMIT},
b AS (
  SELECT n.name, n.customer, n.company,
         NOT COALESCE(n.is_return, false) AND n.customer IS NOT NULL AND n.company IS NOT NULL AS checked,
         e.credit_limit, COALESCE(n.base_grand_total, 0) AS amount,
         CASE WHEN n.customer IS NOT NULL THEN CAST(COALESCE(({_OUTSTANDING}), 0)
              + CASE WHEN e.bypass THEN 0 ELSE COALESCE(({_OPEN_ORDERS}), 0) END AS DECIMAL(18,2)) END AS exposure
  FROM delivery_note n LEFT JOIN ecl e ON e.name = n.name
)
SELECT name, customer, company, checked, credit_limit, exposure, amount,
       COALESCE(checked AND COALESCE(credit_limit, 0) > 0 AND exposure + amount > credit_limit, false) AS breach
FROM b
"""

PROJECTED_CREDIT_CHECK_SQL = f"""
WITH {_CREDIT_LIMIT},
b AS (
  SELECT n.name, n.customer, e.credit_limit, COALESCE(n.base_grand_total, 0) AS amount,
         CASE WHEN n.customer IS NOT NULL THEN CAST(COALESCE(({_OUTSTANDING}), 0) AS DECIMAL(18,2)) END AS outstanding
  FROM delivery_note n LEFT JOIN ecl e ON e.name = n.name
)
SELECT name, credit_limit, outstanding, amount, CAST(outstanding + amount AS DECIMAL(18,2)) AS projected,
       COALESCE(customer IS NOT NULL AND COALESCE(credit_limit, 0) > 0 AND outstanding + amount > credit_limit, false)
         AS breach
FROM b
"""

_FIRST_LINE = """
lines AS (SELECT si.name AS invoice, unnest(si.items) AS l FROM sales_invoice si),
firsts AS (
  SELECT invoice, l.name AS line, l.idx, l.item_code,
         row_number() OVER (PARTITION BY invoice ORDER BY l.idx NULLS FIRST, l.name NULLS FIRST) AS rn
  FROM lines
),
fl AS (SELECT invoice, line, idx, item_code FROM firsts WHERE rn = 1)"""

FIRST_ITEM_PER_INVOICE_SQL = f"WITH {_FIRST_LINE}\nSELECT * FROM fl"

ITEM_PAYMENT_TERMS_SQL = """
SELECT i.item_code, i.item_group, g.custom_payment_terms_template AS payment_terms_template,
       g.custom_grace_days AS grace_days
FROM item_master i LEFT JOIN item_group g ON g.name = i.item_group
"""

_TERMS = f"""
{_FIRST_LINE},
j AS (
  SELECT si.*, im.name AS item, im.item_group AS grp, g.custom_payment_terms_template AS gtpl,
         g.custom_grace_days AS ggrace
  FROM sales_invoice si LEFT JOIN fl ON fl.invoice = si.name
  LEFT JOIN item_master im ON im.name = fl.item_code
  LEFT JOIN item_group g ON g.name = im.item_group
),
terms AS (
  SELECT name, customer, payment_terms_template AS old_tpl, custom_grace_days AS old_grace,
         CASE WHEN docstatus = 0 AND item IS NOT NULL AND grp IS NOT NULL AND gtpl IS NOT NULL
                   AND NOT COALESCE(custom_manual_payment_terms, false) AND NOT COALESCE(is_return, false)
              THEN gtpl ELSE payment_terms_template END AS payment_terms_template,
         CASE WHEN docstatus = 0 AND item IS NOT NULL AND grp IS NOT NULL THEN ggrace ELSE custom_grace_days END
           AS custom_grace_days,
         custom_disable_overdue_check, is_return
  FROM j
)"""

ASSIGN_PAYMENT_TERMS_SQL = f"""
WITH {_TERMS}
SELECT name, payment_terms_template, CAST(custom_grace_days AS INTEGER) AS custom_grace_days,
       NOT (payment_terms_template IS NOT DISTINCT FROM old_tpl AND custom_grace_days IS NOT DISTINCT FROM old_grace)
         AS changed
FROM terms
"""

FILL_MISSING_PAYMENT_TERMS_SQL = f"""
WITH {_FIRST_LINE},
j AS (
  SELECT si.name, si.payment_terms_template, si.custom_grace_days, im.name AS item, im.item_group AS grp,
         g.custom_payment_terms_template AS gtpl
  FROM sales_invoice si LEFT JOIN fl ON fl.invoice = si.name
  LEFT JOIN item_master im ON im.name = fl.item_code
  LEFT JOIN item_group g ON g.name = im.item_group
)
SELECT name,
       CASE WHEN (payment_terms_template IS NULL OR payment_terms_template = '') AND item IS NOT NULL
                 AND grp IS NOT NULL AND gtpl IS NOT NULL THEN gtpl ELSE payment_terms_template END
         AS payment_terms_template,
       custom_grace_days
FROM j
"""

# --- streams: their final results equal these batch statements -------------------------

INVOICE_STREAM_GATE_SQL = f"""
WITH {_OVERDUE}, {_TERMS},
c AS (
  SELECT d.name, any_value(d.payment_terms_template) AS payment_terms_template,
         any_value(d.custom_grace_days) AS custom_grace_days, any_value(d.customer) AS customer,
         CAST(count(od.name) AS BIGINT) AS overdue_count,
         CAST(count(od.name) FILTER (WHERE {AS_OF} > CAST(od.due_date + (
           CASE WHEN od.custom_grace_days > 0 THEN od.custom_grace_days
                WHEN d.custom_grace_days > 0 THEN d.custom_grace_days ELSE 0 END) AS DATE)) AS BIGINT) AS beyond_count,
         bool_or(COALESCE(d.custom_disable_overdue_check, false) OR COALESCE(d.is_return, false)) AS exempt
  FROM terms d LEFT JOIN od ON od.customer = d.customer
  GROUP BY d.name
)
SELECT name, payment_terms_template, CAST(custom_grace_days AS INTEGER) AS custom_grace_days, customer,
       overdue_count, beyond_count, overdue_count - beyond_count AS within_count,
       CASE WHEN customer IS NULL THEN NULL WHEN beyond_count > 0 THEN 'red' WHEN overdue_count > 0 THEN 'orange'
            ELSE 'green' END AS status,
       COALESCE(customer IS NOT NULL AND beyond_count > 0 AND NOT exempt, false) AS blocked
FROM c
"""

DELIVERY_STREAM_CHECKS_SQL = f"""
SELECT g.name, g.status, g.blocked, c.checked, c.credit_limit, c.exposure, c.breach
FROM ({DELIVERY_OVERDUE_GATE_SQL}) g JOIN ({DELIVERY_CREDIT_CHECK_SQL}) c ON c.name = g.name
"""

ORDER_STREAM_WARNING_SQL = ORDER_OVERDUE_WARNING_SQL

LEDGER_STREAM_ACCOUNT_TOTALS_SQL = """
SELECT account, posting_date, CAST(SUM(COALESCE(debit, 0)) AS DECIMAL(18,2)) AS debit,
       CAST(SUM(COALESCE(credit, 0)) AS DECIMAL(18,2)) AS credit, CAST(count(*) AS BIGINT) AS postings
FROM gl_entry WHERE NOT is_cancelled GROUP BY account, posting_date
"""

STOCK_MOVEMENT_STREAM_SQL = """
SELECT item_code, CAST(SUM(COALESCE(actual_qty, 0)) AS DECIMAL(18,6)) AS qty,
       CAST(SUM(COALESCE(stock_value_difference, 0)) AS DECIMAL(18,2)) AS value, CAST(count(*) AS BIGINT) AS entries
FROM stock_ledger_entry WHERE NOT is_cancelled GROUP BY item_code
"""

TRIAL_BALANCE_SQL = f"""
WITH RECURSIVE chart AS (
  SELECT a.name, a.parent_account, p.name AS up FROM ledger_account a LEFT JOIN ledger_account p ON p.name = a.parent_account),
above AS (SELECT name AS account, name AS at, 0 AS steps FROM chart
          UNION ALL SELECT a.account, c.up, a.steps + 1 FROM above a JOIN chart c ON c.name = a.at WHERE c.up IS NOT NULL),
p AS (SELECT * FROM gl_entry WHERE NOT is_cancelled AND posting_date <= {T}),
every AS (SELECT name, parent_account, (SELECT max(steps) FROM above WHERE account = name) AS depth FROM chart
          UNION ALL SELECT DISTINCT account, NULL, 0 FROM p WHERE account NOT IN (SELECT name FROM chart)),
f AS (SELECT COALESCE(a.at, p.account) AS account,
             SUM(CASE WHEN posting_date < {F} THEN COALESCE(debit, 0) - COALESCE(credit, 0) ELSE 0 END) AS o,
             SUM(CASE WHEN posting_date >= {F} THEN COALESCE(debit, 0) ELSE 0 END) AS d,
             SUM(CASE WHEN posting_date >= {F} THEN COALESCE(credit, 0) ELSE 0 END) AS c
      FROM p LEFT JOIN above a USING (account) GROUP BY 1)
SELECT e.name AS account, e.parent_account, CAST(e.depth AS INTEGER) AS depth,
       CAST(COALESCE(o, 0) AS DECIMAL(18,2)) AS opening, CAST(COALESCE(d, 0) AS DECIMAL(18,2)) AS debit,
       CAST(COALESCE(c, 0) AS DECIMAL(18,2)) AS credit, CAST(COALESCE(o + d - c, 0) AS DECIMAL(18,2)) AS closing
FROM every e LEFT JOIN f ON f.account = e.name
"""

CUSTOMER_STATEMENT_SQL = f"""
WITH e AS (SELECT *, COALESCE(debit, 0) - COALESCE(credit, 0) AS owed FROM gl_entry
           WHERE NOT is_cancelled AND party_type = 'Customer' AND party <> '' AND posting_date <= {T}),
o AS (SELECT company, party, COALESCE(SUM(owed) FILTER (posting_date < {F}), 0) AS opening FROM e GROUP BY ALL)
SELECT company, party AS customer, 1 AS line_no, 'opening' AS row_kind, CAST(NULL AS DATE) AS posting_date,
       CAST(NULL AS VARCHAR) AS voucher_type, CAST(NULL AS VARCHAR) AS voucher_no, CAST(NULL AS DECIMAL(18,2)) AS debit,
       CAST(NULL AS DECIMAL(18,2)) AS credit, CAST(opening AS DECIMAL(18,2)) AS balance
FROM o
UNION ALL
SELECT company, party, 1 + row_number() OVER w, 'entry', posting_date, voucher_type, voucher_no, COALESCE(debit, 0),
       COALESCE(credit, 0), opening + SUM(owed) OVER w
FROM e JOIN o USING (company, party) WHERE posting_date >= {F}
WINDOW w AS (PARTITION BY company, party ORDER BY posting_date, creation, name)
"""

LEDGER_DOCUMENT_AUDIT_SQL = """
WITH d AS (
  SELECT 'Sales Invoice' AS voucher_type, name AS voucher_no, docstatus FROM sales_invoice
  UNION ALL SELECT 'Purchase Invoice', name, docstatus FROM purchase_invoice
  UNION ALL SELECT 'Delivery Note', name, docstatus FROM delivery_note
  UNION ALL SELECT 'Purchase Receipt', name, docstatus FROM purchase_receipt
  UNION ALL SELECT 'Journal Entry', name, docstatus FROM journal_entry),
p AS (SELECT voucher_type, voucher_no, CAST(SUM(COALESCE(debit, 0)) AS DECIMAL(18,2)) AS debit,
             CAST(SUM(COALESCE(credit, 0)) AS DECIMAL(18,2)) AS credit
      FROM gl_entry WHERE NOT is_cancelled GROUP BY ALL)
SELECT 'unbalanced' AS problem, * FROM p WHERE debit <> credit
UNION ALL
SELECT 'no_document', * FROM p WHERE voucher_type IN (SELECT voucher_type FROM d)
  AND (voucher_type, voucher_no) NOT IN (SELECT (voucher_type, voucher_no) FROM d)
UNION ALL
SELECT 'not_submitted', p.* FROM p JOIN d USING (voucher_type, voucher_no) WHERE docstatus <> 1
UNION ALL
SELECT 'no_postings', voucher_type, voucher_no, 0, 0 FROM d ANTI JOIN p USING (voucher_type, voucher_no) WHERE docstatus = 1
"""

SALES_ORDER_PROGRESS_SQL = """
WITH dl AS (SELECT name AS note, posting_date, unnest(items) AS l FROM delivery_note WHERE docstatus = 1),
il AS (SELECT unnest(items) AS l FROM sales_invoice WHERE docstatus = 1)
SELECT name, customer, grand_total AS ordered,
       CAST(COALESCE((SELECT SUM(l.amount) FROM dl WHERE l.against_sales_order = o.name), 0) AS DECIMAL(18,2)) AS delivered,
       CAST(COALESCE((SELECT SUM(il.l.amount) FROM il JOIN (SELECT DISTINCT l.name AS line, l.against_sales_order AS so FROM dl) x
                        ON x.line = il.l.dn_detail WHERE x.so = o.name), 0) AS DECIMAL(18,2)) AS billed,
       (SELECT count(DISTINCT note) FROM dl WHERE l.against_sales_order = o.name) AS deliveries,
       (SELECT max(posting_date) FROM dl WHERE l.against_sales_order = o.name) AS last_delivery
FROM sales_order o WHERE docstatus = 1
"""

BROKER_YEAR_SUMMARY_SQL = """
WITH d AS (
  SELECT 'o' AS kind, custom_purchase_partner AS partner, transaction_date AS day, COALESCE(net_total, 0) AS worth
  FROM purchase_order WHERE docstatus = 1
  UNION ALL SELECT 'r', custom_purchase_partner, posting_date, COALESCE(list_sum([x.amount FOR x IN items]), 0)
  FROM purchase_receipt WHERE docstatus = 1
  UNION ALL SELECT 'i', custom_purchase_partner, posting_date, COALESCE(list_sum([x.amount FOR x IN items]), 0)
  FROM purchase_invoice WHERE docstatus = 1)
SELECT partner, y.name AS fiscal_year,
       CASE WHEN partner IS NOT NULL THEN partner IN (SELECT name FROM purchase_partner) END AS known,
       count(*) FILTER (kind = 'o') AS orders, CAST(COALESCE(SUM(worth) FILTER (kind = 'o'), 0) AS DECIMAL(18,2)) AS ordered,
       count(*) FILTER (kind = 'r') AS receipts, CAST(COALESCE(SUM(worth) FILTER (kind = 'r'), 0) AS DECIMAL(18,2)) AS received,
       count(*) FILTER (kind = 'i') AS invoices, CAST(COALESCE(SUM(worth) FILTER (kind = 'i'), 0) AS DECIMAL(18,2)) AS invoiced
FROM d LEFT JOIN fiscal_year y ON day BETWEEN y.year_start_date AND y.year_end_date GROUP BY partner, y.name
"""

BALANCE_SHEET_YEARS_SQL = """
WITH p AS (
  SELECT y.name AS fiscal_year, g.company, g.account, COALESCE(debit, 0) - COALESCE(credit, 0) AS v,
         CASE WHEN root_type IN ('Asset', 'Liability', 'Equity') THEN root_type
              WHEN root_type IN ('Income', 'Expense') THEN 'Result' ELSE 'Unclassified' END AS section
  FROM gl_entry g JOIN fiscal_year y ON g.posting_date <= y.year_end_date LEFT JOIN ledger_account a ON a.name = g.account
  WHERE NOT is_cancelled)
SELECT fiscal_year, company, section, account, CAST(SUM(v) AS DECIMAL(18,2)) AS balance FROM p WHERE section <> 'Result' GROUP BY ALL
UNION ALL
SELECT fiscal_year, company, 'Result', NULL, CAST(COALESCE(SUM(v) FILTER (section = 'Result'), 0) AS DECIMAL(18,2)) FROM p GROUP BY ALL
"""

STOCK_AGING_SQL = f"""
WITH m AS (SELECT DISTINCT ON (name) * FROM stock_ledger_entry WHERE NOT is_cancelled AND posting_date <= {AS_OF}),
s AS (SELECT item_code, warehouse, SUM(actual_qty) AS on_hand FROM m GROUP BY ALL),
i AS (SELECT item_code, warehouse, posting_date, actual_qty AS q,
             SUM(actual_qty) OVER (PARTITION BY item_code, warehouse ORDER BY posting_date DESC, name DESC) AS so_far
      FROM m WHERE actual_qty > 0),
h AS (SELECT s.item_code, s.warehouse, on_hand, posting_date, {AS_OF} - posting_date AS days,
             greatest(least(q, on_hand - (so_far - q)), 0) AS held
      FROM s LEFT JOIN i ON i.item_code IS NOT DISTINCT FROM s.item_code AND i.warehouse IS NOT DISTINCT FROM s.warehouse)
SELECT item_code, warehouse, CAST(on_hand AS DECIMAL(18,6)) AS on_hand,
       CAST(COALESCE(SUM(held) FILTER (days <= 30), 0) AS DECIMAL(18,6)) AS days_0_30,
       CAST(COALESCE(SUM(held) FILTER (days BETWEEN 31 AND 60), 0) AS DECIMAL(18,6)) AS days_31_60,
       CAST(COALESCE(SUM(held) FILTER (days BETWEEN 61 AND 90), 0) AS DECIMAL(18,6)) AS days_61_90,
       CAST(COALESCE(SUM(held) FILTER (days > 90), 0) AS DECIMAL(18,6)) AS over_90,
       min(posting_date) FILTER (held > 0) AS oldest
FROM h GROUP BY item_code, warehouse, on_hand
"""

SALES_BY_ITEM_GROUP_SQL = """
WITH RECURSIVE up AS (
  SELECT DISTINCT item_group AS own, item_group AS grp FROM item_master WHERE item_group <> ''
  UNION SELECT own, parent_item_group FROM up JOIN item_group ON name = grp WHERE parent_item_group <> ''),
l AS (SELECT name, company, customer, date_trunc('month', posting_date) AS month, unnest(items) AS x
      FROM sales_invoice WHERE docstatus = 1 AND (is_opening IS NULL OR is_opening = 'No'))
SELECT l.company, CAST(month AS DATE) AS month, up.grp AS item_group, CAST(SUM(COALESCE(x.amount, 0)) AS DECIMAL(18,2)) AS amount,
       count(DISTINCT l.name) AS invoices, count(DISTINCT customer) AS customers
FROM l LEFT JOIN item_master i ON i.name = x.item_code LEFT JOIN up ON up.own = i.item_group GROUP BY ALL
"""

RECEIVABLE_SETTLEMENTS_SQL = """
WITH e AS (
  SELECT company, party AS customer, name, posting_date, creation, COALESCE(debit, 0) - COALESCE(credit, 0) AS v FROM gl_entry
  WHERE NOT is_cancelled AND party_type = 'Customer' AND party <> ''),
s AS (SELECT *, SUM(abs(v)) OVER (PARTITION BY company, customer, v > 0 ORDER BY posting_date, creation, name) AS upto FROM e WHERE v <> 0),
pairs AS (
  SELECT c.company, c.customer, c.name AS charge, c.posting_date AS charge_date, p.name AS settlement, p.posting_date AS settlement_date,
         least(c.upto, p.upto) - greatest(c.upto - c.v, p.upto + p.v) AS amount
  FROM s c JOIN s p ON c.company = p.company AND c.customer = p.customer AND c.upto > p.upto + p.v AND p.upto > c.upto - c.v
  WHERE c.v > 0 AND p.v < 0),
used AS (SELECT charge AS name, SUM(amount) AS amount FROM pairs GROUP BY 1
         UNION ALL SELECT settlement, SUM(amount) FROM pairs GROUP BY 1),
rest AS (SELECT s.*, abs(v) - COALESCE(amount, 0) AS amount FROM s LEFT JOIN used USING (name))
SELECT company, customer, charge, charge_date, settlement, settlement_date, CAST(amount AS DECIMAL(18,2)) AS amount,
       CAST(settlement_date - charge_date AS INTEGER) AS days FROM pairs
UNION ALL SELECT company, customer, name, posting_date, NULL, NULL, amount, NULL FROM rest WHERE v > 0 AND amount > 0
UNION ALL SELECT company, customer, NULL, NULL, name, posting_date, amount, NULL FROM rest WHERE v < 0 AND amount > 0
"""

NAMESAKE_DEBTS_SQL = f"""
WITH c AS (SELECT name, customer_name, lower(trim(regexp_replace(customer_name, '\\s+', ' ', 'g'))) AS k FROM customer_master),
d AS (SELECT c.*, (SELECT count(*) FROM sales_invoice i WHERE i.customer = c.name AND docstatus = 1 AND outstanding_amount > 0
                     AND {AS_OF} > due_date + greatest(COALESCE(custom_grace_days, 0), 0)) AS beyond,
             COALESCE((SELECT SUM(outstanding_amount) FROM sales_invoice i WHERE i.customer = c.name AND docstatus = 1), 0) AS owed
      FROM c WHERE k <> '')
SELECT a.name, any_value(a.customer_name) AS customer_name, count(*) AS namesakes, any_value(a.beyond) AS own_beyond, SUM(b.beyond) AS other_beyond,
       any_value(a.beyond) = 0 AND SUM(b.beyond) > 0 AS escapes, CAST(any_value(a.owed) + SUM(b.owed) AS DECIMAL(18,2)) AS joint_outstanding
FROM d a JOIN d b ON a.k = b.k AND a.name <> b.name GROUP BY a.name
"""

WRITE_REPORT_TABLES_SQL = f"""
SELECT 'periodic_pnl_statement' AS report, CAST(count(*) AS BIGINT) AS row_count FROM ({PERIODIC_PNL_STATEMENT_SQL})
UNION ALL SELECT 'journal_day_book', count(*) FROM ({JOURNAL_DAY_BOOK_SQL})
UNION ALL SELECT 'sales_day_book', count(*) FROM ({SALES_DAY_BOOK_SQL})
UNION ALL SELECT 'purchase_day_book', count(*) FROM ({PURCHASE_DAY_BOOK_SQL})
UNION ALL SELECT 'purchase_broker_register', count(*) FROM ({PURCHASE_BROKER_REGISTER_SQL})
"""


def _load_counts(table: str, deduplicated: bool) -> str:
    extra = (f"""
      + COALESCE((SELECT SUM(c.n - 1) FROM (SELECT name, count(*) AS n FROM {table} WHERE name IS NOT NULL
                                             GROUP BY name) c
                  WHERE c.name IN (SELECT name FROM (SELECT DISTINCT * FROM {table}) WHERE name IS NOT NULL
                                   GROUP BY name HAVING count(*) = 1)), 0)""" if deduplicated else "")
    return f"""
SELECT '{table}' AS table_name, CAST(n AS BIGINT) AS rows_read, CAST(n - q AS BIGINT) AS rows_loaded,
       CAST(q AS BIGINT) AS rows_quarantined
FROM (SELECT count(*) AS n FROM {table}),
     (SELECT (SELECT count(*) FROM {table} WHERE name IS NULL)
      + COALESCE((SELECT SUM(c.n) FROM (SELECT name, count(*) AS n FROM {table} WHERE name IS NOT NULL
                                         GROUP BY name) c
                  WHERE c.name IN (SELECT name FROM (SELECT DISTINCT * FROM {table}) WHERE name IS NOT NULL
                                   GROUP BY name HAVING count(*) > 1)), 0){extra} AS q)"""


_LOADED_TABLES = ("gl_entry", "journal_entry", "ledger_account", "sales_invoice", "purchase_invoice",
                  "delivery_note", "purchase_receipt", "sales_order", "stock_ledger_entry", "item_master",
                  "item_group", "customer_master")

LOAD_AND_VALIDATE_TABLES_SQL = "\nUNION ALL\n".join(
    _load_counts(t, t == "stock_ledger_entry") for t in _LOADED_TABLES)


def by_job() -> dict[str, str]:
    """Reference SQL keyed by the job name in ``ledgerline.jobs``."""
    out = {}
    for key, value in globals().items():
        if key.endswith("_SQL") and isinstance(value, str) and not key.startswith("_"):
            out[key[: -len("_SQL")].lower()] = value
    return out
