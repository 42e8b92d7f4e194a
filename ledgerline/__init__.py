"""ledgerline: accounting reports and document controls as Spark DataFrame jobs.

Reports (profit and loss, day books, broker register) and document controls
(overdue gates, credit checks, payment terms) are lazy ``DataFrame`` functions over
a bundle of typed tables (``ledgerline.sources.Books``).
"""

__version__ = "0.1.0"
