"""Spark jobs for a membership gym business.

Validated ingest of raw batches, referential maintenance across related
tables, derived state (visit counts, stock levels, audit records, taxed order
totals), invoices and reports, all as DataFrame plans that Catalyst optimises
and that scale out with the data.
"""

__version__ = "0.1.0"
