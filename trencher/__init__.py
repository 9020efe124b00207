"""Dining operations analytics on Spark.

Reports, interval logic, listings, data-quality checks and batch changes over
a dining chain's bookings, tables, menus, orders, invoices and customers, all
expressed as DataFrame jobs that Catalyst plans and the cluster runs.
"""

__version__ = "0.1.0"
