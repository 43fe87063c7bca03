"""Business reporting on Spark.

Turns ledger, sales, subscription-revenue, timesheet and recruiting tables into
income statements, budgets, bookings and retention metrics, scorecards, a
timesheet star schema and project roll-ups.  Everything is expressed with the
DataFrame API so Catalyst plans the joins, aggregates and windows.

Layout:

* ``sources``   - table loading with declared schemas, CSV import/export, publishing
* ``functions`` - Column-level helpers (fiscal calendar, flags, labels, keys)
* ``operators`` - reusable DataFrame operators (periods, allocation, lookups, reshaping)
* ``plans``     - the reporting jobs, one module per business area
* ``streaming`` - Structured Streaming ingest and running totals
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
