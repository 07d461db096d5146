"""Inventory and sales analytics on Spark DataFrames.

The library turns the raw extracts of a manufacturer's ERP (parts, stock,
stock movements, work orders, invoices, sales orders and customers) into
stock-health, planning and sales reports.  Every report is a lazy DataFrame
built from built-in Spark operators, so Catalyst prunes columns, pushes
filters into the scans and plans the shuffles.

Layout:

* ``sources``   - declared table schemas, checked loading, JDBC snapshots,
                  JSON sinks.
* ``functions`` - Column expressions: divisions, calendar periods, stock flags.
* ``operators`` - reusable DataFrame operators (de-duplication, current
                  version of a change extract, top-k, sketches, smoothing).
* ``plans``     - the reports, grouped by subject.
* ``streaming`` - Structured Streaming jobs over the movement, invoice and
                  work-order extracts.
* ``reports``   - one function per report that reads a folder of tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
