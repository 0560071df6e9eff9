"""cargaflow: shipment-ledger and stock-upsert jobs on Spark DataFrames.

Sub-packages:

* ``functions``  column expressions (string cleaning, digit tests, dates, quantities)
* ``sources``    table, file, workbook, HTML-page and fetch sources
* ``operators``  DataFrame -> DataFrame business operators
* ``plans``      end-to-end jobs over a folder of tables, one per published query
* ``streaming``  Structured Streaming jobs over arriving files
* ``sinks``      versioned snapshots, workbook export and append-only tables
"""

__version__ = "0.1.0"
