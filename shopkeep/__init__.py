"""shopkeep: retail data preparation and sales analytics on Apache Spark.

The package turns a shop's raw deliveries (invoice lines, order exports, CSV,
JSON and PDF files from a landing folder, measure rows and metadata documents)
into clean, typed tables and sales figures.  Every job is a plain
``DataFrame -> DataFrame`` transformation or a Spark job built from them, so
Catalyst plans the scans, shuffles and aggregates.

Sub-packages:

* ``functions``  column expressions (date parsing, text cleaning, figures)
* ``sources``    readers for tables, landed CSV/JSON/PDF text and listings
* ``sinks``      publishing and table loads
* ``operators``  reusable distributed operators (dedupe, profiles, ranks,
                 components, co-occurrence, merges)
* ``plans``      the end-to-end jobs, each taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming versions of the invoice and review jobs
"""

__version__ = "0.1.0"
