"""shelfline: Spark jobs that turn raw game-catalogue exports into clean, typed tables.

The package is organised by the kind of work:

* ``functions``  – column expressions (missing tokens, prices, reviews, dates, lists, keys).
* ``sources``    – readers for the raw tables, CSV files and line-table inboxes.
* ``operators``  – DataFrame-in / DataFrame-out jobs: cleaning, quality, listing state, history,
  analytics, sketches, graph and rule mining.
* ``sinks``      – safe table replacement, partitioned history writes and database array text.
* ``plans``      – end-to-end jobs (the cleaning ETL, incremental loads) and named queries.
* ``streaming``  – Structured Streaming versions of the ingest jobs.
"""

from shelfline.errors import EtlError, ExtractionError, LoadError, TransformationError

__all__ = ["EtlError", "ExtractionError", "LoadError", "TransformationError"]
