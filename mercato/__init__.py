"""mercato: marketplace analytics, validation and change propagation as Spark jobs.

Subpackages:

* ``sources``   typed scans of the raw feeds and versioned table snapshots
* ``functions`` column helpers (text-key matching, money, dates)
* ``operators`` reusable DataFrame operators (first row per key, pricing, stock allocation, tree walks)
* ``plans``     the reports, audits, ingest and integrity jobs, each a function of (spark, root)
* ``streaming`` Structured Streaming ingest of order lines
"""

__version__ = "0.1.0"
