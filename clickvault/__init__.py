"""clickvault: a clickstream lakehouse built from plain Spark jobs over Parquet.

Raw JSON click events land in an append-only bronze table, are cleaned,
enriched with masked user attributes and deduplicated into silver, and are
aggregated into daily user and product gold tables.  Around that the library
masks personal data, checks named data-quality rules, backs tables up and
restores them, and keeps versioned snapshots of the user dimension.

Subpackages:

* ``functions``  column expressions: text typing, masks, money arithmetic
* ``sources``    table readers, landing-zone ingestion, JSON and Parquet sinks
* ``operators``  reusable transforms: rules, dedup, joins, layout, backup, versions
* ``plans``      the silver and gold builds, reports and the job entry points
* ``streaming``  Structured Streaming forms of ingestion, silver and gold
"""

__version__ = "0.1.0"
