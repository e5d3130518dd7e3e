"""strata: everyday data-engineering jobs as Spark DataFrame functions.

Subpackages:

- ``functions``: column expressions (date repair, labels, units, display text).
- ``operators``: DataFrame-to-DataFrame building blocks (price reports, case
  reconciliation, star schema, payload flattening, load audits).
- ``sources``: readers and writers (CSV, Parquet/ORC, JDBC, HTTP fetches,
  catalog tables and partition maintenance).
- ``streaming``: the quote feed as Structured Streaming queries.
- ``plans``: end-to-end jobs that read tables from a folder and return results.
- ``cli``: one sub-command per pipeline (``python -m strata --help``).
"""

__version__ = "0.1.0"
