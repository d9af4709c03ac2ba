"""basketry: purchase-line analytics on Apache Spark.

A library of composable DataFrame operators for shop purchase lines: reading
landed CSV drops, typing and validating them, cleaning (missing values,
z-score outliers, optional de-duplication), enrichment with line amounts,
sales and cohort reports, spend segmentation, loading into a stored table and
incremental ingest with Structured Streaming, and data-quality reports.

Subpackages:

* ``functions``  - Column expressions (text parsing, calendar periods).
* ``sources``    - readers and writers (Parquet tables, landed CSV files, JDBC).
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``plans``      - the monthly batch job, the report set and named queries.
* ``streaming``  - checkpointed incremental ingest and running aggregates.

Run ``python -m basketry --help`` for the command line (monthly run, ingest,
named queries).
"""

__version__ = "0.1.0"
