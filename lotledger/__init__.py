"""lotledger: Spark jobs that turn captured antibody catalogue sources into
clean sample tables, validation and citation tables, price lists and a
per-lot usage report.

Subpackages:
  sources    - declared-schema readers and writers for capture and stage tables
  functions  - Column-level helpers (text rules, integer and number parsing)
  operators  - DataFrame -> DataFrame steps (normalisers, extractors, aggregates)
  plans      - end-to-end jobs taking (spark, data_dir)
  streaming  - Structured Streaming variants of the ingest jobs
"""

__version__ = "0.1.0"
