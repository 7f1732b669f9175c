"""lakeshore: warehouse pipelines and batch search as composable Spark jobs.

The package is organised by layer:

* ``functions``  - column expressions (time labels, distances, scores, text terms, vectors)
* ``sources``    - readers for staged CSV lines, CSV files, JSON payloads and stored tables
* ``operators``  - DataFrame -> DataFrame building blocks (reports, audits, sessions,
  history snapshots, prices, text index, vector search, file loads)
* ``plans``      - end-to-end jobs that compose operators over a folder of tables
* ``streaming``  - Structured Streaming versions of the incremental jobs
* ``tables``     - a small catalog-backed table store with atomic replace and append
"""

__version__ = "0.1.0"
