"""shelfwise: a Spark-native sales warehouse.

Turns delivered retail sales feeds into a checked star schema:

* ``functions``  - column expressions (strict parsing of feed text, calendar parts)
* ``operators``  - reusable DataFrame operators (cleaning, profiling, keys,
  dimensional joins, incremental maintenance, data checks, sketches, graphs)
* ``sources``    - readers and writers (CSV feeds, Parquet tables, staged publish)
* ``plans``      - the warehouse models, reports, ingest and build jobs
* ``streaming``  - Structured Streaming ingest of arriving feed files

Every job is a lazy DataFrame plan; only one-row results, check reports and
small control lists reach the Spark driver.
"""

__version__ = "0.1.0"
