"""snapfold: daily snapshot histories and market tick pipelines on Spark.

The package turns three kinds of landed data into analysis tables:

* daily video-channel snapshots, deduplicated and folded into a cumulative
  per-title history (one row per title per run, with a growing stats list);
* minute quote pages, parsed into index ticks under a trading calendar and
  delivered to files, object stores and JDBC tables;
* option-chain capture listings, planned and audited per weekly expiry.

Layout:

* ``functions``  - ``Column`` builders (title rules, durations, quote text,
  dates, tags).
* ``sources``    - table and file readers with explicit schemas.
* ``operators``  - ``DataFrame -> DataFrame`` transformations.
* ``sinks``      - writers (CSV, partitioned Parquet, JDBC, warehouse).
* ``plans``      - end-to-end jobs that read tables, run operators and write.
* ``streaming``  - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
