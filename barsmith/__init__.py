"""barsmith: market time-series analytics and forecasting as Spark DataFrame jobs.

Every job takes and returns DataFrames keyed by ``symbol`` (plus a time column),
so one plan serves one instrument or thousands of them.  Sub-packages:

* ``sources``    - readers, cleaners and writers for the raw market tables
* ``functions``  - column expressions (text parsing, calendar fields) and
                   vectorised statistical distributions
* ``operators``  - reusable DataFrame -> DataFrame operators (windows,
                   indicators, aggregates, tests, splits, models)
* ``plans``      - the named jobs, each a function ``(spark, base_dir)``
* ``streaming``  - Structured Streaming jobs over the tick feed
"""

__version__ = "0.1.0"
