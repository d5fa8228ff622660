"""candela: price-bar (OHLCV candle) analytics on Apache Spark.

The library turns a broker's raw candle landing log, its historical-candle
responses, the instrument master and an index constituent list into typed,
de-duplicated candle tables and the analytics built on them: daily summaries,
relative strength, weekly/monthly/quarterly/yearly bars, cross-sectional
reports, intraday bars, data-quality reports and streaming maintenance of
all of these.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the Parquet
scan and share shuffles between operators.  Nothing is collected to the
driver.  ``candela.jobs`` wires the operators to tables stored as
``<data_dir>/<table>.parquet``; ``python -m candela`` runs a job from the
command line.
"""

__version__ = "0.1.0"
