"""retentio: customer-value analytics on Spark DataFrames.

The library turns raw retail invoice lines into clean transactions, point-in-time
customer features, acquisition cohorts, fitted purchase / spend / inactivity
models, lifetime-value forecasts with intervals, action segments and campaign
plans, and then backtests and monitors those results.

Layout:

* ``retentio.sources``   - reading extracts and saved tables, writing results.
* ``retentio.functions`` - column-level helpers (rounding, text, special functions,
  distributed ranking and quantiles).
* ``retentio.operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``retentio.plans``     - whole jobs of ``(spark, data_dir, **options)`` that read
  the standard tables of a data folder and return a result DataFrame.
* ``retentio.streaming`` - incremental (Structured Streaming) versions of the
  validation and running-totals jobs.
"""

__version__ = "0.1.0"
