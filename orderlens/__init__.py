"""orderlens: retail order analytics on Apache Spark.

Cleans landed order rows, joins them to the customer and product dimensions, and
produces revenue and conversion KPIs, rankings, RFM customer segments, trend
forecasts, data-quality reports, streaming roll-ups and reproducible test tables.
Every job is a lazy DataFrame (or Spark SQL) plan built from built-in expressions.
"""

__version__ = "0.1.0"
