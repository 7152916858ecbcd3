"""Spark-native analytics for daily exchange quote files.

The package turns raw fixed-width quote records, delimited bar files, ZIP
archives and arbitrary price tables into typed DataFrames, computes per-ticker
returns and liquidity, screens and ranks tickers, compares periods, maintains
watchlists, and renders ranking reports that a caller-supplied text model can
summarise.  Every operator is a plain ``DataFrame -> DataFrame`` function, so
Catalyst sees one declarative plan per job.
"""

__version__ = "0.1.0"
