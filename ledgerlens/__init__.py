"""ledgerlens: Spark jobs for marketplace payout analytics.

The package profiles and enriches payout records, builds zero-filled daily
series, tracks each platform's adoption lifecycle, reports monthly growth,
forecasts many series in parallel and projects future volume by resampling
historical curves.  Every operator takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"
