"""valuescope: company fundamentals and value-stock screening on Spark.

The package turns raw downloads (a ticker list, one fundamentals JSON document
per ticker and download, daily price rows and raw price responses) into a wide
fundamentals table, a line-item table and composable value screens.  Every
step is a DataFrame transformation over all symbols at once.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
