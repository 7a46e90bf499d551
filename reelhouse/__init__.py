"""reelhouse: a Spark engine that turns film-catalogue dumps into an analysis-ready warehouse.

It cleans tab-separated dumps, joins them into a wide credit-grain fact table,
publishes and partitions it by year, stages years into a warehouse one run at a
time, and computes the tables behind a dashboard (profiles, histograms, box
plots, trends, shares, correlations and word clouds). Every step is a
DataFrame job that runs on Spark.
"""

__version__ = "0.1.0"
