"""Retail customer analytics on Spark.

Cleans invoice lines, derives recency / frequency / monetary (RFM) features per
customer, segments customers with k-means, predicts future spend with a random
forest, and keeps those results current with bootstrap, daily and weekly jobs.
Everything runs as DataFrame, MLlib and Structured Streaming work.
"""

__version__ = "0.1.0"
