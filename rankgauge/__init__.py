"""Evaluate search and ranking systems on Spark.

A *run* is the full output of one system, a *ranking* is its result list for one topic, and *qrels*
are human relevance judgments. The library loads and repairs runs, scores them against the
judgments, measures correlation between metrics and tests systems for significant differences.
"""

__version__ = "0.1.0"
