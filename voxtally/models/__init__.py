"""Sentiment models and the Spark estimators used by the analysis jobs."""
