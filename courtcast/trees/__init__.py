"""Histogram-based decision trees, with Spark aggregating the histograms of many trees in a single pass."""
