"""Gradient-boosted trees on Spark. Entry points: ``training.train`` and ``tuning.grid_search``."""
