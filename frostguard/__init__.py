"""Fridge failure prediction on Spark.

The package turns raw fridge sensor readings into cleaned, split training
rows, fits category vocabularies and a random-forest failure classifier with
Spark ML, keeps a table of training runs, and scores new readings in batch
or as a stream.  Every job is a DataFrame plan: nothing is collected to the
driver except fitted models, vocabularies and single aggregate rows.
"""

from frostguard.config import FOREST, SPLIT, ForestSettings, SplitSettings

__all__ = ["FOREST", "SPLIT", "ForestSettings", "SplitSettings"]
