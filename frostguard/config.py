"""Column roles and default settings shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

# Categorical columns whose values are trimmed and encoded with vocabularies.
CATEGORY_COLUMNS: tuple[str, ...] = ("temp_condition", "type", "label")

# The only feature the failure forest reads by default.
DEFAULT_FEATURES: tuple[str, ...] = ("fridge_temperature_log",)

# Reading time text layout, two-digit fields and a four-digit year.
TIME_FORMAT = "MM/dd/yyyy HH:mm:ss"


@dataclass(frozen=True)
class SplitSettings:
    """Keyed train/test split: a row is train when its hash bucket < weight * buckets."""

    seed: int = 42
    train_weight: float = 0.8
    buckets: int = 10000

    @property
    def train_buckets(self) -> int:
        return int(round(self.train_weight * self.buckets))


@dataclass(frozen=True)
class ForestSettings:
    """Random forest settings; anything not listed keeps Spark's default."""

    num_trees: int = 100
    max_depth: int = 2
    seed: int = 42
    max_bins: int = 32
    impurity: str = "gini"


SPLIT = SplitSettings()
FOREST = ForestSettings()
