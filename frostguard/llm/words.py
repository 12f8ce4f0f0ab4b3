"""Cut texts into words with built-in functions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other sign as it is."""
    only_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(only_ascii, F.lower(text)).otherwise(translated)


def split_words(text: Column, separators: str) -> Column:
    """The words between runs of separator signs; '' marks a separator at either end, and a NULL text is ''."""
    return F.split(lower_ascii(F.coalesce(text, F.lit(""))), separators)
