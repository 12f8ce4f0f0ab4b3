"""Helpers to work through batches of text in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Characters and texts worked on at once in a task.
SLICE_CHARS, SLICE_TEXTS = 2_000_000, 2_000
#: The same where the arrays made from a text are many times its size.
PART_CHARS, PART_TEXTS = 500_000, 500


def _runs(lengths: list[int], chars: int, most: int) -> Iterator[tuple[int, int]]:
    start = held = 0
    for i, length in enumerate(lengths):
        if (held and held + length > chars) or i - start == most:
            yield start, i
            start, held = i, 0
        held += length
    if start < len(lengths):
        yield start, len(lengths)


def slices(texts: list[str], chars: int = SLICE_CHARS, most: int = SLICE_TEXTS) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of texts of at most ``most`` texts and about ``chars`` characters; a longer text is a run of its own."""
    return _runs(list(map(len, texts)), chars, most)


def text_slices(column: pa.Array, chars: int = PART_CHARS, most: int = PART_TEXTS) -> Iterator[tuple[int, int, list[str]]]:
    """Cut a column without NULLs as ``slices`` does: start, end and texts of each run.

    Only one run at a time is held as Python strings.
    """
    for a, b in _runs(pc.utf8_length(column).to_pylist(), chars, most):
        yield a, b, column.slice(a, b - a).to_pylist()
