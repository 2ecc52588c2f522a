"""Whole documents, a few at a time.

Spark hands Python up to 10,000 rows at once.  A parsed document takes many
times the memory of its text, so parsing a whole batch before returning any of
it would need memory by the size of a delivery.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

#: Characters parsed at a time, unless a single document has more.
SLICE_CHARS = 1 << 20


def document_slices(batches: Iterator[pd.Series], most: int = SLICE_CHARS) -> Iterator[pd.Series]:
    """The texts of ``batches`` in their order, in slices of up to ``most`` characters or one document."""
    for texts in batches:
        start = held = 0
        for at, text in enumerate(texts):
            size = len(text) if isinstance(text, str) else 0
            if at > start and held + size > most:
                yield texts.iloc[start:at]
                start, held = at, 0
            held += size
        yield texts.iloc[start:]
