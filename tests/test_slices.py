"""Documents are parsed a few at a time, however many Spark hands over at once."""

import pandas as pd
from shopkeep.sources.slices import document_slices


def test_slices_keep_every_text_in_order():
    texts = ["aaa", None, "bb", "ccccccc", "", "d"]
    batches = [pd.Series(texts), pd.Series([], dtype=object), pd.Series(["e"])]
    assert [list(part) for part in document_slices(iter(batches), 5)] == [
        ["aaa", None, "bb"], ["ccccccc"], ["", "d"], [], ["e"]]
