"""What the toxicity model learns from a text must not depend on the texts around it."""

import numpy as np
import pytest

from shopkeep.llm import toxicity
from shopkeep.llm.toxicity import ConvolutionalClassifier, hashed_words


def test_a_text_has_the_same_value_alone_among_others_and_when_scored():
    model = ConvolutionalClassifier.untrained()
    texts = [b"", b"one", b"two words", b"a longer text with more words than filters are wide", b"", b"the end"]
    docs = [hashed_words(text).reshape(-1, toxicity.PARTS) for text in texts]
    together, _ = model._pooled(*toxicity._joined(docs))
    for doc, value in zip(docs, together):
        assert model._pooled(*toxicity._joined([doc]))[0][0] == pytest.approx(value, abs=1e-6)
    scores = 1 / (1 + np.exp(-(together @ model.output + model.offset[0])))
    assert model.score(texts) == pytest.approx(scores, abs=1e-6)


def test_thresholds_follow_from_rows_that_trained_nothing(spark, monkeypatch):
    """Made-up rows: the words tell the label apart."""
    rows = [(i, "vile awful words" if i % 3 == 0 else "kind and plain words", "en", i % 3 == 0) for i in range(400)]
    docs = spark.createDataFrame([row[:3] for row in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(toxic)) for i, _, _, toxic in rows], "doc_id long, toxic int")
    used = {}
    monkeypatch.setattr(ConvolutionalClassifier, "fit", lambda self, docs, marks, fit=ConvolutionalClassifier.fit: used.update(fit=len(docs)) or fit(self, docs, marks))
    monkeypatch.setattr(ConvolutionalClassifier, "calibrate",
                        lambda self, scores, marks, names, own=ConvolutionalClassifier.calibrate: used.update(own=len(scores)) or own(self, scores, marks, names))
    model = toxicity.train_toxicity(docs, labels)
    n_rows = labels.where(~toxicity.held_out(labels.doc_id)).count()
    assert used["fit"] + used["own"] == n_rows and 0 < used["own"] < n_rows / 5
    got = toxicity.score_toxicity(docs, model).join(labels.withColumnRenamed("toxic", "label"), "doc_id").collect()
    assert all(r.toxic == bool(r.label) for r in got)
