"""The classifiers learn from every labelled document, not only from those they start from."""

import pytest

from shopkeep.llm.labelled import held_out
from shopkeep.llm.quality_model import score_quality, train_quality
from shopkeep.llm.toxicity import score_toxicity, train_toxicity


@pytest.mark.parametrize("train, score, column, label", [(train_toxicity, score_toxicity, "toxicity", "toxic"),
                                                         (train_quality, score_quality, "quality_score", "quality")])
def test_words_missing_from_the_first_documents_are_learnt(spark, train, score, column, label):
    """Made-up rows: one of fifty words tells the label apart, and five documents cannot hold them all."""
    rows = [(i, f"marker{i % 50} and some plain words", "en", i % 50 % 2) for i in range(4000)]
    docs = spark.createDataFrame([row[:3] for row in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(row[0], row[3]) for row in rows], f"doc_id long, {label} int")
    scored = score(docs, train(docs, labels, 5)).join(labels, "doc_id").where(held_out(docs.doc_id)).collect()
    assert sum((row[column] >= 0.5) == bool(row[label]) for row in scored) > 0.95 * len(scored)
