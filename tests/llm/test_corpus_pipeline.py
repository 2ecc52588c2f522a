"""All stages of the corpus pipeline over made-up rows, in order."""

import random

from corpus_pipeline import COLUMNS, STAGES, run

NOTICE = "All rights reserved by Example Ltd, any year"


def _documents():
    draw = random.Random(11)
    words = ["".join(draw.choice("abcdefghijklmnoprstuvw") for _ in range(draw.randrange(3, 9))) for _ in range(4000)]
    prose = lambda: "\n".join(" ".join(draw.sample(words, 12)) + "." for _ in range(12))
    texts = {i: prose() for i in range(30)}
    item = " ".join(draw.sample(words, 40))
    for i in (3, 4, 5):
        texts[i] += f"\n{NOTICE}"
    texts |= {40: texts[7], 42: texts[8].title()}  # two copies, one in other letters
    texts |= {50: "too short", 51: None, 52: "", 53: "again and again " * 60}  # nothing that a model should learn
    texts[60] = f"{prose()}\n{item}\n{prose()}"  # repeats a test item
    return texts, item


def test_each_stage_removes_what_it_should_and_nothing_else(spark, tmp_path):
    texts, item = _documents()
    rows = [(i, text, None if i % 10 == 0 else "en", f"s{i % 3}" if i % 7 else None, len(text or "")) for i, text in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage{number}"))
        docs = spark.read.parquet(str(tmp_path / f"stage{number}"))
        assert docs.columns[:len(COLUMNS)] == COLUMNS
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    good = set(texts) - {50, 51, 52, 53}
    assert kept["quality rules"] == {i: texts[i] for i in good}
    assert set(kept["line dedup"]) == good
    assert [i for i, text in kept["line dedup"].items() if NOTICE in text] == [5]
    unique = kept["near duplicates"].keys()
    assert len(unique & {7, 40}) == 1 and len(unique & {8, 42}) == 1 and unique >= good - {7, 40, 8, 42}
    assert kept["decontamination"].keys() == unique - {60}
    assert kept["mixing"] and kept["mixing"].items() <= kept["decontamination"].items()


def test_no_documents_give_no_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert run(spark, str(tmp_path)).collect() == []
