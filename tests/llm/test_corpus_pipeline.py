"""The stages of the corpus pipeline on a small table with odd rows, made up for the test."""

import corpus_pipeline
from chaffsieve.session import path_exists, stored, stored_alone

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_effect(spark, tmp_path):
    def text(seed, words=40):
        return " ".join(f"the{chr(97 + (seed * 7 + i) % 26)}{chr(97 + (seed + i * i) % 26)}ing" for i in range(words))

    rows = [(i, text(i), "en", f"s{i % 3}", 1) for i in range(60)]
    rows += [(200, text(3) + " more", "en", "s1", 1), (201, None, "en", "s1", None), (202, "12 34", None, None, 5)]
    passage = " ".join(f"question{chr(97 + i)}" for i in range(20))
    rows += [(300, f"{passage} and so on", "en", "s2", 9), (59, text(59), "en", "s2", 1)]
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    left = []
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stored(stage(spark, docs, str(tmp_path)), "pipeline-test")
        if name != "sharding":
            assert docs.columns == columns
        left.append(sorted({r.doc_id for r in docs.select("doc_id").collect()}))
    assert set(left[0]) == {*range(60), 200, 300}
    assert 200 not in left[1] and 300 in left[1]
    assert left[2] == [i for i in left[1] if i != 300]
    assert left[3] == left[4] and set(left[3]) <= set(left[2])
    assert {"shard", "slot", "size"} <= set(docs.columns)


def test_pipeline_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_texts_stay_when_no_language_can_be_learnt(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words here", None, "s", 1), (2, "12 34", None, "s", 1), (3, None, None, "s", 1)], SCHEMA)
    kept = corpus_pipeline.identify_language(spark, docs, str(tmp_path))
    assert [(r.doc_id, r.lang) for r in kept.collect()] == [(1, None)]


def test_missing_languages_are_predicted(spark, tmp_path):
    rows = [(i, f"the thing with this {w}", "en", "s", 1) for i, w in enumerate(("other", "weather", "north"))]
    rows += [(10 + i, f"это слово и другое {w}", "ru", "s", 1) for i, w in enumerate(("дело", "письмо", "утро"))]
    rows += [(20, "the weather with this thing", None, "s", 1), (21, "другое слово и письмо", None, "s", 1), (22, "the other", "ru", "s", 1)]
    kept = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert {r.doc_id: r.lang for r in kept.collect() if r.doc_id >= 20} == {20: "en", 21: "ru", 22: "ru"}


def test_only_the_newest_corpus_is_kept(spark, tmp_path, monkeypatch):
    made = []

    def noted(*args):
        made.append(stored_alone(*args))
        return made[-1]

    monkeypatch.setattr(corpus_pipeline, "stored_alone", noted)
    rows = [(i, " ".join(f"word{chr(97 + (i * 5 + k) % 26)}{chr(97 + k)}" for k in range(20)), "en", "s", 1) for i in range(30)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "nothing of this")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
    assert [path_exists(spark, t._chaffsieve_folder) for t in made] == [False, False, False, True]
