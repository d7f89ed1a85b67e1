"""The corpus pipeline over made-up documents with copies and odd rows."""

from collections import Counter

from corpus_pipeline import STAGES, run
from rivulet.llm.tables import stored
from tests.llm.rows import SCHEMA, corpus, words
from tests.llm.test_near_duplicates import brute_force


def test_each_stage_works_on_what_the_last_one_kept(spark):
    docs, kept = spark.createDataFrame(corpus(), SCHEMA), {}
    kept["documents"] = docs.collect()
    for name, stage in STAGES[:-1]:
        done = stored(stage(spark, docs, ""), "stage")
        assert done.columns == docs.columns
        before, after = Counter(map(str, docs.collect())), Counter(map(str, done.collect()))
        assert after and (set(after) <= set(before) if name == "source mixing" else after <= before)
        docs, kept[name] = done, done.collect()

    assert all(len(words(r["text"])) >= 10 for r in kept["quality rules"])
    lowest = brute_force([tuple(r) for r in kept["language ID"]], 5, 80)
    of_groups = Counter(lowest[r["doc_id"]] for r in kept["near duplicates"] if r["doc_id"] is not None)
    assert of_groups == Counter(set(lowest.values()))
    sequences = STAGES[-1][1](spark, docs, "").collect()
    assert {r["doc_id"] for r in sequences} == {r["doc_id"] for r in kept["source mixing"]}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).collect() == []
