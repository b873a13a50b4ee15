import random

from corpus_pipeline import STAGES, run
from petledger.llm.simhash import keep_one_each


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    rng = random.Random(12)
    prose = lambda n: " ".join(f"w{rng.randrange(10**5)}" for _ in range(n))
    clean = {i: prose(200) for i in range(12)}
    rows = [(i, t, "en", "s", 1, 7) for i, t in clean.items()]
    rows += [(50, clean[3], "en", "s", 1, 7), (51, "few words", "en", "s", 1, 7), (52, None, None, None, None, None), rows[4], (None, clean[5], "en", "s", 1, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, failures long")
    for name, stage in STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, "")
        assert docs.columns == columns, name
    left = docs.collect()
    assert sorted(r["doc_id"] for r in left if r["doc_id"] is not None) == list(clean)
    assert all(r["text"] == clean[r["doc_id"]] for r in left if r["doc_id"] is not None)


def test_run_packs_what_is_left(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(100))
    spark.createDataFrame([(1, text), (2, text), (3, "short")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {r["doc_id"] for r in run(spark, str(tmp_path)).collect()} == {1}


def test_rows_without_a_key_stay(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c"), (2, "a b c")], "doc_id long, text string")
    assert sorted(str(r["doc_id"]) for r in keep_one_each(docs).collect()) == ["1", "None"]
