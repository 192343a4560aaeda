import os
import random

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of public vocabularies")
def test_stages_narrow_the_documents_and_keep_their_columns(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        left = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns, name
        assert len(left) == len(set(left)) and set(left) <= ids, name
        ids = set(left)
    assert len(ids) > 100
    encoded = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in encoded.where("round_trip").select("doc_id").collect()} == ids


def test_near_copies_leave_one_whole_document(spark, tmp_path):
    rng = random.Random(8)
    sentence = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 9))) for _ in range(12)).capitalize() + ". "
    body = [sentence() for _ in range(15)]
    copies = ["".join([*body[:i], sentence(), *body[i + 1 :]]) for i in range(2, 14, 2)]  # another sentence changed in each
    clean = ["".join(sentence() for _ in range(15)) for _ in range(6)]
    kept = spark.createDataFrame([*enumerate(copies + clean), (20, None), (21, "")], "doc_id long, text string")
    for stage in (corpus_pipeline.drop_shared_passages, corpus_pipeline.keep_one_of_each_class):
        kept = stage(spark, kept, str(tmp_path))
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert [texts[i] for i in texts if i < 6] in [[c] for c in copies]
    assert [texts[i] for i in range(6, 12)] == clean
