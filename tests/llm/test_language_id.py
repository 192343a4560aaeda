from ledgerlake.llm.language_id import document_languages, identify_languages, learn_profiles


def test_held_out_accuracy(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in document_languages(spark, tables).collect()]
    assert len(rows) == len(truth)
    tested = [r for r in rows if r.held_out]
    assert len(tested) > 100
    assert sum(r.lang_pred == truth[r.doc_id] for r in tested) >= 0.98 * len(tested)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    learn = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("sans langue", None)]
    profiles = learn_profiles(spark.createDataFrame(learn, "text string, lang string"))
    assert sorted(profiles) == ["de", "en"]
    texts = [None, "", "12 34 !?", "THE CAT", "der und die", "the dog " * 200_000, "語", "THE CAT"]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "id long, text string, score double")
    found = {r.id: (r.lang_pred, r.score) for r in identify_languages(docs, profiles).collect()}
    assert [found[i] for i in range(3)] == [("und", 0.0)] * 3
    assert found[3][0] == "en" and found[4][0] == "de" and found[5][0] == "en" and found[3] == found[7]
    assert found[6] == ("de", 0.0)  # as far from either: the first by name


def test_without_training_data(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert learn_profiles(empty) == {}
    row, = identify_languages(spark.createDataFrame([("abc",)], "text string"), {}).collect()
    assert (row.lang_pred, row.score) == ("und", 0.0)
