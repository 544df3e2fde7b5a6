"""The corpus pipeline on odd rows, stage by stage. Texts and credentials are made up for the test."""

import random

import corpus_pipeline


def test_stages_in_order_keep_clean_documents(spark, tmp_path):
    rng = random.Random(4)
    syllables = "tal mi san ke pod ru ves lo".split()
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 7)))
    texts = [" ".join(word() for _ in range(rng.randint(30, 90))) for _ in range(120)]
    key = "".join(rng.choices("0123456789abcdef", k=40))
    texts[3] += f' token = "{key}"'
    texts[4] += ' token = "' + "".join(rng.choices("0123456789abcdef", k=40)) + '"'
    rows = [(i, t, "xx", f"s{i % 3}" if i else None, len(t)) for i, t in enumerate(texts)]
    rows += [
        (200, texts[7].replace(" ", "\n"), "xx", "s1", 0), (201, texts[8] + " more", None, "s1", 0),
        (202, None, None, None, None), (203, "", "xx", "s1", 0), (204, "1 2 3", "xx", "s1", 5), rows[9], rows[9],
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == columns, name
    kept = {r.doc_id: r for r in docs.collect()}
    assert docs.count() == len(kept) and set(kept) == set(range(120))
    assert kept[3].text == texts[3].replace(key, "[secret]") and kept[3].n_chars == len(kept[3].text) and kept[5].text == texts[5]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept)


def test_shared_and_missing_ids_lose_no_clean_document(spark, tmp_path):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("tal mi san ke pod ru ves lo".split(), k=rng.randint(1, 7)))
    texts = [" ".join(word() for _ in range(60)) for _ in range(40)]
    foreign = " ".join("zzqx wvvk jjhq".split() * 20)
    rows = [(i // 2 if i < 20 else None, t) for i, t in enumerate(texts)]
    rows += [(0, texts[5] + " more"), (None, texts[25] + " more"), (3, foreign), (None, foreign)]  # near copies and an unknown language
    docs = spark.createDataFrame([(i, t, "xx" if t != foreign else None, "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    kept = [r.text.removesuffix(" more") for r in docs.collect()]
    assert sorted(kept) == sorted(texts)


def test_an_empty_table_goes_through(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
