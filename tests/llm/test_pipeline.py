"""The whole pipeline over small made-up tables; credentials and insults are invented."""

import numpy as np

import corpus_pipeline


def test_each_decision_takes_effect(spark, tmp_path):
    rng = np.random.default_rng(1)
    text = lambda n=40: " ".join("".join(rng.choice(list("abdegiklmnorstu"), 6)) for _ in range(n))
    item = text(20)
    docs = [(i, text() + (" Grblx" + text(1) if i % 3 == 0 else ""), "en", "s", 5) for i in range(300)]
    labels = [(i, 1, int(i % 3 == 0)) for i in range(300)]
    copied, secret = docs[1][1], "token=abcdef123"
    docs += [(900, copied, "en", "s", 5), (901, item, "en", "s", 5), (902, f"{text()} {secret}", "en", "s", 5), (903, None, None, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = {i for i in range(300) if i % 3}
    assert len(clean - set(out)) <= 3 and len(set(out) - clean - {902, 903}) <= 3
    assert not {900, 901} & set(out)
    assert secret not in out[902].text and out[902].n_chars == len(out[902].text)
    assert out[903].n_tokens == 0 and out[1].n_tokens * 4 == len(out[1].token_ids)


def test_decisions_hold_for_rows_whose_ids_are_missing_or_shared(spark, tmp_path):
    rng = np.random.default_rng(2)
    text = lambda n=40: " ".join("".join(rng.choice(list("abdegiklmnorstu"), 6)) for _ in range(n))
    a, b, c, d, e, item, plain = text(), text(), text(), text(), text(), text(20), text()
    secret = f"{text()} token=abcdef123"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def kept(stage, rows):
        docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, n_chars long").repartition(3)
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        return sorted(((r.doc_id, r.text, r.n_chars) for r in out.collect()), key=str)

    def rows(*found):
        return sorted(((i, t, 5) for i, t in found), key=str)

    copies = [(None, a), (None, a), (7, a), (8, a), (5, b), (5, b), (2, c), (6, c), (6, d), (None, e), (None, e)]
    assert kept(corpus_pipeline.drop_near_duplicates, copies) == rows((7, a), (5, b), (2, c), (6, d), (None, e))
    assert kept(corpus_pipeline.drop_contaminated, [(None, item), (None, a), (8, item), (8, b)]) == rows((None, a), (8, b))
    masked = secret.replace("token=abcdef123", "[SECRET]")
    got = kept(corpus_pipeline.mask_secrets, [(None, secret), (9, secret), (9, plain), (None, a)])
    assert got == sorted([(None, masked, len(masked)), (9, masked, len(masked)), (9, plain, 5), (None, a, 5)], key=str)


def test_nothing_goes_without_a_model_and_other_columns_stay(spark, tmp_path):
    """Labels of a single class teach nothing; empty tables and columns named like the stages' own are no trouble."""
    spark.createDataFrame([(i, 1, 1) for i in range(6)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "seven words that are not in there")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    schema = "doc_id long, text string, n_chars long, row string, toxicity string, toxic_spans string, secret_row int"
    rows = [(i, f"document {i} about {i * 7} and {i * i + 5} others", 1, "a", "b", "c", i) for i in range(20)]
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns and sorted(map(tuple, out.collect())) == rows
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_long_texts_are_learned_from_if_there_are_no_others(spark):
    from tabfit.llm import toxic_spans

    texts = [(i, ("grblx " if i % 2 else "") + f"word{i % 7} plain " * 2000) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    field = toxic_spans.fit(docs, spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int"))
    assert field.learned
    score = {r.doc_id: r.score for r in toxic_spans.tag(docs, field).collect()}
    assert min(score[i] for i in range(1, 60, 2)) > 0.5 > max(score[i] for i in range(0, 60, 2))
