"""The corpus pipeline from documents to packed sequences, on odd rows as well."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark):
    # Made-up texts: a near copy, an address, nulls and repeated rows.
    words = [f"word{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:99])), (3, "write to anna@mail.example now please"), (4, None), (5, "123"), (6, "a text of its own"), (6, "a text of its own"), (None, "no id here")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x") for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, _times string")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "_times"]
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert kept.keys() == {None, 1, 3, 6} and docs.count() == 4
    assert kept[3] == "write to [EMAIL] now please"


def test_unlabelled_documents_stay(spark):
    rows = [(1, "a text of its own", None), (2, None, None), (3, "123 -", None), (None, "été", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["text"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {"a text of its own", "été"}


def test_run_and_empty_documents(spark, small, tmp_path):
    packed = corpus_pipeline.run(spark, small)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    spark.read.parquet(f"{small}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_no_row_is_lost_to_another_that_shares_its_id(spark):
    # Made-up texts: one id on several texts, null ids, and columns named like the stages' own.
    names = ["_dropped", "_times", "_mixed", "_copy", "key", "row", "times", "copy", "count", "part"]
    def words(c, n=80):
        return " ".join(f"{c}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(n))
    texts = [(7, words("p")), (7, words("q")), (7, words("r")), (None, words("s")), (None, words("t")), (3, words("r") + " more"), (None, words("q")),
             (5, words("u")), (5, words("u")), (None, words("v")), (None, words("v"))]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), *names) for i, t in texts], schema)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    starts = sorted((r["doc_id"] or 0, r["text"][0]) for r in kept)
    assert starts == [(0, "s"), (0, "t"), (0, "v"), (3, "r"), (5, "u"), (7, "p"), (7, "q")]
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", *names]
        assert all(tuple(r)[5:] == tuple(names) for r in docs.collect())
    assert corpus_pipeline.pack_into_sequences(spark, docs, "").where("doc_id is null").count() > 0


def test_sources_meet_their_targets_whatever_their_ids(spark):
    # Made-up texts without ids; two of the sources hold a third of the words each.
    rows = [(None if i % 3 else i % 5, " ".join(["w"] * (20 + i % 37)) + f" {i}", "abc"[i % 3]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size = F.expr("size(split(text, ' '))")
    before = {r[0]: r[1] for r in docs.groupBy("source").agg(F.sum(size)).collect()}
    after = {r[0]: r[1] for r in corpus_pipeline.mix_to_target_weights(spark, docs, "").groupBy("source").agg(F.sum(size)).collect()}
    for source, weight in zip("abc", (1, 2, 3)):
        assert abs(after[source] - sum(before.values()) * weight / 6) < 0.01 * before[source]
    repeated = docs.where("source = 'a'").withColumn("text", F.lit("one text")).unionByName(docs.where("source = 'b'"))
    taken = {r[0]: r[1] for r in corpus_pipeline.mix_to_target_weights(spark, repeated, "").groupBy("source").agg(F.sum(size)).collect()}
    total = repeated.agg(F.sum(size)).first()[0]
    assert abs(taken["a"] - min(total / 3, 1800)) < 0.1 * total and set(taken) == {"a", "b"}
