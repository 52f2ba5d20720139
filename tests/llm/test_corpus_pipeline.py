import corpus_pipeline

from premia.llm import bpe


def test_stages_drop_what_they_should_and_encode_the_rest(spark, docs, prose, tmp_path):
    question = prose(30, 77)
    texts = [prose(100, i) for i in range(6)]
    texts += [texts[0], texts[1] + " end", prose(60, 8) + " " + question, "too short", None, "again " * 80,
              prose(60, 9) + ' token = "abcdefghijklmnop1234"']  # a value made up for the test
    docs(texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5, 12]
    codec = bpe.ByteBpe(bpe.read_ranks())
    assert codec.decode(rows[3]).tobytes().decode() == texts[3]
    assert codec.decode(rows[12]).tobytes().decode().endswith(' <SECRET>"')
