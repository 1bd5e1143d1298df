"""The pipeline's stages leave further columns of documents alone."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, score double, size string, copies int, lang_pred string, _row int"


def test_columns_with_the_names_of_a_stages_own_stay(spark):
    # Texts made up for the test; one is much longer than a worker's block.
    texts = ["of the and in the end", "der und die das", "of the and so on " * 200_000, None, "", "der und die das"]
    rows = [(i, text, None if i % 2 else "xx", f"s{i % 2}", 42.0 + i, f"{i} kB", -i, None, i) for i, text in enumerate(texts)]
    for given in (rows, []):
        docs = spark.createDataFrame(given, SCHEMA)
        first = {row["doc_id"]: row for row in docs.collect()}
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "")
            assert docs.columns == list(spark.createDataFrame([], SCHEMA).columns), name
            for row in docs.collect():
                assert row[4:] == first[row["doc_id"]][4:] and row["text"] == first[row["doc_id"]]["text"], name
        assert docs.isEmpty() == (not given)
        encoded = corpus_pipeline.STAGES[-1][1](spark, docs, "")
        assert "text" not in encoded.columns and encoded.count() == docs.count()
