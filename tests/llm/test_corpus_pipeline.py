"""The pipeline's stages take effect one after the other."""

import pytest

import corpus_pipeline


def test_stages_on_the_small_tables(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_tables).checkpoint()
        assert docs.columns == columns, name
        assert 0.5 * before < docs.count() <= before, name
        before = docs.count()
    result = corpus_pipeline.run(spark, small_tables)
    assert result.count() == before and result.where("size(ids) < 1").count() == 0


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0)]])
def test_odd_documents_pass_all_stages(spark, small_tables, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_tables).checkpoint()
    assert docs.count() == len(rows)


def test_documents_of_repeated_lines_go(spark, small_tables):
    """Made-up documents: all but the last consist of lines that others have too."""
    shared = "\n".join(f"This is line number {i} of a text that is copied." for i in range(6))
    rows = [(i, shared + ("\n" if i % 2 else ""), "en", "a", 9) for i in range(9)] + [(20, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = dict(corpus_pipeline.STAGES)["line_dedup"](spark, docs, small_tables).collect()
    assert sorted((r.doc_id, r.text) for r in left) == [(8, shared), (20, "")]
