from corpus_pipeline import STAGES, run
from tests.llm.rows import odd_documents


def test_stages_keep_clean_documents(spark, tmp_path):
    docs = odd_documents(spark).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = {r.doc_id for r in run(spark, str(tmp_path)).collect()}
    assert left == {5, 6, 7, 9, 11, *range(13, 22)} or left == {5, 6, 7, 9, 12, *range(13, 22)}
    kept = docs
    for _, stage in STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
