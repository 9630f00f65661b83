import corpus_pipeline
from tests.helpers import data_dir


def test_stages_filter_and_repeat_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes[1] >= 0.97 * sizes[0] and sizes[1] >= sizes[2] >= sizes[3] > 0
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() <= sizes[3]


def test_no_text_is_lost_without_ids_or_labels(spark):
    """Made-up documents without any language label: missing and repeated ids, equal texts, texts without letters."""
    rows = [(None, "The longest   copy"), (1, "The longest copy"), (2, "Thelongestcopy"), (3, "repeated in full"), (3, "repeated in full"),
            (4, "one text"), (4, "another text"), (5, None), (6, ""), (7, "123"), (8, "last but not least")]
    docs = spark.createDataFrame([(i, t, None, "s", None) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    assert sorted(((r["doc_id"] or 0), r["text"]) for r in docs.collect()) == [
        (0, "The longest   copy"), (3, "repeated in full"), (4, "another text"), (4, "one text"), (8, "last but not least")]


def test_an_empty_table_gives_no_batches(spark, tmp_path):
    spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
