"""The stages of the corpus pipeline on small rows: what each keeps, and odd input."""

import random

import pytest

import corpus_pipeline

RANDOM = random.Random(8)
WORDS = "harbour winter garden letter bridge window yellow morning silver market".split()


def made_up(n=80):
    return " ".join(f"{word}{RANDOM.randrange(50)}" for word in RANDOM.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """A folder with made-up documents, a benchmark and no labels; `class` and `node` clash with names in use."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    first, item = made_up(), made_up(30)
    texts = [first, first, first.replace("harbour", "port", 1), f"{made_up()} {item} {made_up()}", made_up(), None, "",
             " ".join(made_up(200) for _ in range(500))]
    docs = spark.createDataFrame([(i, text, "en", 1, 2) for i, text in enumerate(texts)],
                                 "doc_id long, text string, lang string, class int, node int")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_all_but_copies_and_leaks(spark, lake):
    docs, kept = spark.read.parquet(f"{lake}/documents.parquet"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, lake)
        assert docs.columns == columns
        kept.append(sorted(row.doc_id for row in docs.collect()))
    # Without labels nothing is rejected; the largest id of equal texts stays, the smallest of similar ones.
    assert kept == [list(range(8)), [1, 2, 3, 4, 6, 7], [1, 3, 4, 6, 7], [1, 4, 6, 7]]


def test_pipeline_returns_the_texts_it_encoded(spark, lake):
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{lake}/documents.parquet").collect()}
    found = {row.doc_id: row.decoded for row in corpus_pipeline.run(spark, lake).collect()}
    assert found == {i: texts[i] for i in (1, 4, 6, 7)}


def test_stages_take_empty_tables(spark, lake):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.read.parquet(f"{lake}/documents.parquet").limit(0), lake).count() == 0
