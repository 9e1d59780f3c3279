import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from chargehouse.llm.queries import read_table, tokenizer_path
from chargehouse.storage.scratch import materialize
from tests.llm.corpora import make_documents_df, replace_random_words, generate_text

QUESTION = generate_text(1, 15)
PASSAGE = generate_text(2, 60)
CLEAN_DOCS = {doc_id: f" {generate_text(doc_id, 80)}\n" for doc_id in range(100, 160)}
# Low-quality text, duplicates and benchmark contamination, deliberately injected for testing.
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 80).replace(" ", "$$$ ") for doc_id in range(200, 230)
}
PIPELINE_CASE_DOCS = [
    *[(1, generate_text(3, 200))] * 2,
    (2, generate_text(3, 200)),
    (3, replace_random_words(generate_text(3, 200), 2, seed=1)),
    (4, f"{generate_text(4, 90)} {PASSAGE}"),
    (5, f"{PASSAGE} {generate_text(5, 90)}"),
    (6, PASSAGE),
    (7, f"{generate_text(7, 50)} {QUESTION} {generate_text(8, 50)}"),
    (8, generate_text(9, 50_000)),
    (None, generate_text(10, 80)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    ids, texts = zip(
        *CLEAN_DOCS.items(), *LOW_QUALITY_DOCS.items(), *PIPELINE_CASE_DOCS
    )
    null_columns = {name: [None] * len(ids) for name in ("lang", "source")}
    colliding_columns = {
        name: lit("mine") for name in ("score", "n_words", "document", "row", "a.b")
    }
    docs = make_documents_df(spark, texts, ids, **null_columns).withColumns(
        colliding_columns
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in (*CLEAN_DOCS, *LOW_QUALITY_DOCS)
    ]
    tables = {
        "documents": docs.withColumn("n_chars", length("text").cast("bigint")),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame(
            [(0, QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_clean_docs(spark, folder):
    source_df = docs = read_table(spark, folder, "documents")
    remaining_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == source_df.dtypes
        rows = docs.collect()
        assert {
            row.doc_id: row.text for row in rows if row.doc_id in CLEAN_DOCS
        } == CLEAN_DOCS
        assert all(
            row.n_chars == len(row.text) and row.count("mine") == 5 for row in rows
        )
        remaining_ids_by_stage.append(
            sorted(row.doc_id or 0 for row in rows if row.doc_id not in CLEAN_DOCS)
        )
    assert remaining_ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 5, 6, 7, 8],
        [1, 4, 5, 6, 7, 8],
        [1, 4, 5, 7, 8],
        [1, 4, 5, 8],
    ]


def test_end_to_end_run_tokenizes_retained_documents(spark, folder):
    expected_texts = {
        **CLEAN_DOCS,
        1: generate_text(3, 200),
        4: generate_text(4, 90),
        5: generate_text(5, 90),
        8: generate_text(9, 50_000),
    }
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = corpus_pipeline.run_pipeline(spark, folder).collect()
    actual_tokens = {
        row.doc_id: np.frombuffer(row.token_ids, "<u4").tolist() for row in rows
    }
    assert actual_tokens == {
        doc_id: tokenizer.encode(text).ids for doc_id, text in expected_texts.items()
    }


def test_null_and_empty_texts_are_classified_identically_and_pass_later_stages(
    spark, folder
):
    docs = make_documents_df(spark, [None, None, "", ""])
    counts = [stage(spark, docs, folder).count() for _, stage in corpus_pipeline.STAGES]
    assert counts[0] in (0, 4) and counts[1:] == [4] * 4


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run_pipeline(spark, empty_corpus).collect() == []
