import base64
import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, create_map, lit
from tokenizers import Tokenizer

from chargehouse.llm import queries, sql
from chargehouse.llm.bpe import encode_texts
from chargehouse.llm.decontamination import find_contamination
from chargehouse.llm.language_id import fit_language_model, identify_languages
from chargehouse.llm.licenses import BASE_NOTICES, scan_licenses
from chargehouse.llm.quality_classifier import score_quality
from chargehouse.llm.substring_dedup import remove_repeated_windows
from chargehouse.llm.suffix_dedup import remove_repeated_bytes
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df

QUERIES = [
    queries.substring_dedup,
    queries.quality_rules,
    queries.benchmark_decontamination,
    queries.ngram_jaccard_join,
    queries.quality_classifier,
    queries.warc_round_trip,
    queries.suffix_array_dedup,
    queries.license_scan,
    queries.language_id,
    queries.bpe_round_trip,
]
# Operators that add columns to their input. Each takes a DataFrame and a data directory.
ANNOTATORS = {
    "substrings": lambda df, _: remove_repeated_windows(df),
    "suffixes": lambda df, _: remove_repeated_bytes(df, batches=1),
    "licenses": lambda df, _: scan_licenses(df),
    "tokens": lambda df, _: encode_texts(df, queries.tokenizer_path()),
    "languages": lambda df, _: identify_languages(df, fit_language_model(df)),
    "quality": lambda df, data_dir: score_quality(
        df, queries.train_quality_model(df.sparkSession, data_dir)
    ),
    "benchmark": lambda df, data_dir: find_contamination(
        df, queries.read_table(df.sparkSession, data_dir, "benchmark")
    ),
}


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, tiny_data, name):
    assert_matches_sql(
        getattr(queries, name)(spark, tiny_data), tiny_data, sql.statement(name)
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("name", ANNOTATORS)
def test_annotator_overwrites_conflicting_columns_and_preserves_others(
    spark, tiny_data, name
):
    input_df = make_documents_df(
        spark, ["a b", "a b", None], ids=[1, 1, None], lang=["en", "en", None]
    )
    baseline_df = ANNOTATORS[name](input_df, tiny_data)
    added_columns = [
        column for column in baseline_df.columns if column not in input_df.columns
    ]
    extra_columns = {
        "row": create_map(lit("k"), array(lit(1))),
        "block": lit("2022-11-01 12:00:00").cast("timestamp"),
        **{
            column: lit(column)
            for column in ("key", "shard", "label", "chunks", "a.b c")
        },
    }
    conflicting_df = input_df.withColumns(
        {column.upper(): lit("old") for column in added_columns} | extra_columns
    )
    result_df = ANNOTATORS[name](conflicting_df, tiny_data)
    assert len(result_df.columns) == len(conflicting_df.columns)
    passthrough_columns = [f"`{column}`" for column in extra_columns]
    passthrough_values = conflicting_df.select(*passthrough_columns).first()
    expected = [(*row, *passthrough_values) for row in baseline_df.collect()]
    assert_rows_equal(
        result_df.select(*baseline_df.columns, *passthrough_columns), expected
    )


def test_quality_classifier_recall_on_held_out_documents(spark, small_data):
    labels = read_column_by_id(small_data, "labels", "quality")
    rows = queries.quality_classifier(spark, small_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_language_id_accuracy_on_held_out_documents(spark, small_data):
    languages = read_column_by_id(small_data, "documents", "lang")
    rows = queries.language_id(spark, small_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


@pytest.mark.parametrize(
    "query, table, column, wrong, fold, folds",
    [
        (queries.quality_classifier, "labels", "quality", 0, 0, 5),
        (queries.language_id, "documents", "lang", "xx", 2, 4),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, tiny_data, tmp_path, query, table, column, wrong, fold, folds
):
    for name in ("documents", "labels"):
        source = pq.read_table(f"{tiny_data}/{name}.parquet")
        rows = source.to_pylist()
        for row in rows:
            if name == table and zlib.crc32(b"%d" % row["doc_id"]) % folds == fold:
                row[column] = wrong
        pq.write_table(
            pa.Table.from_pylist(rows, source.schema), tmp_path / f"{name}.parquet"
        )
    assert_rows_equal(query(spark, str(tmp_path)), query(spark, tiny_data))


def test_warc_round_trip_digests_match_source_html(spark, tiny_data):
    pages = read_column_by_id(tiny_data, "pages", "html")
    max_id_by_html = {html: page_id for page_id, html in sorted(pages.items())}
    expected = []
    for page_id, html in pages.items():
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        type_and_ref = (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        expected.append((page_id, len(html.encode()), digest, *type_and_ref, None))
    assert_rows_equal(
        queries.warc_round_trip(spark, tiny_data).drop("n_segments"), expected
    )


def test_suffix_array_dedup_matches_brute_force(spark, tiny_data):
    texts = read_column_by_id(tiny_data, "documents", "text")
    encoded = [text.encode() for text in texts.values()]
    expected = []
    for doc_id, data, mask in zip(
        texts, encoded, brute_force.mark_repeated_windows(encoded, 400)
    ):
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        expected.append(
            (
                doc_id,
                len(data),
                sum(mask),
                len(brute_force.find_marked_spans(mask)),
                sha256(kept_bytes),
            )
        )
    assert_rows_equal(queries.suffix_array_dedup(spark, tiny_data), expected)


def test_license_scan_matches_brute_force_for_base_notices(spark, small_data):
    expected = []
    for doc_id, text in read_column_by_id(small_data, "documents", "text").items():
        words = brute_force.tokenize_words(text)
        label_by_position = {
            position: label
            for phrase, label in BASE_NOTICES.items()
            for position, window in enumerate(
                brute_force.sliding_windows(words, len(phrase.split()))
            )
            if " ".join(window) == phrase
        }
        position_range = (
            min(label_by_position, default=None),
            max(label_by_position, default=None),
        )
        labels = ",".join(sorted(set(label_by_position.values())))
        expected.append(
            (doc_id, len(words), len(label_by_position), *position_range, labels)
        )
    assert_rows_equal(
        queries.license_scan(spark, small_data).drop("labels", "score"), expected
    )


def test_bpe_round_trip_matches_reference_tokenizer(spark, tiny_data):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    expected = []
    for doc_id, text in read_column_by_id(tiny_data, "documents", "text").items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False).encode()
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(np.array(token_ids, "<u4").tobytes()),
                sha256(decoded),
            )
        )
    assert_rows_equal(queries.bpe_round_trip(spark, tiny_data), expected)
