import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chargehouse.llm import bpe
from chargehouse.llm.queries import TOKENIZER_FILE, tokenizer_path
from chargehouse.llm.vocabulary import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)
from tests.plans import plan_of, spy_on_method

EDGE_CASE_FRAGMENTS = [
    *"ab AZ\n\t'sΣİé́  \x1f9.東🙂",
    "  ",
    "aaaa",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(path)


def unpacked(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


def pretokenize_text(text: str) -> list[bytes]:
    [(data, boundaries)] = bpe.find_chunk_boundaries(pa.array([text]))
    return [data[start:end] for start, end in pairwise(boundaries)]


@settings(max_examples=300, deadline=None)
@given(
    parts=st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=2, max_size=80),
    data=st.data(),
)
def test_merged_chunks_match_reference_for_arbitrary_boundaries(
    library, vocabulary, parts, data
):
    text = "".join(parts)
    char_offsets = sorted(data.draw(st.sets(st.integers(1, len(text) - 1))))
    boundaries = [
        len(text[:offset].encode()) for offset in (0, *char_offsets, len(text))
    ]
    chunk_ids = vocabulary.encode(
        [text.encode()[start:end] for start, end in pairwise(boundaries)]
    )
    ids = bpe.merge_chunk_tokens(
        lambda chunk: vocabulary.encode([chunk])[0],
        text.encode(),
        boundaries,
        chunk_ids,
    )
    assert unpacked(ids) == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=100, deadline=None)
@given(
    texts=st.lists(
        st.text(st.characters(max_codepoint=0x17F) | st.sampled_from("aaeht ,\n"))
    )
)
def test_batch_encoding_matches_reference_tokenizer(library, vocabulary, texts):
    encoded = vocabulary.encode([text.encode() for text in texts])
    assert list(map(unpacked, encoded)) == [library.encode(text).ids for text in texts]


def test_trailing_whitespace_is_encoded_independently_of_next_text(library, vocabulary):
    texts = ["\n\n", "a", "the end\n\n", "", "Next\n\n ", "one"]
    encoded = vocabulary.encode([text.encode() for text in texts])
    assert list(map(unpacked, encoded)) == [library.encode(text).ids for text in texts]


def test_whitespace_before_special_token_is_not_split(library, vocabulary):
    text = "the end\n\n<|endoftext|>Next\n\n<one> <|endoftext|>"
    [ids] = vocabulary.encode([text.encode()])
    assert unpacked(ids) == library.encode(text).ids


def test_chunking_is_independent_of_passage_offset():
    passage = generate_text(1, 5000)
    standalone_chunks = pretokenize_text(passage)
    embedded_chunks = pretokenize_text(
        f"{generate_text(2, 77)} {passage} {generate_text(3, 9)}"
    )
    assert (
        len(standalone_chunks) > 20
        and len(set(standalone_chunks) - set(embedded_chunks)) <= 3
    )


def test_shared_chunks_are_encoded_once_within_byte_limit(spark):
    texts = [
        f"{generate_text(seed, 500)} {generate_text(0, 3000)}" for seed in range(1, 4)
    ]
    docs = make_documents_df(spark, texts)
    shared_chunks = set.intersection(*(set(pretokenize_text(t)) for t in texts))
    vocabulary = bpe._broadcast_vocabulary(docs, tokenizer_path())
    chunk_cache = bpe._encode_shared_chunks(docs, vocabulary, 10**6)
    size_by_hash = {
        bpe._hash_chunk(chunk): len(chunk)
        for chunk in shared_chunks
        if len(chunk) >= 128
    }
    assert chunk_cache.keys() == size_by_hash.keys()
    assert (
        0
        < sum(map(size_by_hash.get, bpe._encode_shared_chunks(docs, vocabulary, 5000)))
        <= 5000
    )


@pytest.mark.parametrize("shared_text_bytes", [0, bpe.SHARED_TEXT_BYTES])
def test_encode_and_decode_match_reference_tokenizer(
    spark, path, library, shared_text_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 10 * seed)} {generate_text(0, 900)}"
            for seed in range(1, 6)
        ),
        "".join(EDGE_CASE_FRAGMENTS) * 200,
        generate_text(7, 10_000).replace(" ", "東").replace("w", "é"),
        generate_text(8, 60_000),
    ]
    docs = make_documents_df(spark, texts, ids=[None, 1, 1, *[2] * (len(texts) - 3)])
    encoded_df = bpe.encode_texts(
        docs, path, decode=True, shared_text_bytes=shared_text_bytes
    )
    rows = collect_sorted_by_id(
        bpe.decode_tokens(encoded_df.withColumnRenamed("decoded_text", "at_once"), path)
    )
    assert len(rows) == len(texts)
    for row in rows:
        expected_ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.n_tokens, unpacked(row.token_ids)) == (
            len(expected_ids),
            expected_ids,
        )
        assert (
            row.decoded_text
            == row.at_once
            == library.decode(expected_ids, skip_special_tokens=False)
        )


def test_ignores_truncation_and_padding_in_tokenizer_file(path, library, tmp_path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=50)
    tokenizer.save(str(tmp_path / "limited.json"))
    [ids] = Vocabulary(str(tmp_path / "limited.json")).encode([b"qzxqzxqzx is long"])
    assert unpacked(ids) == library.encode("qzxqzxqzx is long").ids


def test_rejects_tokenizer_that_merges_across_words(path, tmp_path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.pre_tokenizer = None
    tokenizer.save(str(tmp_path / "unsplit.json"))
    with pytest.raises(ValueError, match="independently"):
        Vocabulary(str(tmp_path / "unsplit.json"))


def test_chunk_counting_uses_one_python_worker_per_task(spark, monkeypatch):
    docs = make_documents_df(spark, [generate_text(1, 300)] * 2 + ["", None])
    plans = spy_on_method(monkeypatch, type(docs), "take", plan_of)
    bpe.encode_texts(docs, tokenizer_path())
    assert [plan.count("ArrowEvalPython") for plan in plans] == [1]
