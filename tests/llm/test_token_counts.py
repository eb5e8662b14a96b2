import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starsift.llm.batches import iter_byte_batches
from starsift.llm.queries import TOKENIZER, document_token_counts
from starsift.llm.token_counts import count_tokens, load_counter
from starsift.llm.tokenizer_files import split_at_separators
from tests.llm.corpora import documents, edge_case_rows, sample_folder, read_sample_rows
from tests.support.compare import assert_same_rows

FRAGMENTS = [
    *" \n\r\t 　\u0085▁.';1éЖ中😀́\0",
    "  ",
    "the",
    "word",
    "'s",
    "<s>",
    "</s>",
    "<|endoftext|>",
]


@cache
def library_and_counter(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    counter = load_counter(path.read_bytes(), path.suffix)
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path)).encode, counter
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text, add_special_tokens=False), counter


def expected_rows(rows, limit):
    encode, _ = library_and_counter(TOKENIZER)
    counts = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text, *_ in rows
    ]
    return [
        {
            "doc_id": doc_id,
            "n_bytes": n_bytes,
            "n_tokens": n_tokens,
            "over_limit": n_tokens > limit,
        }
        for doc_id, n_bytes, n_tokens in counts
    ]


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_splitting_texts_preserves_token_counts(name, texts):
    encode, counter = library_and_counter(name)
    assert " " in counter.separators
    assert counter.count(pa.array(["not counted", *texts])[1:]).tolist() == [
        len(encode(text)) for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize(
    "line",
    ["यह एक वाक्य है। ", "这是一句话。\n", "これは文です。\n", "그렇다！\n", "ดี😀 "],
)
def test_splits_long_texts_in_non_latin_scripts(name, line):
    encode, counter = library_and_counter(name)
    pieces, _ = split_at_separators(pa.array([line * 500]), counter.separators)
    assert max(map(len, pieces.to_pylist())) <= len(line)
    assert counter.count(pa.array([line * 500])).tolist() == [len(encode(line * 500))]


def test_sample_counts_match_reference_tokenizer(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    assert_same_rows(
        document_token_counts(spark, sample_folder()), expected_rows(rows, 4096)
    )


def test_handles_edge_cases(spark):
    rows = [*edge_case_rows(), (1, "one two"), (2, "one two three"), (3, "中" * 50_000)]
    assert_same_rows(
        count_tokens(documents(spark, rows), TOKENIZER, limit=2), expected_rows(rows, 2)
    )
    assert count_tokens(documents(spark, []), TOKENIZER).collect() == []


def test_batches_are_balanced_by_byte_size():
    texts = pa.array(["x" * 9] * 20 + ["y" * 499] + ["x" * 9] * 10)
    assert [len(batch) for _, batch in iter_byte_batches(texts, 100)] == [10, 10, 1, 10]
