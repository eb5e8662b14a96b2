import os
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starsift.llm import token_alignment
from starsift.llm.queries import ALIGNED_TOKENIZERS, tokenizer_agreement
from starsift.llm.token_alignment import (
    align_batch,
    align_tokens,
    label_groups,
    load_encoder,
)
from starsift.llm.token_links import link_tokens
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    sample_folder,
    read_sample_rows,
    make_documents_table,
)
from tests.support.compare import assert_same_rows, collect_rows, values

NO_TOKENS = {"a_ids": [], "b_ids": [], "a_groups": [], "b_groups": []}
FRAGMENTS = [
    *" \n\t\r\0\xa0\u3000\u200b\ufffd▁.'1a😀。",
    *(
        "  ",
        "\n\n",
        "'s",
        "word",
        "Привіт",
        "नमस्ते।",
        "漢字",
        "e\u0301",
        "<s>",
        "<unk>",
        "<0x41>",
        "<|endoftext|>",
    ),
]
# Bytes that a byte-level vocabulary maps to their own code points. The rest are mapped in order from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CODEPOINT_TO_BYTE = {byte: byte for byte in PRINTABLE_BYTES} | dict(
    enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 0x100)
)


def files():
    return [Path(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS]


@cache
def libraries():
    a_tokenizer = Tokenizer.from_file(str(files()[0]))
    b_tokenizer = SentencePieceProcessor(model_file=str(files()[1]))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, b_tokenizer


@cache
def encoders():
    return [load_encoder(path.read_bytes(), path.suffix) for path in files()]


def reference_groups(a_ends, b_ends):
    shared_ends = set(a_ends) & set(b_ends)
    return [
        [0, *accumulate(int(end in shared_ends) for end in ends)][:-1]
        for ends in (a_ends, b_ends)
    ]


def plain_alignment(text):
    if not text:
        return NO_TOKENS
    a_tokenizer, b_tokenizer = libraries()
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text)
    a_bytes = [
        bytes(
            CODEPOINT_TO_BYTE[ord(char)] for char in a_tokenizer.id_to_token(token_id)
        )
        for token_id in a_ids
    ]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, b_tokenizer.id_to_piece(b_ids))
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return NO_TOKENS
    groups = reference_groups(
        *(list(accumulate(map(len, token_bytes))) for token_bytes in (a_bytes, b_bytes))
    )
    return dict(zip(NO_TOKENS, (a_ids, b_ids, *groups)))


def brute_force(rows):
    doc_summaries = []
    for doc_id, text, *_ in rows:
        alignment, groups = plain_alignment(text), defaultdict(lambda: ([], []))
        for side_idx, side in enumerate("ab"):
            for token_id, group in zip(
                alignment[f"{side}_ids"], alignment[f"{side}_groups"]
            ):
                groups[group][side_idx].append(token_id)
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group)
            for group in groups.values()
        )
        row = {
            "doc_id": doc_id,
            "n_a": len(alignment["a_ids"]),
            "n_b": len(alignment["b_ids"]),
            "n_groups": len(groups),
        }
        row["groups_sha256"] = serialized and sha256(serialized.encode()).hexdigest()
        doc_summaries.append(
            (row, [(a_ids[-1], b_ids[-1]) for a_ids, b_ids in groups.values()])
        )
    link_counts = Counter(link for _, links in doc_summaries for link in links)
    max_counts = Counter()
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        row
        | {
            "n_links": len(links),
            "n_best": sum(link_counts[link] == max_counts[link[1]] for link in links),
        }
        | {"count_sum": sum(map(link_counts.get, links))}
        for row, links in doc_summaries
    ]


def test_sample_matches_reference_tokenizers_on_unsplit_texts(spark):
    expected = brute_force(
        [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    )
    assert_same_rows(tokenizer_agreement(spark, sample_folder()), expected)


@settings(database=None, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_pointer_jumping_splits_at_shared_token_boundaries(a_boundaries, b_boundaries):
    ends = [[*sorted(boundaries), 61] for boundaries in (a_boundaries, b_boundaries)]
    assert [
        groups.tolist() for groups in label_groups(*map(np.array, ends))
    ] == reference_groups(*ends)


def test_long_overlap_chain_forms_single_group():
    a_groups, b_groups = label_groups(
        np.r_[2 : 10**6 : 2, 10**6], np.r_[1 : 10**6 : 2, 10**6]
    )
    assert not a_groups.any() and not b_groups.any()


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_splitting_texts_into_words_preserves_tokens(texts):
    actual = pa.concat_arrays(
        list(
            align_batch(pa.array([text and f" {text}" for text in texts]), *encoders())
        )
    )
    assert actual.to_pylist() == list(map(plain_alignment, texts))


@pytest.mark.parametrize("size", [0, 2, None])
def test_handles_edge_cases(spark, tmp_path, monkeypatch, size):
    monkeypatch.setattr(token_alignment, "BATCH_BYTES", 1000)
    rows = [
        *edge_case_rows(),
        *enumerate([*FRAGMENTS, "cannot be ▁ spelled", "x" * 20_000, "the " * 5000]),
    ][:size]
    pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")
    assert_same_rows(tokenizer_agreement(spark, str(tmp_path)), brute_force(rows))
    aligned_df = align_tokens(documents(spark, rows), *ALIGNED_TOKENIZERS)
    assert_same_rows(
        aligned_df, [{"doc_id": row[0]} | plain_alignment(row[1]) for row in rows]
    )


def test_all_pairs_tied_for_max_count_are_marked_best(spark):
    a_tokenizer, b_tokenizer = libraries()
    links = link_tokens(
        documents(spark, [(1, "15 25 35"), (2, "25 15")]), *ALIGNED_TOKENIZERS
    )
    pairs = collect_rows(links.id_pairs())
    assert {b_tokenizer.id_to_piece(row["b_id"]) for row in pairs} == {"5"}
    assert {
        a_tokenizer.decode([row["a_id"]]): (row["count"], row["is_best"])
        for row in pairs
    } == {
        " 15": (2, True),
        " 25": (2, True),
        " 35": (1, False),
    }
    assert values(links.per_document(), "doc_id", "n_best", "count_sum") == [
        (1, 2, 5),
        (2, 2, 4),
    ]
