from itertools import pairwise, takewhile

import pytest
import xxhash
from pyspark.sql import functions as F

from starsift.llm import line_dedup
from starsift.llm.line_dedup import ChunkingConfig, remove_repeated_chunks
from starsift.llm.queries import deduplicated_lines
from starsift.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    sample_folder,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows, collect_rows, values


def random_lines(seed, num_lines, words_per_line=6):
    return [random_text(f"{seed} {i}", words_per_line) for i in range(num_lines)]


def spans(lines):
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = [
        ((curr ^ prev << 1 ^ prev >> 63) + 2**63) % 2**64
        for prev, curr in pairwise(hashes)
    ]
    boundaries = {
        i + (second < first)
        for i, (first, second) in enumerate(pairwise(rolling_hashes), 1)
    }
    boundaries |= {
        i + offset
        for i, line in enumerate(lines)
        if count_words(line) > 25
        for offset in (0, 1)
    }
    return pairwise(sorted({0, len(lines), *boundaries}))


def count_words(line):
    return len(line.encode().split())


def extend_match(lines, start, end, original, offset):
    def matches_original(i):
        return (
            0 <= i < len(lines)
            and 0 <= i + offset < len(original)
            and lines[i] == original[i + offset]
        )

    scan_ranges = (range(start - 1, start - 5, -1), range(start, end + 4))
    return [
        i for scan_range in scan_ranges for i in takewhile(matches_original, scan_range)
    ]


def deduplicate_sequentially(rows):
    first_seen, results = {}, {}
    for doc_id, text in sorted(
        dict.fromkeys(row[:2] for row in rows), key=lambda row: (row[0] is None, row[0])
    ):
        lines, duplicates = text.split("\n") if text else [], set()
        positions = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        nonblank_lines = [lines[i] for i in positions]
        for start, end in spans(nonblank_lines):
            original, original_start = first_seen.setdefault(
                tuple(nonblank_lines[start:end]), (nonblank_lines, start)
            )
            if original is not nonblank_lines or original_start != start:
                matched = extend_match(
                    nonblank_lines, start, end, original, original_start - start
                )
                duplicates.update(
                    matched
                    if len(matched) > 1 or count_words(nonblank_lines[start]) > 50
                    else ()
                )
        removed = {
            pos
            for i in duplicates
            for pos in range(positions[i], positions[i + (i + 1 in duplicates)] + 1)
        }
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = {
            "doc_id": doc_id,
            "text": deduped_text,
            "n_lines": len(lines),
            "removed_lines": len(removed),
        }
    return [results[row[:2]] for row in rows]


def test_sample_matches_sequential_deduplication(spark):
    expected = deduplicate_sequentially(
        [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    )
    assert sum(values(expected, "removed_lines")) > 100
    assert_same_rows(deduplicated_lines(spark, sample_folder()), expected)


def test_removes_only_duplicates_of_frequent_passage_at_any_offset(
    spark, like_a_cluster
):
    passage = random_lines("passage", 40)
    texts = [
        random_lines(i, i % 7) + passage + random_lines(-i - 1, 3) for i in range(300)
    ]
    for row in collect_rows(
        remove_repeated_chunks(documents(spark, enumerate(map("\n".join, texts))))
    ):
        removed = set(texts[row["doc_id"]]) - set(row["text"].split("\n"))
        assert removed <= set(passage) and (
            len(removed) == 40 if row["doc_id"] else not removed
        )


@pytest.mark.parametrize("separator", ["\n", "\n\n \n"])
def test_fully_removes_duplicate_passages_with_five_short_lines_or_a_long_line(
    spark, separator
):
    cases = []
    for i in range(70):
        passage = separator.join(
            random_lines(f"passage {i}", 2 + i % 7, 6 if i % 7 > 2 else 26)
        )
        original = "\n".join(
            [random_text(f"head {i}", 6), passage, random_text(f"foot {i}", 6)]
        )
        prefix = random_lines(f"before {i}", i % 3)
        suffix = random_lines(f"after {i}", i % 4)
        cases += [
            (original, original),
            ("\n".join([*prefix, passage, *suffix]), "\n".join(prefix + suffix)),
        ]
        cases += [(original, "")]
    result_df = remove_repeated_chunks(
        documents(spark, enumerate(text for text, _ in cases))
    )
    assert values(result_df, "doc_id", "text") == list(
        enumerate(expected for _, expected in cases)
    )


def test_chunking_detects_injected_duplicates_over_fifty_words(spark, monkeypatch):
    texts, clean_texts = [], []
    for i in range(800):
        num_lines = 1 + i // 2 % 8
        prefix = random_lines(f"before {i}", 3)
        suffix = random_lines(f"after {i}", 3)
        texts.append(
            "\n".join(
                [
                    *prefix,
                    *random_lines(f"passage {i // 2}", num_lines, 50 // num_lines + 1),
                    *suffix,
                ]
            )
        )
        clean_texts.append("\n".join(prefix + suffix))

    def compute_recall():
        result_df = remove_repeated_chunks(documents(spark, enumerate(texts)))
        actual = [text for _, text in values(result_df, "doc_id", "text")]
        assert actual[::2] == texts[::2]
        return (
            sum(text == clean_text for text, clean_text in zip(actual, clean_texts))
            / 400
        )

    assert compute_recall() >= 0.9
    monkeypatch.setattr(
        line_dedup, "chunk_ends", lambda hashes, *_: F.array(F.size(hashes))
    )
    assert compute_recall() == 0


def test_unchanged_texts_are_not_shuffled(spark):
    docs_df = materialize(documents(spark, [(1, "a\nb"), (2, "a\nb"), (3, "own")]))
    unchanged_plan = (
        remove_repeated_chunks(docs_df)
        ._jdf.queryExecution()
        .sparkPlan()
        .children()
        .last()
        .toString()
    )
    assert (
        "BroadcastHashJoin" in unchanged_plan
        and "LeftAnti" in unchanged_plan
        and "SortMergeJoin" not in unchanged_plan
    )


@pytest.mark.parametrize(
    "fewest, removed",
    [(1, [0, 1, 2, 3, 3]), (2, [0, 0, 2, 3, 0]), (3, [0, 0, 0, 3, 0])],
)
def test_minimum_line_count_applies_to_whole_passage(spark, fewest, removed):
    docs_df = documents(
        spark, enumerate(map("\n".join, ["abcde", "b", "bc", "bcd", "eca"]))
    )
    result_df = remove_repeated_chunks(
        docs_df, ChunkingConfig(span=1, fewest_lines=fewest, long_line_words=None)
    )
    assert values(result_df, "doc_id", "removed_lines") == list(enumerate(removed))


def test_handles_edge_cases(spark):
    block = "\n".join(random_lines("block", 30))
    paragraph = random_text("paragraph", 51)
    long_text = "\n".join(random_lines("many", 20_000))
    rows = [
        *edge_case_rows(),
        (None, block),
        (1, f"{block}\n{block}"),
        (2, block),
        (2, block),
        (3, "\n" * 50),
        (4, "\n" * 50),
    ]
    rows += [
        (5, f"a\n{paragraph}"),
        (6, f"{paragraph}\nb"),
        (7, random_text("paragraph", 50)),
        (8, random_text("paragraph", 50)),
    ]
    rows += [(9, long_text), (10, f"shifted\n{long_text}")]
    assert_same_rows(
        remove_repeated_chunks(documents(spark, rows)), deduplicate_sequentially(rows)
    )
    assert remove_repeated_chunks(documents(spark, [])).count() == 0


def test_hash_collisions_do_not_remove_distinct_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "line_hash", lambda line: F.xxhash64(line) * 0)
    docs_df = documents(spark, [(i, "\n".join(random_lines(i, 20))) for i in range(5)])
    assert values(remove_repeated_chunks(docs_df), "removed_lines") == [0] * 5
