"""Deduplicate passages across a corpus using line-level content-defined chunking, in pure Spark SQL.

Chunks end at the local minima of a rolling hash over the line hashes. Boundaries depend on content rather than
line numbers, so a passage is chunked identically wherever it appears, except at its two ends. Chunks are counted
across the corpus, and each duplicate is extended over the adjacent lines it shares with the first occurrence to
recover those ends. These steps use only hashes; text is shuffled only to verify lines before removing them.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.binding import bind
from starsift.llm.corpus import (
    WORD,
    doc_key,
    filter_by_keys,
    join_groups_salted,
    text_or_empty,
)
from starsift.sources.scratch import materialize, materialize_with_cleanup


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for chunk boundaries and passage removal.

    The rolling hash covers `window` lines, and the minimum of every `span` consecutive values marks a boundary.

    A repeated passage is removed if it has at least `fewest_lines` non-blank lines. A single repeated line is
    removed if it has more than `long_line_words` words; None disables this. A line with more than half that many
    words forms its own chunk, since prose is often stored as one paragraph per line.
    """

    span: int = 2
    window: int = 2
    fewest_lines: int = 2
    long_line_words: int | None = 50

    def __post_init__(self) -> None:
        if min(self.span, self.window, self.fewest_lines) < 1:
            raise ValueError("span, window and fewest_lines must be positive")

    @property
    def sure_lines(self) -> int:
        """Line count (five by default) that guarantees a passage contains a whole chunk. Shorter ones may not."""
        return max(4 * self.span - 3 + max(self.window - 2, 0), 3)


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove repeated passages, returning `doc_id`, `text`, `n_lines` and `removed_lines` for each input row.

    Text is split on line feeds. The first occurrence of a chunk, ordered by id and then line number, is kept. A
    line is removed only if an earlier one is byte-identical, so every distinct line is kept at least once. Blank
    lines are not compared; they are removed when the lines on both sides are.

    Null and empty texts are returned unchanged with 0 lines. Texts are never truncated. Null ids sort last, and
    different texts with the same id are ordered by hash. Rows with the same id and text count as one document and
    get the same result. Empty input returns an empty result; other columns are ignored.
    """
    texts = docs.select(doc_key().alias("key"), "text")
    removals = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _verify_repeats(texts, _find_repeated_lines(texts, chunking)),
    )

    def filter_lines(lines: Column) -> Column:
        indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1),
            _include_blank_lines_between(lines, F.col("removed")),
        )
        return F.transform(indices, lambda i: lines[i])

    filtered = _join_line_numbers(texts, removals).select(
        "key.doc_id",
        F.size(_split_lines()).alias("n_lines"),
        bind(_split_lines(), filter_lines),
    )
    changed = filtered.toDF("doc_id", "n_lines", "kept").select(
        "doc_id",
        F.array_join("kept", "\n").alias("text"),
        "n_lines",
        F.expr("n_lines - size(kept) AS removed_lines"),
    )
    n_lines = F.when(text_or_empty() == "", 0).otherwise(F.size(_split_lines()))
    unchanged = filter_by_keys(texts, removals, "key", listed=False)
    return changed.union(unchanged.select("key.doc_id", "text", n_lines, F.lit(0)))


def line_hash(line: Column) -> Column:
    """Hash a line for chunking, counting and match extension. Collisions are safe: matches are verified bytewise."""
    return F.xxhash64(line)


def chunk_ends(
    hashes: Column, full_chunk_flags: Column, chunking: ChunkingConfig
) -> Column:
    """Return each chunk's exclusive end index, given each line's hash and whether it forms its own chunk."""

    def find_boundaries(gap_hashes: Column) -> Column:
        def find_local_min(_: Column, i: Column) -> Column:
            values = F.slice(gap_hashes, i + 1, chunking.span)
            return F.when(
                i + chunking.span <= F.size(gap_hashes),
                i + F.array_position(values, F.array_min(values)),
            )

        full_chunk_bounds = F.transform(
            full_chunk_flags, lambda is_full, i: F.when(is_full, F.array(i, i + 1))
        )
        forced_ends = F.array_append(
            F.flatten(F.array_compact(full_chunk_bounds)), F.size(hashes)
        )
        return F.array_union(
            F.transform(gap_hashes, find_local_min).cast("array<int>"), forced_ends
        )

    def hash_gaps(values: Column) -> Column:
        return F.transform(
            F.slice(values, 2, F.size(values)),
            lambda _, i: _rolling_hash(values, i + 1, chunking.window),
        )

    return F.sort_array(
        F.filter(bind(bind(hashes, hash_gaps), find_boundaries), lambda end: end > 0)
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _is_non_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\r")) != ""


def _non_blank_lines() -> Column:
    """Return the non-blank lines. Chunk line numbers are zero-based indices into this array."""
    return F.filter(_split_lines(), _is_non_blank)


def _rolling_hash(hashes: Column, last_idx: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of `window` lines ending at `last_idx`, rotating each hash by its lag."""

    def rotate_hash(lag: int) -> Column:
        value = F.coalesce(F.get(hashes, last_idx - lag), F.lit(0))
        return F.shiftleft(value, lag).bitwiseOR(F.shiftrightunsigned(value, 64 - lag))

    return reduce(lambda acc, x: acc.bitwiseXOR(x), map(rotate_hash, range(window)))


def _build_chunks(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return each chunk's `hash`, `place`, `length`, `is_long` flag and the line hashes `before` and `after` it."""

    def exceeds_limit(line: Column, divisor: int) -> Column:
        if chunking.long_line_words is None:
            return F.lit(False)
        return line.rlike(
            rf"\A\s*+(?:{WORD}+\s++){{{chunking.long_line_words // divisor}}}+\S"
        )

    def describe_line(line: Column) -> Column:
        return F.struct(
            line_hash(line).alias("hash"),
            exceeds_limit(line, 2).alias("full"),
            exceeds_limit(line, 1).alias("long"),
        )

    line_features = texts.select(
        "key", F.transform(_non_blank_lines(), describe_line).alias("lines")
    )
    hashed = line_features.selectExpr(
        "key", "lines.hash AS hashes", "lines.full", "lines.long"
    )
    chunked = materialize(
        hashed.withColumn(
            "ends", chunk_ends(F.col("hashes"), F.col("full"), chunking)
        ).drop("full")
    )
    spans = chunked.selectExpr("*", "posexplode(ends) AS (no, end)").selectExpr(
        "*", "nvl(get(ends, no - 1), 0) AS first"
    )
    context_size = max(chunking.sure_lines, chunking.fewest_lines) - 1
    return spans.selectExpr(
        "xxhash64(slice(hashes, first + 1, end - first)) AS hash",
        "struct(key.doc_id IS NULL AS unnamed, key, first) AS place",
        "end - first AS length",
        "long[first] AS is_long",
        f"reverse(slice(hashes, greatest(first - {context_size}, 0) + 1, least(first, {context_size}))) AS before",
        f"slice(hashes, end + 1, {context_size}) AS after",
    )


def _find_repeated_lines(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Map each `line` (document `key`, line number `no`) of the extended matches to its earlier `source` line."""
    chunks = _build_chunks(texts, chunking)
    duplicate_hashes = materialize(
        chunks.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = materialize(filter_by_keys(chunks, duplicate_hashes, "hash"))
    originals = candidates.groupBy("hash").agg(
        F.min(F.struct("place", "before", "after")).alias("original"),
        F.count("*").alias("copies"),
    )

    def count_matches(side: str) -> Column:
        match_flags = (
            f"zip_with({side}, original.{side}, (own, theirs) -> own <=> theirs)"
        )
        return F.expr(
            f"int(array_position(array_append({match_flags}, false), false)) - 1"
        )

    repeats = join_groups_salted(
        candidates, originals, "hash", "copies", "place"
    ).filter("place != original.place")
    extended = repeats.withColumn(
        "steps",
        F.sequence(
            -count_matches("before"), F.col("length") - 1 + count_matches("after")
        ),
    )
    passages = extended.filter(
        F.col("is_long") | (F.size("steps") >= chunking.fewest_lines)
    )
    lines = passages.withColumn("step", F.explode("steps")).selectExpr(
        "struct(place.key, place.first + step AS no) AS line",
        "struct(original.place.key, original.place.first + step AS no) AS source",
    )
    return materialize(lines.groupBy("line").agg(F.min("source").alias("source")))


def _verify_repeats(texts: DataFrame, repeats: DataFrame) -> DataFrame:
    """Return the `removed` line numbers for each `key`: the repeats that are byte-identical to their source."""
    line_refs = repeats.selectExpr("inline(array(line, source))").distinct()
    line_numbers = materialize(
        line_refs.groupBy("key").agg(F.collect_list("no").alias("numbers"))
    )

    def extract_lines(lines: Column) -> Column:
        return F.transform(
            "numbers",
            lambda i: F.struct(i.alias("no"), F.get(lines, i).alias("content")),
        )

    extracted = _join_line_numbers(texts, line_numbers).select(
        "key", F.inline(bind(_non_blank_lines(), extract_lines))
    )
    contents = materialize(extracted.selectExpr("struct(key, no) AS line", "content"))
    sources = (
        repeats.groupBy("source")
        .count()
        .join(contents.toDF("source", "original").hint("merge"), "source")
    )
    line_pairs = join_groups_salted(
        repeats.join(contents.hint("merge"), "line"), sources, "source", "count", "line"
    )
    return (
        line_pairs.filter("content = original")
        .groupBy("line.key")
        .agg(F.collect_list("line.no").alias("removed"))
    )


def _join_line_numbers(texts: DataFrame, line_numbers: DataFrame) -> DataFrame:
    """Join texts to a materialized table of line numbers, filtering first so only matching texts are shuffled.

    Uses a sort-merge join because line numbers compress too well for file size to be a safe broadcast estimate.
    """
    return filter_by_keys(texts, line_numbers, "key").join(
        line_numbers.hint("merge"), "key"
    )


def _include_blank_lines_between(lines: Column, removed: Column) -> Column:
    """Map `removed` non-blank line numbers to indices in `lines`, adding blank lines between consecutive removals."""

    def expand_ranges(indices: Column, line_nos: Column) -> Column:
        def expand_range(line_no: Column, i: Column) -> Column:
            last = F.when(
                F.get(line_nos, i + 1) == line_no + 1, indices[line_no + 1] - 1
            ).otherwise(indices[line_no])
            return F.sequence(indices[line_no], last)

        return F.flatten(F.transform(line_nos, expand_range))

    non_blank_idx = F.array_compact(
        F.transform(lines, lambda line, i: F.when(_is_non_blank(line), i))
    )
    return bind(
        non_blank_idx,
        lambda indices: bind(
            F.sort_array(removed), lambda line_nos: expand_ranges(indices, line_nos)
        ),
    )
