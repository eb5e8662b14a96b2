"""SimHash fingerprints (Charikar, 2002) and Hamming-distance search (Manku et al., 2007) in pure Spark SQL."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.binding import bind
from starsift.llm.corpus import WORD, join_groups_salted, text_or_empty
from starsift.operators.salting import shuffled_lookup
from starsift.sources.scratch import materialize

BITS = 64
MAX_TERM_COUNT = 3
TILE_FINGERPRINTS = 1024

# Words of 1-3, 4-6 and 7+ characters get weights 1, 2 and 3, because longer words are rarer in any language.
_LENGTH_WEIGHTS = (1, 2, 3)
_CHARACTERS_PER_WEIGHT = 3
# Eight one-byte counters are packed into a BIGINT. This limit prevents overflow.
_MAX_VOTES_PER_BATCH = 127
_LOWEST_BIT_OF_EACH_BYTE = 0x0101010101010101


def simhash(text: Column) -> Column:
    """Compute a text's 64-bit fingerprint as a BIGINT. It depends only on the text and needs no shuffle.

    Each lower-cased word votes for the set bits of its hash and against the unset bits. Its weight is its frequency,
    capped at `MAX_TERM_COUNT`, times a length weight. Tied bits are 0. Null texts and texts with no words hash to 0.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), 0)
    terms = bind(F.sort_array(F.transform(words, _encode_term)), _cap_term_counts)
    bits = F.transform(
        bind(terms, _sum_bit_votes),
        lambda vote, bit: F.call_function("shiftleft", (vote > 0).cast("bigint"), bit),
    )
    return F.aggregate(
        bits,
        F.lit(0).cast("bigint"),
        lambda fingerprint, bit: fingerprint.bitwiseOR(bit),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `fingerprint` for every row, including duplicates and null ids. Other columns are ignored.

    Texts are never truncated. Null and empty texts hash to 0, and empty input produces an empty result.
    """
    return docs.select("doc_id", simhash(text_or_empty()).alias("fingerprint"))


def with_neighbours(rows: DataFrame, radius: int = 3, key_blocks: int = 3) -> DataFrame:
    """Add statistics on neighbours within Hamming distance `radius` to rows with `doc_id` and `fingerprint`.

    `n_near` counts the other rows in range, including equal fingerprints and duplicate rows. `first_near_id` is the
    smallest id among them and the row itself. Both replace existing columns. A null fingerprint is treated as 0.
    """
    key = F.coalesce("fingerprint", F.lit(0)).alias("fingerprint")
    packed = materialize(
        rows.drop("n_near", "first_near_id").select(
            "doc_id", key, F.struct("*").alias("row")
        )
    )
    groups = materialize(
        packed.groupBy("fingerprint").agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("id")
        )
    )
    neighbour_stats = (
        find_near_fingerprints(groups, radius, key_blocks)
        .groupBy("fingerprint")
        .agg(
            F.sum(
                F.expr("aggregate(near, 0L, (total, other) -> total + other.copies)")
            ).alias("others"),
            F.min(F.array_min("near.id")).alias("other_id"),
        )
    )
    group_stats = groups.join(neighbour_stats.hint("merge"), "fingerprint", "left")
    return join_groups_salted(
        packed, group_stats, "fingerprint", "copies", "doc_id", may_broadcast=False
    ).selectExpr(
        "row.*",
        "copies - 1 + coalesce(others, 0) AS n_near",
        "least(id, other_id) AS first_near_id",
    )


def find_near_fingerprints(
    fingerprints: DataFrame, radius: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Find all neighbours at Hamming distance 1 to `radius` in a table of distinct `fingerprint` values.

    The result has `fingerprint` and `near`, an array of input rows. A fingerprint may have several result rows,
    which together list each of its neighbours exactly once.

    The bits are split into `radius + key_blocks` blocks, so neighbours agree on at least `key_blocks` of them. Each
    combination of that many blocks is the key of one hash table. Large buckets are split into tiles, and each of
    their fingerprints is replicated to every tile. The tables are never broadcast, because they are many times
    larger than the stored fingerprints on which Spark bases its size estimate.
    """
    masks = F.lit(_table_masks(radius, key_blocks)).cast("array<bigint>")
    entries = fingerprints.select(
        "fingerprint", F.struct("*").alias("entry"), F.explode(masks).alias("mask")
    )
    entries = entries.withColumn(
        "bucket", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    bucket_sizes = entries.groupBy("mask", "bucket").count().filter("count > 1")
    candidates = materialize(
        shuffled_lookup(
            entries, bucket_sizes, ["mask", "bucket"], "fingerprint", "inner"
        )
    )

    tile_count = F.ceil(F.col("count") / TILE_FINGERPRINTS)
    tile = F.pmod(F.xxhash64("fingerprint"), tile_count).alias("tile")
    tiles = candidates.groupBy("mask", "bucket", tile).agg(
        F.collect_list("entry").alias("entries")
    )
    all_tiles = F.explode(F.sequence(F.lit(0), tile_count - 1)).alias("tile")
    probes = candidates.select("fingerprint", "mask", "bucket", all_tiles)

    def is_first_match(entry: Column) -> Column:
        diff_bits = entry["fingerprint"].bitwiseXOR(F.col("fingerprint"))
        first_matching_mask = F.get(
            F.filter(masks, lambda mask: mask.bitwiseAND(diff_bits) == 0), 0
        )
        return F.bit_count(diff_bits).between(1, radius) & (
            first_matching_mask == F.col("mask")
        )

    joined = probes.join(tiles.hint("merge"), ["mask", "bucket", "tile"])
    return joined.select(
        "fingerprint", F.filter("entries", is_first_match).alias("near")
    )


def _table_masks(radius: int, key_blocks: int) -> list[int]:
    """Return each hash table's key bitmask. Masking the key bits is equivalent to permuting them to the front."""
    num_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or num_blocks > BITS:
        raise ValueError(
            f"need radius >= 0, key_blocks >= 1 and at most {BITS} blocks in all"
        )
    block_masks = [
        (1 << BITS * (i + 1) // num_blocks) - (1 << BITS * i // num_blocks)
        for i in range(num_blocks)
    ]
    masks = (sum(combination) for combination in combinations(block_masks, key_blocks))
    return [int.from_bytes(mask.to_bytes(BITS // 8), signed=True) for mask in masks]


def _encode_term(word: Column) -> Column:
    """Encode a word as its hash, with its length weight in the two lowest bits."""
    weight = F.least(
        F.ceil(F.length(word) / _CHARACTERS_PER_WEIGHT), F.lit(_LENGTH_WEIGHTS[-1])
    )
    return F.shiftleft(F.xxhash64(word), 2).bitwiseOR(weight)


def _cap_term_counts(ordered: Column) -> Column:
    return F.filter(
        ordered,
        lambda term, index: ~F.get(ordered, index - MAX_TERM_COUNT).eqNullSafe(term),
    )


def _sum_bit_votes(terms: Column) -> Column:
    """Sum the term weights per bit, adding where a term's hash has the bit set and subtracting otherwise."""

    def add_votes_for_weight(votes: Column, weight: Column) -> Column:
        hashes = F.transform(
            F.filter(terms, lambda term: term.bitwiseAND(3) == weight),
            lambda term: F.xxhash64(term),
        )
        return bind(
            hashes, lambda bound_hashes: _add_votes(votes, bound_hashes, weight)
        )

    return F.aggregate(
        F.lit(list(_LENGTH_WEIGHTS)).cast("array<bigint>"),
        F.expr(f"array_repeat(0L, {BITS})"),
        add_votes_for_weight,
    )


def _add_votes(votes: Column, hashes: Column, weight: Column) -> Column:
    """Add the weighted votes of `hashes`, counting set bits in eight passes that each cover one bit of every byte."""

    def add_batch(totals: Column, batch: Column) -> Column:
        def count_bits(shift: int) -> Column:
            def add(packed: Column, term_hash: Column) -> Column:
                return packed + F.shiftrightunsigned(term_hash, shift).bitwiseAND(
                    _LOWEST_BIT_OF_EACH_BYTE
                )

            def unpack(packed: Column) -> Column:
                return F.array(
                    *(
                        F.shiftright(packed, offset).bitwiseAND(255)
                        for offset in range(0, BITS, 8)
                    )
                )

            return F.aggregate(batch, F.lit(0).cast("bigint"), add, unpack)

        bit_counts = F.concat(*(count_bits(shift) for shift in range(8)))
        return F.zip_with(
            totals,
            bit_counts,
            lambda total, count: total + weight * (2 * count - F.size(batch)),
        )

    starts = F.sequence(
        F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(_MAX_VOTES_PER_BATCH)
    )
    return F.aggregate(
        F.transform(starts, lambda start: F.slice(hashes, start, _MAX_VOTES_PER_BATCH)),
        votes,
        add_batch,
    )
