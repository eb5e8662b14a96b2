"""Detect benchmark contamination in pure Spark SQL, including items with changed numbers, names or units.

Token windows (n-grams) are hashed and joined in two forms: templates, and plain words to catch copies that differ
in case. Each hit aligns an item with a position in a document, where the two are compared token by token. A
rewritten item must fill its slots consistently: each value has a single replacement, and distinct names stay distinct.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.binding import bind
from starsift.llm.corpus import (
    doc_key,
    filter_by_keys,
    join_groups_salted,
    text_or_empty,
    exclude_documents,
)
from starsift.llm.templates import NAME, TEMPLATE, is_slot, to_template_token, tokenize
from starsift.llm.window_join import (
    MIN_RUN_LENGTH,
    tokenize_both_forms,
    find_window_hits,
)
from starsift.sources.scratch import materialize

_IS_LEAK = "verdict IN ('verbatim', 'rewritten')"
# Ignore short runs of matching tokens, unless the run covers the entire alignment.
_SHORT_RUN_OR_MISMATCH = f"(?!^1+$)(?<!1)1{{1,{MIN_RUN_LENGTH - 1}}}(?!1)|0"
_HITS_PER_ROW = 1000


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for classifying a match as a benchmark leak.

    A leak requires `tokens` matching tokens (or all tokens of a shorter item), `window` of them consecutive.
    `window` is the n-gram size used for hashing; shorter items are hashed whole. Items shorter than `fewest_tokens`
    are still reported, but not as leaks. `consistency` is the minimum fraction of slot values that must be
    substituted consistently.
    """

    tokens: int = 13
    window: int = 8
    consistency: float = 0.8
    fewest_tokens: int = 3

    def __post_init__(self) -> None:
        if not MIN_RUN_LENGTH <= self.window <= self.tokens:
            raise ValueError(f"need {MIN_RUN_LENGTH} <= window <= tokens")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return the best alignment for each matching pair of document and `benchmark` item (`item_id`, `text`).

    Output columns are `doc_id`, the document's `key`, `item_id`, `shift` (the token offset where the item would
    start), `matched_tokens`, `changed_slots`, `consistency`, `alike_items` and `verdict`, which is one of:

    - `verbatim`: enough tokens match literally and no slot differs.
    - `rewritten`: not verbatim, but enough tokens match literally or the slots are consistent.
    - `inconsistent`: the same phrasing is used for a different question. Not a leak.
    - `uninformative`: the item is too short to be conclusive. Not a leak.

    Wording shared by many items is reported for one representative item, with the item count in `alike_items`.
    """
    tokenized = tokenize_both_forms(
        benchmark.select("item_id", text_or_empty().alias("text"))
    ).distinct()
    numbered = tokenized.selectExpr(
        "*", "size(tokens) AS length", "monotonically_increasing_id() AS item_no"
    )
    items = materialize(numbered.filter("length > 0"))
    texts = docs.select(doc_key().alias("key"), text_or_empty().alias("text"))
    hits = materialize(find_window_hits(texts, items, criteria.window, criteria.tokens))

    classified = _classify_alignments(_align_hits(texts, items, hits), criteria)
    rank_key = f"struct({_IS_LEAK}, matched_tokens, verdict = 'verbatim', -shift, consistency, alike_items)"
    value_columns = ", ".join(
        name for name in classified.columns if name not in ("key", "item_id")
    )
    best = classified.groupBy("key", "item_id").agg(
        F.expr(f"max_by(struct({value_columns}), {rank_key}) AS best")
    )
    return best.select("key.doc_id", "key", "item_id", "best.*")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, `n_rewritten` and the maximum `matched_tokens` per input row.

    Null and empty documents are never flagged, and null and empty items match nothing. By default, items of one or
    two words do not flag a document. Texts are scanned in full regardless of length, ignoring case, spacing and
    punctuation. Null IDs and duplicate rows are processed normally, and duplicate items count once. An empty
    benchmark flags nothing, and empty `docs` returns no rows. Other columns are ignored.
    """
    leaks_by_doc = find_leaks(docs, benchmark, criteria).filter(_IS_LEAK).groupBy("key")
    leak_stats = leaks_by_doc.agg(
        F.count("*").alias("n_items"),
        F.count_if(F.col("verdict") == "rewritten").alias("n_rewritten"),
        F.max("matched_tokens").alias("matched_tokens"),
    )
    all_docs = (
        docs.select(doc_key().alias("key")).join(leak_stats, "key", "left").fillna(0)
    )
    return all_docs.selectExpr(
        "key.doc_id",
        "n_items > 0 AS contaminated",
        "n_items",
        "n_rewritten",
        "matched_tokens",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the documents that `flag_contamination` would flag, preserving all columns."""
    return exclude_documents(
        docs, find_leaks(docs, benchmark, criteria).filter(_IS_LEAK)
    )


def _align_hits(texts: DataFrame, items: DataFrame, hits: DataFrame) -> DataFrame:
    """Align the item and document tokens for each hit, returning them in the `pairs` column."""
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy("form", "item_no", "shift")
    )
    grouped_hits = hits.withColumn(
        "bundle", F.floor(row_number / _HITS_PER_ROW)
    ).groupBy("key", "form", "bundle")
    batches = grouped_hits.agg(
        F.collect_list(F.struct("item_no", "length", "shift", "alike_items")).alias(
            "places"
        )
    )

    def extract_passages(tokens: Column) -> Column:
        def with_passage(hit: Column) -> Column:
            shift = hit["shift"]
            passage = F.slice(
                tokens,
                F.greatest(shift, F.lit(0)) + 1,
                hit["length"] + F.least(shift, F.lit(0)),
            )
            return hit.withField("passage", passage).dropFields("length")

        return F.transform("places", with_passage)

    def pair_tokens(item_token: Column, doc_token: Column) -> Column:
        def match_slot_type(slot_type: Column) -> Column:
            return F.when(
                is_slot(slot_type) & (slot_type == to_template_token(doc_token)),
                slot_type,
            )

        slot = F.when(
            F.col("form") == TEMPLATE,
            bind(to_template_token(item_token), match_slot_type),
        )
        return F.struct(
            F.lower(item_token).alias("given"),
            F.lower(doc_token).alias("found"),
            slot.alias("slot"),
        )

    matched_docs = (
        filter_by_keys(texts, hits, "key").dropDuplicates(["key"]).join(batches, "key")
    )
    passages = matched_docs.select(
        "key", F.inline(bind(tokenize(F.col("text"), F.col("form")), extract_passages))
    )
    matched_items = items.join(
        hits.groupBy("item_no").agg(F.count("*").alias("hits")), "item_no"
    )
    pairs = F.zip_with(
        F.expr("slice(tokens, greatest(-shift, 0) + 1, size(passage))"),
        "passage",
        pair_tokens,
    )
    aligned = join_groups_salted(passages, matched_items, "item_no", "hits", "key")
    return aligned.select(
        "key", "item_id", "shift", "alike_items", "length", pairs.alias("pairs")
    )


def _classify_alignments(aligned: DataFrame, criteria: LeakCriteria) -> DataFrame:
    def count_matching_tokens(condition: str) -> Column:
        match_mask = F.expr(
            f"array_join(transform(pairs, p -> if({condition}, '1', '0')), '')"
        )
        return F.length(F.regexp_replace(match_mask, _SHORT_RUN_OR_MISMATCH, ""))

    metrics = {
        "needed": F.least("length", F.lit(criteria.tokens)),
        "equal_tokens": count_matching_tokens("p.given = p.found"),
        "matched_tokens": count_matching_tokens(
            "p.given = p.found OR p.slot IS NOT NULL"
        ),
        "bindings": F.expr("array_distinct(filter(pairs, p -> p.slot IS NOT NULL))"),
    }
    scored = materialize(aligned.withColumns(metrics).drop("pairs"))
    # Distinct numbers or units may map to the same replacement, but distinct names must not.
    names = F.filter("bindings", lambda binding: binding["slot"] == NAME)["found"]
    num_non_colliding = (
        F.size("bindings") - F.size(names) + F.size(F.array_distinct(names))
    )
    num_consistent = F.least(
        F.size(F.array_distinct("bindings.given")), num_non_colliding
    )
    consistency = F.coalesce(
        F.try_divide(num_consistent, F.size("bindings")), F.lit(1.0)
    )
    num_changed = F.expr("size(filter(bindings, b -> b.given != b.found))")
    is_copy = F.expr("equal_tokens >= needed")
    verdict = (
        F.when(F.col("length") < criteria.fewest_tokens, "uninformative")
        .when(is_copy & (num_changed == 0), "verbatim")
        .when(is_copy | (consistency >= criteria.consistency), "rewritten")
        .otherwise("inconsistent")
    )
    return scored.filter("matched_tokens >= needed").select(
        *("key", "item_id", "shift", "matched_tokens"),
        num_changed.alias("changed_slots"),
        consistency.alias("consistency"),
        "alike_items",
        verdict.alias("verdict"),
    )
