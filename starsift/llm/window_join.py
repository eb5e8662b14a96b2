"""Hash join between the token windows of documents and benchmark items, in pure Spark SQL.

Many items and documents can share boilerplate such as "which of the following is the best answer". Joining on such
a frequent window would produce their cross product. Instead, a document containing one must also match a short,
infrequent token run of the item at the same alignment. A match on boilerplate alone cannot be attributed to a
specific item, so items with the same boilerplate share one representative. No window is dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.corpus import filter_by_keys, join_groups_salted, join_sparse
from starsift.llm.templates import PLAIN, TEMPLATE, canonical_tokens, is_slot, tokenize
from starsift.sources.scratch import materialize

# Shorter runs of consecutive matching tokens are treated as coincidental.
MIN_RUN_LENGTH = 4
# A window or run with more occurrences than this in the benchmark is considered frequent.
FREQUENT_WINDOW_THRESHOLD = 8

_MIN_LITERALS = 3
_HIT_COLUMNS = ["key", "item_no", "form", "length", "start - item_start AS shift"]


def tokenize_both_forms(texts: DataFrame) -> DataFrame:
    """Explode each row into its plain and template `form`, replacing `text` with `tokens` and `hashed` tokens."""
    forms = texts.withColumn("form", F.explode(F.lit([PLAIN, TEMPLATE])))
    text = F.col("text")
    form = F.col("form")
    # Emit the array from a generator so that Spark does not recompute it in filters inferred from later generators.
    hashed = forms.withColumn(
        "hashed", F.explode_outer(F.array(canonical_tokens(text, form)))
    )
    return hashed.withColumn("tokens", tokenize(text, form)).drop("text")


def find_window_hits(
    texts: DataFrame, items: DataFrame, width: int, min_overlap: int
) -> DataFrame:
    """Find candidate matches of `texts` (`key`, `text`) to `items` (`tokenize_both_forms` plus `item_no`, `length`).

    Each hit has the `key`, the item, its offset in the text (`shift`), and the number of items it represents
    (`alike_items`). Texts are probed at every token, for every window width in the index. Template windows that are
    nearly all slots would match any numeric table, so they are matched by their plain form instead.
    """
    windows = _explode_windows(items, F.array(F.least("length", F.lit(width))))
    slot_count = F.size(F.filter("window", is_slot))
    index = _build_window_index(
        windows.filter(
            (slot_count == 0) | (F.col("width") - slot_count >= _MIN_LITERALS)
        )
    )
    widths = F.lit(
        sorted(size for (size,) in index.select("width").distinct().collect())
    ).cast("array<int>")
    frequent = index.filter("is_crowded")

    probes = _explode_windows(tokenize_both_forms(texts), widths).select(
        "key", "start", "hash"
    )
    entries = index.filter("NOT is_crowded").withColumn("alike_items", F.lit(1))
    if frequent.isEmpty():
        return (
            join_sparse(probes, entries, "hash")
            .selectExpr(*_HIT_COLUMNS, "alike_items")
            .distinct()
        )

    runs = _build_window_index(
        _explode_windows(
            items.join(frequent, "item_no", "left_semi"),
            F.array(F.least("length", F.lit(MIN_RUN_LENGTH))),
        )
    )
    representative_entries = frequent.join(
        _select_template_representatives(items, runs.filter("is_crowded"), min_overlap),
        "item_no",
    )
    frequent_hashes = frequent.select("hash").distinct()
    entries = materialize(
        entries.unionByName(representative_entries).unionByName(
            frequent_hashes, allowMissingColumns=True
        )
    )
    matches = materialize(join_sparse(probes, entries, "hash"))
    occurrences = matches.filter("item_no IS NULL").select(probes.columns)
    extended = _extend_hits(texts, runs.filter("NOT is_crowded"), frequent, occurrences)
    hits = (
        matches.filter("item_no IS NOT NULL")
        .selectExpr(*_HIT_COLUMNS, "alike_items")
        .union(extended.selectExpr("*", "1"))
    )
    return hits.groupBy(extended.columns).agg(F.max("alike_items").alias("alike_items"))


def _explode_windows(df: DataFrame, widths: Column) -> DataFrame:
    """Return one row per sliding `window` over the canonical tokens, with its `width`, `start` and `hash`."""
    # Slice windows from exploded rows because that supports codegen, whereas `transform` is interpreted.
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("hashed") - F.col("width") + 1, F.lit(1))
    )
    return (
        df.withColumn("width", F.explode(widths))
        .withColumn("start", F.explode(starts))
        .withColumn("window", F.slice("hashed", F.col("start"), F.col("width")))
        .withColumn("hash", F.xxhash64("form", "window"))
    )


def _build_window_index(windows: DataFrame) -> DataFrame:
    """Index the item windows by `hash`, flagging frequent ones as `is_crowded`."""
    entries = materialize(
        windows.selectExpr(
            "hash", "item_no", "form", "length", "width", "start AS item_start"
        )
    )
    counted = join_groups_salted(
        entries, entries.groupBy("hash").count(), "hash", "count", "item_no"
    )
    return materialize(
        counted.select(
            *entries.columns,
            (F.col("count") > FREQUENT_WINDOW_THRESHOLD).alias("is_crowded")
        )
    )


def _select_template_representatives(
    items: DataFrame, frequent_runs: DataFrame, min_overlap: int
) -> DataFrame:
    """Group items by the tokens in their frequent runs. Return one `item_no` per group and its size, `alike_items`.

    Slots are compared by the first position of their value, which determines the consistent substitutions. Shared
    text that is too short to count as a leak on its own needs no representative.
    """
    covered = frequent_runs.selectExpr(
        "item_no", "explode(sequence(item_start, item_start + width - 1)) AS at"
    )
    shared = items.join(
        covered.groupBy("item_no").agg(
            F.sort_array(F.collect_set("at")).alias("places")
        ),
        "item_no",
    )
    eligible = shared.withColumn(
        "needed", F.least("length", F.lit(min_overlap))
    ).filter("size(places) >= needed")
    with_shared_tokens = eligible.withColumn(
        "kept", F.expr("transform(places, place -> element_at(tokens, place))")
    )

    def build_token_signature(position: Column) -> Column:
        token = F.element_at("hashed", position)
        first_occurrence = F.when(
            is_slot(token), F.array_position("kept", F.element_at("tokens", position))
        )
        return F.struct(position - F.get("places", 0), token, first_occurrence)

    groups = with_shared_tokens.groupBy(
        "form", "needed", F.transform("places", build_token_signature)
    )
    representatives = groups.agg(
        F.expr("min_by(item_no, tokens) AS item_no"),
        F.expr("int(count(*)) AS alike_items"),
    )
    return representatives.select("item_no", "alike_items")


def _extend_hits(
    texts: DataFrame,
    runs: DataFrame,
    frequent_windows: DataFrame,
    occurrences: DataFrame,
) -> DataFrame:
    """Return the hits on infrequent runs that align with an occurrence of one of the item's frequent windows."""
    probes = _explode_windows(
        tokenize_both_forms(filter_by_keys(texts, occurrences, "key")),
        F.lit([MIN_RUN_LENGTH]),
    )
    run_hits = (
        join_sparse(probes.select("key", "start", "hash"), runs, "hash")
        .selectExpr(*_HIT_COLUMNS)
        .distinct()
    )
    candidates = run_hits.join(
        frequent_windows.select("item_no", "item_start", "hash"), "item_no"
    )
    expected_occurrences = candidates.withColumn("start", F.expr("item_start + shift"))
    return expected_occurrences.join(
        occurrences, occurrences.columns, "left_semi"
    ).select(run_hits.columns)
