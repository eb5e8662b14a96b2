"""The corpus operators applied to the tables of an input folder, with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import warc
from starsift.llm.corpus import read_table
from starsift.llm.credentials import RULES, find_credentials
from starsift.llm.decontamination import flag_contamination
from starsift.llm.jaccard_join import cluster_near_duplicates
from starsift.llm.line_dedup import remove_repeated_chunks
from starsift.llm.mixing import MixPlan, plan_mix, assign_cyclic_weights
from starsift.llm.sharding import plan_shards
from starsift.llm.simhash_dedup import cluster_by_simhash
from starsift.llm.token_counts import count_tokens
from starsift.llm.token_links import link_tokens
from starsift.llm.toxicity import ToxicityModel, train_toxicity
from starsift.llm.whitening import fit_whitening
from starsift.sources.scratch import materialize, scratch_path

SHARDS = 16
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
FOLDS = 5
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", TOKENIZER)
WHITENED_COMPONENTS = 16
# Scale (steps per unit) and zero point for quantising embeddings to integers.
QUANTISATION_STEPS = 64
QUANTISATION_ZERO_POINT = 1_000_000


def is_held_out() -> Column:
    """Return whether a document is in the evaluation split (one in five ids). Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> ToxicityModel:
    """Train a toxicity model on `docs` and the folder's labels, excluding the held-out split."""
    return train_toxicity(
        docs, read_table(spark, folder, "labels").filter(~is_held_out())
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with a budget of 1.5 times the corpus, at most two epochs, and cyclic source weights 3, 1, 2."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )


def credential_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest of the strong-rule matches.

    Strong-rule spans cover the full match, so an assignment extends from its name to the end of its value.
    """
    strong_kinds = [rule.kind for rule in RULES if not rule.weak]

    def expand_strong_span(span: Column) -> Column:
        return span.withField(
            "start",
            F.when(span["kind"].isin(strong_kinds), span["match_start"]).otherwise(
                span["start"]
            ),
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    matches = find_credentials(read_table(spark, folder, "documents"))
    return matches.withColumn(
        "spans", F.sort_array(F.transform("spans", expand_strong_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(F.array_compact("spans.partner_start")).cast("bigint").alias("n_linked"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and links, at a Jaccard threshold of 0.75 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, folder, "documents")).drop("key")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot. Byte balancing has no rule for adding a shard, so `grown_shard` is null."""
    plan = plan_shards(read_table(spark, folder, "documents"), SHARDS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "tokens",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names and units."""
    return flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the context window."""
    return count_tokens(
        read_table(spark, folder, "documents"), TOKENIZER, CONTEXT_TOKENS
    )


def source_mix_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mix uses from each document."""
    return plan_standard_mix(read_table(spark, folder, "documents")).usage()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    score = train_toxicity_model(spark, docs, folder).score(F.col("text"))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives, then read back and report each record. Corruption raises an error."""
    archives = warc.write_archives(
        read_table(spark, folder, "pages"), scratch_path(spark)
    )
    records = warc.read_verified_records(archives)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(read_table(spark, folder, "documents"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 2."""
    clusters = cluster_by_simhash(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project each quantised embedding onto the leading whitened components, fitted on the `n` distinct vectors.

    `deviation` is the exact squared distance from the mean times n squared, or null on BIGINT overflow.
    Vectors that `fit_whitening` excludes or that are too large to quantise produce no rows, nor do zero-variance
    components. Null ids and duplicate rows are processed normally, and other columns are ignored.
    """
    quantised = _quantise_embeddings(read_table(spark, folder, "embeddings"))
    distinct_vectors = materialize(quantised.select("levels").distinct())
    whitening = fit_whitening(distinct_vectors, "levels", WHITENED_COMPONENTS)
    training_vectors = distinct_vectors.filter(
        F.size("levels") == len(whitening.moments.origin)
    )
    whitened = quantised.select(
        "vec_id",
        _deviation(training_vectors, whitening.moments.count).alias("deviation"),
        whitening.apply(spark, F.col("levels")).alias("coordinates"),
    )
    return whitened.select(
        "*", F.posexplode("coordinates").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitening.moments.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(whitening.explained), F.col("place")).alias("explained"),
        F.lit(whitening.identity_error(training_vectors, "levels")).alias(
            "identity_error"
        ),
    )


def tokenizer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each document's byte-level and SentencePiece tokens align, and how typical that alignment is."""
    return link_tokens(
        read_table(spark, folder, "documents"), *ALIGNED_TOKENIZERS
    ).per_document()


def _quantise_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and integer `levels` for every embedding whose values are all finite and in range."""
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>"))
    # NaN sorts above all other values, and array_contains returns null if there is no match and the array has a null.
    limit = 9e18 / QUANTISATION_STEPS
    has_no_null = ~F.array_contains("embedding", float("inf"))
    valid = vectors.filter(
        (F.array_max("embedding") < limit)
        & (F.array_min("embedding") > -limit)
        & has_no_null
    )
    levels = F.transform(
        "embedding", lambda x: F.floor(QUANTISATION_STEPS * x) + QUANTISATION_ZERO_POINT
    )
    return valid.select("vec_id", levels.alias("levels"))


def _deviation(vectors: DataFrame, count: int) -> Column:
    totals = (
        vectors.select(F.posexplode("levels"))
        .groupBy("pos")
        .agg(F.try_sum("col"))
        .collect()
    )
    sums = F.lit([total for _, total in sorted(totals)]).cast("array<bigint>")
    diffs = F.zip_with(
        "levels",
        sums,
        lambda level, total: F.try_subtract(F.try_multiply(level, F.lit(count)), total),
    )
    return F.aggregate(
        diffs,
        F.lit(0).cast("bigint"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
