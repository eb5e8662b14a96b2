"""Score toxicity using weak supervision.

1. Labeling functions (seed lexicons, patterns and lexicons mined from any hand labels) vote on every document.
2. A generative label model estimates the accuracies and correlations of the labeling functions from all votes.
3. Its posterior labels train a linear classifier over words and stems, which also learns terms that no labeling
   function covers. Only this classifier is used for scoring, and the text is its only input.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrow import map_batches
from starsift.llm.batches import to_list_array, iter_byte_batches
from starsift.llm.corpus import broadcast_if_small, doc_key, filter_by_keys
from starsift.llm.label_model import LabelFit, fit_label_model, sigmoid
from starsift.llm.terms import find_term_occurrences, find_predictive_terms
from starsift.llm.toxicity_voters import (
    LEXICONS,
    PATTERNS,
    LabelingFunctions,
    hash_lexicons,
)
from starsift.sources.scratch import materialize, scratch_scope

MAX_VOTERS = 20

# Mine a term if its toxic rate has a chance probability of about e^-10 or less. The "sure" tier requires e^-25.
_MINED_SURPRISE_THRESHOLD = 10
_MIN_CONFIDENT_SIGNIFICANCE = 25
_LABELING_FUNCTIONS_PER_TIER = 3
_L2_PENALTY = 0.02
_L1_PENALTY = 0.3
_GRADIENT_STEPS = 600


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over per-term presence and an any-term indicator, with labeling function statistics."""

    terms: np.ndarray
    weights: np.ndarray
    any_term: float
    bias: float
    voters: list[str]
    accuracies: np.ndarray
    correlations: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null, empty and wordless texts are scored on the bias alone."""

        def predict_toxicity(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), self.bias)
            for row_slice, batch in iter_byte_batches(texts):
                rows, term_indices, _ = find_term_occurrences(batch, self.terms)
                logits[row_slice] += np.bincount(
                    rows, self.weights[term_indices], len(batch)
                )
                logits[row_slice][rows] += self.any_term
            return pa.array(sigmoid(logits))

        return map_batches(_sanitize_text(text), predict_toxicity, pa.float64())


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_training_rows: int = 20_000,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
) -> ToxicityModel:
    """Train a toxicity model on `docs` with optional hand `labels` (`doc_id`, `toxic`).

    Lexicon mining uses all labelled documents, and the labeling functions and label model use all documents. Only
    the classifier is fitted on a sample: at most `max_training_rows`, half from each class, selected by document
    hash. The significance threshold for terms is independent of corpus size. The model stores 16 bytes for each
    term supported by the hand labels or the sample.

    Null texts are treated as empty, and texts are never truncated. Labels with a null id or value are ignored.
    Conflicting labels for an id are resolved by majority vote, and ties are dropped. Duplicate rows are sampled
    once. A model trained on no documents gives every text a low score. Other columns are ignored.
    """
    with scratch_scope(docs.sparkSession):
        texts = docs.select(
            "doc_id",
            doc_key().alias("key"),
            _sanitize_text(F.col("text")).alias("text"),
        )
        hand_labels = broadcast_if_small(_resolve_hand_labels(docs, labels))
        labelled = filter_by_keys(texts, hand_labels, "doc_id").join(
            hand_labels, "doc_id"
        )
        labeling_functions = LabelingFunctions(
            {**hash_lexicons(lexicons), **_mine_lexicons(labelled)}, patterns
        )
        if len(labeling_functions.names) > MAX_VOTERS:
            raise ValueError(
                f"at most {MAX_VOTERS} voters, mined ones included, keep the table of ballots small"
            )
        votes = texts.select(
            "doc_id",
            "key",
            map_batches("text", labeling_functions.ballots, pa.int64()).alias("ballot"),
        )
        votes_with_labels = materialize(
            votes.join(hand_labels, "doc_id", "left").drop("doc_id")
        )
        fit, posteriors = _fit_and_apply_label_model(
            votes_with_labels, len(labeling_functions.names)
        )
        sampled_labels = F.broadcast(
            materialize(_stratified_sample(posteriors, max_training_rows))
        )
        sample = materialize(
            texts.select("key", "text")
            .join(sampled_labels, "key")
            .dropDuplicates(["key"])
        )

        significant_terms = _find_significant_terms(sample, least_lift=0.8)[
            "term"
        ].to_numpy()
        terms = np.union1d(
            significant_terms,
            np.concatenate(list(labeling_functions.lexicons.values())),
        )
        weights = _fit_logistic(_extract_features(sample, terms), len(terms))
        return ToxicityModel(
            terms,
            weights[:-2],
            *weights[-2:],
            labeling_functions.names,
            fit.accuracies,
            fit.correlations,
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with all their columns, in one pass with no shuffle."""
    return docs.filter(model.score(F.col("text")) < threshold)


def _sanitize_text(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _resolve_hand_labels(docs: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Return the majority `label` for each `doc_id`, casting the id to its type in `docs`."""
    if labels is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("label")).limit(0)
    doc_id = F.col("doc_id").try_cast(docs.schema["doc_id"].dataType).alias("doc_id")
    toxic_rates = labels.groupBy(doc_id).agg(
        F.avg(F.col("toxic").cast("double")).alias("share")
    )
    majority_labels = toxic_rates.filter("share != 0.5").select(
        "doc_id", (F.col("share") > 0.5).cast("double").alias("label")
    )
    return materialize(majority_labels)


def _find_significant_terms(examples: DataFrame, least_lift: float) -> pa.Table:
    return (
        find_predictive_terms(examples, least_lift)
        .filter(F.col("surprise") >= _MINED_SURPRISE_THRESHOLD)
        .toArrow()
    )


def _mine_lexicons(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Mine high-precision toxic terms, bucketed into several labeling functions that can corroborate each other."""
    term_stats = _find_significant_terms(labelled, least_lift=0.9)
    terms = term_stats["term"].to_numpy()
    is_confident = term_stats["surprise"].to_numpy() >= _MIN_CONFIDENT_SIGNIFICANCE
    return {
        f"{tier}_terms_{bucket}": terms[
            tier_mask & (terms % _LABELING_FUNCTIONS_PER_TIER == bucket)
        ]
        for tier, tier_mask in (("sure", is_confident), ("likely", ~is_confident))
        for bucket in range(_LABELING_FUNCTIONS_PER_TIER)
    }


def _fit_and_apply_label_model(
    votes: DataFrame, num_labeling_functions: int
) -> tuple[LabelFit, DataFrame]:
    """Fit the label model and assign each document its posterior `label` and the size of its predicted class."""
    vote_counts = votes.groupBy("ballot", "label").count().toArrow()
    sorted_counts = vote_counts.sort_by(
        [("ballot", "ascending"), ("label", "ascending")]
    )
    vote_masks, hand_labels, counts = (
        sorted_counts[name].to_numpy() for name in ("ballot", "label", "count")
    )
    fit = fit_label_model(
        (vote_masks[:, None] >> np.arange(num_labeling_functions) & 1).astype(bool),
        counts,
        hand_labels,
    )
    is_toxic = fit.posteriors >= 0.5
    predictions = {
        "cast": vote_masks,
        "known": sorted_counts["label"],
        "posterior": fit.posteriors,
        "class_size": np.where(
            is_toxic, counts[is_toxic].sum(), counts[~is_toxic].sum()
        ),
    }
    posterior_lookup = F.broadcast(
        votes.sparkSession.createDataFrame(pa.table(predictions))
    )
    labelled = votes.join(
        posterior_lookup, F.expr("ballot = `cast` AND label <=> known")
    )
    return fit, labelled.select("key", F.col("posterior").alias("label"), "class_size")


def _stratified_sample(posteriors: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to half of `max_rows` per class. `stands_for` is the number of documents each row represents."""
    toxic, non_toxic = (
        posteriors.filter(class_filter)
        .orderBy(F.xxhash64("key"), "key")
        .limit(max_rows // 2)
        for class_filter in ("label >= 0.5", "label < 0.5")
    )
    sample_weight = F.greatest(F.col("class_size") / max(max_rows // 2, 1), F.lit(1.0))
    return toxic.union(non_toxic).select(
        "key", "label", sample_weight.alias("stands_for")
    )


def _extract_features(sample: DataFrame, terms: np.ndarray) -> pa.Table:
    """Collect the sample, replacing each text with the indices of the `terms` it contains."""

    def get_term_indices(texts: pa.Array) -> pa.Array:
        chunks = []
        for _, batch in iter_byte_batches(texts):
            rows, term_indices, _ = find_term_occurrences(batch, terms)
            chunks.append(
                to_list_array(
                    term_indices[np.argsort(rows, kind="stable")],
                    np.bincount(rows, minlength=len(batch)),
                )
            )
        return pa.concat_arrays(chunks)

    features = map_batches("text", get_term_indices, pa.list_(pa.int64())).alias(
        "terms"
    )
    return (
        sample.select(F.xxhash64("key").alias("lot"), "label", "stands_for", features)
        .toArrow()
        .sort_by("lot")
    )


def _fit_logistic(sample: pa.Table, num_terms: int) -> np.ndarray:
    """Fit elastic-net logistic regression on soft labels using accelerated projected gradient descent.

    Feature weights are non-negative so that benign text cannot offset toxic terms. The last two coefficients are
    the any-term weight, since the first match is more informative than later ones, and the bias, which one
    synthetic non-toxic example keeps finite.
    """
    term_lists = sample["terms"].combine_chunks()
    labels = np.r_[sample["label"].to_numpy(), 0.05]
    sample_weights = np.r_[sample["stands_for"].to_numpy(), 1]
    importance = sample_weights / sample_weights.mean()
    sample_indices = np.arange(len(labels))
    lengths = term_lists.value_lengths().to_numpy()
    rows = np.r_[
        np.repeat(sample_indices[:-1], lengths), np.flatnonzero(lengths), sample_indices
    ]
    cols = np.r_[
        term_lists.flatten().to_numpy(),
        np.repeat(
            [num_terms, num_terms + 1], [np.count_nonzero(lengths), len(sample_indices)]
        ),
    ]
    penalty_mask = np.arange(num_terms + 2) <= num_terms
    curvature = (
        np.bincount(cols, (importance * np.bincount(rows))[rows]) / 4 + _L2_PENALTY
    )

    weights = lookahead = np.zeros(num_terms + 2)
    for step in range(_GRADIENT_STEPS):
        errors = importance * (sigmoid(np.bincount(rows, lookahead[cols])) - labels)
        unprojected = (
            lookahead
            - (
                np.bincount(cols, errors[rows])
                + penalty_mask * (_L2_PENALTY * lookahead + _L1_PENALTY)
            )
            / curvature
        )
        prev_weights = weights
        weights = np.where(penalty_mask, np.maximum(unprojected, 0), unprojected)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
