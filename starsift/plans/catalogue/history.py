"""SCD Type 2 product history, preserving the versions that upserts overwrite."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.keyed import last_per_key
from starsift.operators.ordering import with_position

TRACKED_COLUMNS = ["title", "brand", "sku", "category_url"]


def build_product_versions(records: DataFrame) -> DataFrame:
    """Return one row per run of a URL's consecutive product records with unchanged `TRACKED_COLUMNS`.

    Adjacent records are found with a self-join on position rather than a window, so even a URL with a
    third of all records is distributed across the cluster.
    """
    tracked = records.select(
        "url", "fetched_at", "record_id", F.struct(*TRACKED_COLUMNS).alias("state")
    )
    deduplicated = last_per_key(tracked, ["url", "fetched_at"], ["record_id"])
    observations = with_position(deduplicated, ["fetched_at"], ["url"])
    previous_states = observations.selectExpr(
        "url", "position + 1 AS position", "state AS previous_state"
    )
    changes = observations.join(previous_states, ["url", "position"], "left").filter(
        "NOT state <=> previous_state"
    )

    version_starts = changes.selectExpr(
        "url",
        "state",
        "fetched_at AS valid_from",
        "position AS start",
        "group_size AS all_sightings",
    )
    versions = with_position(version_starts, ["start"], ["url"])
    next_versions = versions.selectExpr(
        "url", "position - 1 AS position", "valid_from AS valid_to", "start AS stop"
    )
    return versions.join(next_versions, ["url", "position"], "left").selectExpr(
        "url",
        "int(position + 1) AS version",
        "state.*",
        "valid_from",
        "valid_to",
        "coalesce(stop, all_sightings) - start AS sightings",
    )
