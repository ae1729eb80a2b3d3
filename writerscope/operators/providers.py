"""Provider (entity) table helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from writerscope.functions.labels import writer_label

#: The thirteen numeric provider measures, in the fixed order the
#: correlation filter and the feature table use.
PROVIDER_MEASURES = (
    "power_score", "target_trx", "shared_trx", "called_when_suggested_pct", "total_calls",
    "specialty_score", "tenure_years", "referral_score", "refill_flag", "early_stop_flag",
    "switch_flag", "line2_flag", "line3_flag",
)

#: Patient-behaviour columns; they hold counts, not booleans.
FLAG_COLUMNS = ("refill_flag", "early_stop_flag", "switch_flag", "line2_flag", "line3_flag")


def distinct_providers(hcp: DataFrame, key: str = "hcp_id") -> DataFrame:
    """One row per provider id.

    Extracts repeat some provider rows verbatim; rows sharing an id are
    copies, so keeping any one is exact.  This is a single shuffle on the key
    with map-side de-duplication.
    """
    return hcp.dropDuplicates([key])


def labelled_examples(hcp: DataFrame, measures=PROVIDER_MEASURES) -> DataFrame:
    """Distinct providers with the writer label and NULL-free measures."""
    providers = distinct_providers(hcp)
    return providers.select(
        "hcp_id", writer_label().alias("label"),
        *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in measures])


def attach_segment(features: DataFrame, hcp: DataFrame, key: str = "hcp_id") -> DataFrame:
    """Make sure ``features`` carries ``hcp_segment``: fetch it by provider
    id from the provider table when absent.  Raises when neither has it."""
    if "hcp_segment" in features.columns:
        return features
    if "hcp_segment" not in hcp.columns:
        raise ValueError("hcp_segment is in neither the features nor the provider table")
    return features.join(distinct_providers(hcp, key).select(key, "hcp_segment"), key, "left")
