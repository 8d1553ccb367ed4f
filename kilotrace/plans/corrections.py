"""Apply interviewer corrections (upserts and deletes) to the trip diary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc_nulls_last

from kilotrace.operators.joins import anti_join
from kilotrace.operators.ranking import top_n_per_key
from kilotrace.plans.trips import TRIP_KEY_COLUMNS

CHANGE_COLUMNS = ("change_id", "edited_at", "change_kind")


def filter_supported_changes(corrections: DataFrame) -> DataFrame:
    return corrections.filter("change_kind IN ('delete', 'upsert')")


def latest_change_order() -> list[Column]:
    """Return the sort order that puts a trip's latest change first and unedited rows last."""
    return [desc_nulls_last("edited_at"), desc_nulls_last("change_id")]


def get_latest_changes(corrections: DataFrame) -> DataFrame:
    """Return the latest supported change per trip, regardless of duplicate or out-of-order delivery."""
    return top_n_per_key(
        filter_supported_changes(corrections), TRIP_KEY_COLUMNS, latest_change_order()
    )


def apply_corrections(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge corrections into the raw diary. Each change replaces or deletes all rows of its trip."""
    changes = get_latest_changes(corrections)
    upserts = changes.filter("change_kind = 'upsert'").drop(*CHANGE_COLUMNS)
    return anti_join(trips, changes, TRIP_KEY_COLUMNS).unionByName(
        upserts, allowMissingColumns=True
    )
