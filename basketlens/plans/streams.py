"""Streaming and incremental jobs over a folder of raw tables.

Each job keeps its state under a fresh run folder of the session's work folder
and reads the raw tables under ``root`` as file streams until everything there
has been read; the result is the table as written. On a cluster, the same
:class:`~basketlens.streaming.incremental.HouseholdState` is pointed at a fixed
shared folder and the streams run continuously (``available_now=False``) or on a
schedule; a restart resumes from the stream checkpoints in that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.session import new_run_dir
from basketlens.streaming.incremental import (HouseholdState, stream_path, update_baskets,
                                              update_customer_features, update_households)

# Most files one micro-batch reads, so a large backlog is applied in bounded
# batches, each committed before the next starts.
FILES_PER_BATCH = 1000


def _state(spark: SparkSession, job: str) -> HouseholdState:
    return HouseholdState(spark, new_run_dir(spark, job))


def streaming_basket_fact(spark: SparkSession, root: str) -> DataFrame:
    """basket_fact kept by upserting each micro-batch of lines into a keyed table."""
    state = _state(spark, "streaming_basket_fact")
    update_baskets(state, stream_path(root, "transaction_data"), FILES_PER_BATCH)
    return state.basket_fact()


def streaming_household_spend(spark: SparkSession, root: str) -> DataFrame:
    """Running spend, distinct baskets and last day per household from streamed lines."""
    state = _state(spark, "streaming_household_spend")
    update_households(state, stream_path(root, "transaction_data"), FILES_PER_BATCH)
    return state.household_spend()


def incremental_customer_features(spark: SparkSession, root: str) -> DataFrame:
    """customer_features refreshed by merging changed household rows as lines,
    redemptions and demographics arrive."""
    state = _state(spark, "incremental_customer_features")
    update_customer_features(state, stream_path(root, "transaction_data"),
                             stream_path(root, "coupon_redempt"),
                             stream_path(root, "hh_demographic"), FILES_PER_BATCH)
    return state.customer_features()
