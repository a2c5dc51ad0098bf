"""Stateful streaming operators that keep per-key state in Spark's state store.

Each micro-batch looks up only the keys it contains and emits their updated rows, so its cost depends on the batch
size rather than the total number of keys. Rows are pre-aggregated before the shuffle to limit skew from hot keys.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct, timestamp_micros, transform
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from earshot.operators.feeds import SEEDS

_SEED_STATE_SCHEMA = "seed_tracks array<bigint>, seed_times array<bigint>"
_LISTENER_COLUMNS = pd.Index(["user_id", "seed_tracks", "seed_times"])


def update_listener_seeds(views_df: DataFrame, max_seeds: int = SEEDS) -> DataFrame:
    """Emit ``seed_tracks`` and ``seed_times`` for each listener whose most recently viewed distinct tracks change.

    An evicted track can only re-enter through a newer view, so the state holds at most ``max_seeds`` views per
    listener, and late or duplicate events need no special handling.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _get_latest_views_per_user(
                pa.table(batch), max_seeds
            ).to_batches()

    def update_state(
        key: tuple[str], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        seeds = previous_seeds = list(zip(*state.get)) if state.exists else []
        for pdf in pdf_iter:
            sorted_views = sorted(
                [*seeds, *zip(pdf["track_id"].tolist(), pdf["time"].tolist())],
                key=lambda view: view[1],
            )
            seeds = sorted(
                dict(sorted_views).items(), key=lambda view: (-view[1], view[0])
            )[:max_seeds]
        if seeds != previous_seeds:
            track_ids, timestamps = map(list, zip(*seeds))
            state.update((track_ids, timestamps))
            yield pd.DataFrame(
                np.array([(*key, track_ids, timestamps)], object),
                columns=_LISTENER_COLUMNS,
                dtype=object,
            )

    events_df = views_df.selectExpr(
        "user_id", "track_id", "unix_micros(last_viewed) as time"
    )
    return (
        events_df.mapInArrow(pre_aggregate, events_df.schema)
        .groupBy("user_id")
        .applyInPandasWithState(
            update_state,
            f"user_id string, {_SEED_STATE_SCHEMA}",
            _SEED_STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("seed_times", transform("seed_times", timestamp_micros))
    )


def _get_latest_views_per_user(views: pa.Table, limit: int) -> pa.Table:
    latest_per_track = views.group_by(
        ["user_id", "track_id"], use_threads=False
    ).aggregate([("time", "max")])
    sorted_views = latest_per_track.sort_by(
        [
            ("user_id", "ascending"),
            ("time_max", "descending"),
            ("track_id", "ascending"),
        ]
    )
    keep_mask = np.ones(len(sorted_views), bool)
    user_ids = sorted_views["user_id"]
    keep_mask[limit:] = pc.not_equal(user_ids[limit:], user_ids[:-limit])
    return sorted_views.filter(keep_mask).rename_columns({"time_max": "time"})


def get_latest_versions(
    versions_df: DataFrame, key_column: str, order_columns: Sequence[str]
) -> DataFrame:
    """Emit the latest version seen so far for each key in a micro-batch. Nulls in ``order_columns`` sort as oldest."""
    latest_record = max_by(struct(*versions_df.columns), struct(*order_columns))
    return (
        versions_df.groupBy(key_column)
        .agg(latest_record.alias("newest"))
        .select("newest.*")
    )
