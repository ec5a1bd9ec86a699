"""Order each player's lake events by event time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playlake.functions.ordering import OrderedFrame
from playlake.operators.event_time import filter_timestamped_events


def build_player_timelines(
    events: DataFrame, tie_breakers: Sequence[str]
) -> OrderedFrame:
    """Order each player's timestamped events by event time, score and ``tie_breakers``.

    Only ``player_id`` and the sort columns are kept. Score is the secondary sort key because it increases
    with every event, so it orders events within the same millisecond.
    """
    sort_cols = ["event_time", "current_score", *tie_breakers]

    def select_timestamped_events(df: DataFrame) -> DataFrame:
        return filter_timestamped_events(df).select("player_id", *sort_cols)

    return OrderedFrame.by(
        events, ["player_id"], sort_cols, prepare=select_timestamped_events
    )
