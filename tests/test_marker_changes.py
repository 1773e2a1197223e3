"""The reduced circle replay holds everything that the whole one does."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from dockflow.operators import replay
from dockflow.plans.common import snapshots


def test_latest_change_gives_back_every_marker(spark, root_small):
    state = replay.replay_state(replay.dedupe_snapshots(snapshots(spark, root_small)))
    whole = replay.circle_markers(state, show_counts=False)
    changes = replay.marker_changes(whole)
    assert whole.where("state <> 'closed' AND text <> ''").count() == 0
    rest = [c for c in whole.columns if c not in ("day", "frame_minute_utc", "station_id")]
    found = whole.select("day", "frame_minute_utc", "station_id").join(
        changes.select("day", "frame_minute_utc", "station_id", F.struct(*rest).alias("m")), ["day", "frame_minute_utc", "station_id"], "left")
    latest = F.last("m", ignorenulls=True).over(Window.partitionBy("day", "station_id").orderBy("frame_minute_utc"))
    back = found.select("day", "frame_minute_utc", "station_id", latest.alias("m")).select("day", "frame_minute_utc", "station_id", "m.*")
    assert changes.count() < whole.count() == back.count()
    assert back.exceptAll(whole).count() == 0
