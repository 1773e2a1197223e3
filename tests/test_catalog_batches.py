"""The station dimension under repeated batches and batches out of order."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from dockflow.operators import catalog
from dockflow.plans.catalog import station_details_upsert
from dockflow.plans.common import snapshots


def test_batches_in_any_order_and_again_give_one_row_per_station(spark, root_mid):
    table = tempfile.mkdtemp() + "/details"
    snaps = snapshots(spark, root_mid)
    days = [r.day.isoformat() for r in snaps.select("day").distinct().orderBy(F.desc("day")).collect()]
    for day in [days[0], days[-1], days[0]]:
        station_details_upsert(spark, root_mid, table, day, day)
    got = station_details_upsert(spark, root_mid, table)
    first = snaps.groupBy("station_id").agg(F.min("observed_at").alias("first_observed_at"))
    want = catalog.station_details(snaps).join(first, "station_id").select(*catalog.DETAIL_COLUMNS)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
