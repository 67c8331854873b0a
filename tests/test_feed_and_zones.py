"""Late purchases in the feed, results that no time zone shifts, and groups of correlated columns."""

from __future__ import annotations

import datetime as dt
import os
import time

import numpy as np
import pandas as pd
import pytest

from tablelens.operators import charts, explore, profile
from tablelens.session import work_path
from tablelens.streaming import purchase_feed

PURCHASES = "purchase_id bigint, purchase_ts timestamp_ntz, received_at timestamp_ntz, purchase_amount double, channel string"


def test_feed_keeps_very_late_purchases_and_counts_replays_once(spark):
    folder = work_path(spark, "late-feed")
    new = dt.datetime(2024, 3, 20, 8)
    old = dt.datetime(2024, 3, 2, 9)
    arrivals = [[(1, new, new, 5.0, "web")], [(2, new, new, None, None), (1, new, new, 5.0, "web")],
                [(3, old, old + dt.timedelta(hours=1), -2.0, "app")]]  # the last file is older than all before
    for rows in arrivals:
        spark.createDataFrame(rows, PURCHASES).coalesce(1).write.mode("append").parquet(folder + "/landing")
        purchase_feed.run_feed(spark, folder + "/landing", spark.read.parquet(folder + "/landing").schema, folder + "/out", folder + "/progress")
    got = {tuple(r) for r in purchase_feed.daily_totals(spark, folder + "/out").collect()}
    assert got == {(new.date(), 2, 5.0, 0, 1), (old.date(), 1, -2.0, 1, 1)}


@pytest.fixture(params=["America/New_York", "Asia/Tokyo"])
def process_zone(request):
    before = os.environ.get("TZ")
    os.environ["TZ"] = request.param
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_times_do_not_follow_the_process_zone(spark, process_zone):
    df = spark.sql("SELECT timestamp_ntz'2024-05-08 00:30:00' AS at, 1.0D AS v UNION ALL SELECT timestamp_ntz'1970-01-01 00:00:00', 2.0D")
    ranges = {r["range_name"]: r for r in charts.time_ranges(df, "at", "v").selectExpr("range_name", "string(start) AS start", "n").collect()}
    assert ranges["7d"]["start"] == "2024-05-01 00:30:00" and ranges["7d"]["n"] == 1 and ranges["all"]["n"] == 2
    row = profile.profile_datetime(df, dt.datetime(2024, 5, 8, 0, 0)).first()
    assert (row["future_dated_count"], row["epoch_zero_count"]) == (1, 1)


def test_column_of_infinities_has_no_finite_figures(spark):
    row = profile.profile_numeric(spark.sql("SELECT double('infinity') AS x UNION ALL SELECT double('-infinity')")).first()
    assert (row["count_non_null"], row["inf_count"]) == (0, 0)


def test_no_column_is_in_two_correlation_groups(spark):
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=600), rng.normal(size=600)
    frame = pd.DataFrame({"a": x, "b": x + 0.7 * y, "c": 0.7 * x + y, "d": y, "e": rng.normal(size=600)})
    groups = explore.correlation_clusters(spark.createDataFrame(frame), list("abcde")).toPandas()
    assert sorted(groups["column_name"]) == list("abcd") and groups["cluster"].nunique() == 1
