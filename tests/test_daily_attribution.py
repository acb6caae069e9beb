"""Nightly merges: late actions, actions before their exposure, repeated nights and untouched dates."""

from __future__ import annotations

import datetime as dt
from basketry.plans import daily_attribution as da
from basketry.sources import schemas
from tests.oracle import close, spark_rows

UTC = dt.timezone.utc


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, 6, day, hour, tzinfo=UTC)


def _tables(spark):
    # Made-up logs of three days; request c is acted on a day before its exposure arrives.
    exposures = [("e", r, at(d), "u", "cf", 5.0, []) for r, d in (("a", 1), ("b", 2), ("c", 3))] + [("other", "x", at(2), "u", "cf", 5.0, [])]
    actions = [(1, "e", "a", at(1, 13), "click", ["p"], 0.0), (2, "e", "a", at(3, 1), "purchase", ["p"], 9.0),
               (3, "e", "c", at(2), "click", ["q"], 0.0), (4, "e", "none", at(2), "click", None, None)]
    return (spark.createDataFrame(exposures, schemas.TABLES["exposures"]),
            spark.createDataFrame(actions, "action_id long, experiment_id string, request_id string, timestamp timestamp, "
                                           "action string, clicked_items array<string>, conversion_value double"),
            spark.createDataFrame([("e",)], "experiment_id string"))


def test_a_repeated_night_changes_nothing_and_untouched_dates_stay(spark, scratch):
    exposures, actions, arms = _tables(spark)
    root = f"{scratch}/table"
    da.run_daily_updates(spark, exposures, actions, arms, root)
    before, rows = da._state(spark, root)[0], spark_rows(da.read_attributed(spark, root))
    assert before[dt.date(2026, 6, 1)][0] == before[dt.date(2026, 6, 3)][0] != before[dt.date(2026, 6, 2)][0]
    third = lambda t: t.filter("timestamp >= timestamp'2026-06-03 00:00:00'")
    again = da.merge_day(spark, root, dt.date(2026, 6, 3), third(exposures), third(actions), arms)
    assert again[1:] == (0, 0, 3, 9.0)
    assert da._state(spark, root)[0] == before
    assert spark_rows(da.read_attributed(spark, root)) == rows
