"""Period bounds, labels and clocks on small inputs built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playlog.functions.time import period, relative_age, week_label
from playlog.operators import clock
from playlog.operators.plays import in_range

AS_OF = dt.date(2019, 5, 15)


@pytest.mark.parametrize("mode,offset,tz,start,end", [
    ("week", 0, "UTC", "2019-05-08 00:00", "2019-05-15 00:00"),
    ("month", 5, "UTC", "2018-12-01 00:00", "2019-01-01 00:00"),
    ("month", -1, "UTC", "2019-06-01 00:00", "2019-07-01 00:00"),
    ("month", 2, "America/New_York", "2019-03-01 05:00", "2019-04-01 04:00"),
    ("year", 1, "Asia/Kolkata", "2017-12-31 18:30", "2018-12-31 18:30"),
])
def test_period_bounds(mode, offset, tz, start, end):
    p = period(mode, offset, tz, as_of=AS_OF)
    assert p.start == dt.datetime.fromisoformat(start)
    assert p.end == dt.datetime.fromisoformat(end)


def test_titles_and_baselines():
    assert period("month", 2, "America/New_York", as_of=AS_OF).title == "March 2019"
    assert period("week", 0, "UTC", as_of=AS_OF).title == "Wed May 8 2019 to Wed May 15 2019"
    assert period("year", 0, "UTC", as_of=AS_OF).title == "2019"
    assert period("week", 0, "UTC", as_of=AS_OF).baseline_start == dt.datetime(2019, 3, 27)
    assert period("month", 1, "UTC", as_of=dt.date(2019, 6, 15)).baseline_start == dt.datetime(2018, 11, 1)
    with pytest.raises(ValueError):
        period("day", 0, "UTC", as_of=AS_OF)


def _plays(spark, stamps):
    rows = [(i, dt.datetime.fromisoformat(s)) for i, s in enumerate(stamps)]
    df = spark.createDataFrame(rows, "id long, dt timestamp")
    return df.withColumn("ym", (F.year("dt") * 100 + F.month("dt")).cast("int"))


def test_range_is_half_open(spark):
    df = _plays(spark, ["2019-05-01 00:00:00", "2019-06-01 00:00:00"])
    assert [r.id for r in in_range(df, dt.datetime(2019, 5, 1), dt.datetime(2019, 6, 1)).collect()] == [0]


def test_week_labels(spark):
    df = _plays(spark, ["2018-12-31 12:00:00", "2019-01-01 12:00:00", "2019-01-07 00:00:00"])
    got = [r.w for r in df.orderBy("id").select(week_label(F.col("dt")).alias("w")).collect()]
    assert got == ["2018-53", "2019-00", "2019-01"]


def test_kolkata_hour_uses_utc_hour_bucket(spark):
    out = clock.hour_of_day(_plays(spark, ["2019-05-02 10:45:00"]), "Asia/Kolkata").collect()
    assert len(out) == 24
    assert [r.hour for r in out if r.plays] == [15]


def test_clock_of_no_plays_is_24_zeros(spark):
    p = period("month", 1, "UTC", as_of=dt.date(2019, 6, 15))
    out = clock.listening_clock(_plays(spark, []), p).collect()
    assert len(out) == 24 and all(r.plays == 0 and r.avg_plays == 0 for r in out)


def test_baseline_average_floors(spark):
    p = period("month", 1, "UTC", as_of=dt.date(2019, 6, 15))
    base = [f"2019-0{m}-0{d} 10:00:00" for m, d in [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3),
                                                    (4, 1), (4, 2), (4, 3), (4, 4)]]
    out = {r.hour: r for r in clock.listening_clock(_plays(spark, base + ["2019-05-09 10:30:00"]), p).collect()}
    assert (out[10].plays, out[10].avg_plays) == (1, 1)


def test_relative_age_labels(spark):
    ages = [59, 60, 120, 3600, 7200, 86400, -1]
    df = spark.createDataFrame([(a,) for a in ages], "age long").withColumn(
        "local", F.lit("2019-05-02 10:45:00").cast("timestamp"))
    got = [r.x for r in df.select(relative_age(F.col("age"), F.col("local")).alias("x")).collect()]
    assert got == ["just now", "1 minute ago", "2 minutes ago", "1 hour ago", "2 hours ago", "10:45AM", "10:45AM"]


def test_clock_per_listener_matches_brute_force(spark):
    import os
    from zoneinfo import ZoneInfo

    from support import data_dir
    from playlog.operators.zones import latest_listener_zone
    from playlog.plans import clock as clock_jobs

    for folder in (data_dir("sf0.01"), os.path.join(os.environ["TEST_DATA_DIR"], "odd")):
        zones = {r.listener: r.zone for r in latest_listener_zone(
            spark.read.parquet(f"{folder}/listener_zone.parquet")).collect()}
        plays = {r.id: r for r in spark.read.parquet(f"{folder}/activity.parquet").select(
            "id", "listener", "dt").collect()}
        expected = {}
        listeners = {r.listener for r in plays.values()}
        for listener in listeners:
            for h in range(24):
                expected[(listener, h)] = [0, 0]
        for r in plays.values():
            tz = ZoneInfo(zones.get(r.listener, "UTC"))

            def midnight(y, m):
                return dt.datetime(y, m, 1, tzinfo=tz).astimezone(dt.timezone.utc).replace(tzinfo=None)

            base, start, end = midnight(2018, 11), midnight(2019, 5), midnight(2019, 6)
            if not base <= r.dt < end:
                continue
            bucket = r.dt.replace(minute=0, second=0, microsecond=0).replace(tzinfo=dt.timezone.utc)
            hour = bucket.astimezone(tz).hour
            expected[(r.listener, hour)][0 if r.dt >= start else 1] += 1
        got = {(r.listener, r.hour): [r.plays, r.avg_plays]
               for r in clock_jobs.run_listening_clock_per_listener(spark, folder).collect()}
        assert got == {k: [v[0], v[1] // 6] for k, v in expected.items()}


def test_unknown_zone_falls_back_to_utc(spark):
    with pytest.warns(UserWarning):
        p = period("month", 0, "Europe/Atlantis", as_of=AS_OF)
    assert (p.tz, p.start) == ("UTC", dt.datetime(2019, 5, 1))
    with pytest.warns(UserWarning):
        out = clock.hour_of_day(_plays(spark, ["2019-05-02 10:45:00"]), "utc").collect()
    assert [r.hour for r in out if r.plays] == [10]


def test_filter_plays_by_year_range_and_artist(spark):
    from playlog.operators.plays import filter_plays

    df = _plays(spark, ["2018-12-31 23:59:59", "2019-01-01 00:00:00", "2019-07-01 00:00:00"]).withColumn(
        "artist", F.when(F.col("id") == 2, F.lit("B")).otherwise(F.lit("A")))
    assert sorted(r.id for r in filter_plays(df, year=2019).collect()) == [1, 2]
    assert [r.id for r in filter_plays(df, year=2019, artist="A").collect()] == [1]
    assert [r.id for r in filter_plays(df, start=dt.datetime(2019, 1, 1), end="2019-07-01").collect()] == [1]
    assert sorted(r.id for r in filter_plays(df, start=dt.date(2019, 1, 1)).collect()) == [1, 2]
