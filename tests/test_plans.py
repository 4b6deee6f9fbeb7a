"""Plan shapes: pushed filters, no Python evaluation, pre-shuffle top-k, bucketed repeat windows."""

import pytest

from support import data_dir
from playlog.plans import charts, clock, duplicates, recent, reports, store


def optimized(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


JOBS = [charts.run_top_tracks, charts.run_top_tracks_per_listener, charts.run_top_new_artists,
        clock.run_listening_clock, clock.run_listening_clock_per_listener, recent.run_recent_tracks_per_listener,
        recent.run_recent_activity_feed, duplicates.run_find_duplicates, reports.run_monthly_totals,
        reports.run_artist_weekly_sparklines, store.run_store_integrity_audit, store.run_approx_artist_reach]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    plan = optimized(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_period_filter_reaches_the_scan(spark):
    plan = optimized(charts.run_top_tracks(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(ym), IsNotNull(dt), GreaterThanOrEqual(ym,201905)" in plan
    assert "LessThan(dt,2019-06-01 00:00:00.0)" in plan
    assert "ReadSchema: struct<id:bigint,dt:timestamp,title:string,artist:string,image_id:bigint,ym:int>" in plan
    assert "listener" not in plan


def test_grouped_top_k_limits_before_the_shuffle(spark):
    plan = optimized(recent.run_recent_tracks_per_listener(spark, data_dir("sf0.001")))
    tree = plan.split("\n\n", 1)[0]
    # the tree is printed top-down: a partial limit below the exchange runs before the shuffle
    assert tree.rfind("WindowGroupLimit") > tree.find("Exchange") > 0
    assert "Arguments: hashpartitioning(listener#" in plan


def test_repeat_window_is_bucketed(spark):
    plan = optimized(duplicates.run_find_duplicates(spark, data_dir("sf0.001")))
    line = next(ln for ln in plan.splitlines() if "hashpartitioning(listener#" in ln)
    assert ", b#" in line


def all_report_jobs():
    from playlog.plans import dashboard

    jobs = []
    for module in (charts, clock, duplicates, recent, reports, store, dashboard):
        jobs += [getattr(module, n) for n in dir(module) if n.startswith("run_")]
    return jobs


@pytest.mark.parametrize("job", all_report_jobs(), ids=lambda j: f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}")
def test_no_cross_or_nested_loop_joins(spark, job):
    if job.__name__ == "run_flag_duplicates_store":
        pytest.skip("writes a store before it returns")
    plan = optimized(job(spark, data_dir("sf0.001")))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


PERIOD_JOBS = [charts.run_top_artists, charts.run_top_tracks_per_listener, charts.run_top_artists_year,
               clock.run_hourly_plays, clock.run_listening_clock, clock.run_listening_clock_per_listener,
               clock.run_listening_clock_zone_at_play, reports.run_artists_report, reports.run_tracks_report,
               reports.run_period_plays]


@pytest.mark.parametrize("job", PERIOD_JOBS, ids=lambda j: j.__name__)
def test_period_jobs_prune_months_at_the_scan(spark, job):
    plan = optimized(job(spark, data_dir("sf0.001")))
    scans = [ln for ln in plan.splitlines() if ln.startswith("PushedFilters:") and "ym" in ln]
    assert scans and all("GreaterThanOrEqual(ym," in ln and "LessThanOrEqual(ym," in ln for ln in scans)
