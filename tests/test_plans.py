"""Physical-plan checks: every query stays on built-in JVM operators, never
pairs rows without a key, prunes columns at the scan, and splits no work
through one partition except the bounded top-n."""

import contextlib
import io

import pytest

from reelstats import jobs
from tests.test_oracles import CASES

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

PURE = sorted(n for n in CASES if n not in {
    "export_snapshot", "merge_movies", "merge_genres", "merge_ratings", "apply_changes",
    "bulk_ingest", "refresh_insights", "load_from_source", "stream_changes",
    "stream_changes_ratings", "read_change_stream", "relay_changes",
})


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PURE + ["approx_movies_by_genre", "approx_movies_by_year",
                                         "average_by_year_by_page"])
def test_plan_uses_builtin_operators(spark, data_root, name):
    job = CASES[name][0] if name in CASES else getattr(jobs, name)
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node}"


def test_insight_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.movies_by_year(spark, f"{data_root}/sf0.001"))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert "ReadSchema: struct<movie_id:bigint>" in schemas
    assert "ReadSchema: struct<movie_id:bigint,year:int>" in schemas
    plan = _plan(jobs.average_by_year(spark, f"{data_root}/sf0.001"))
    assert all("feeling" not in line and "title" not in line
               for line in plan.splitlines() if line.startswith("ReadSchema"))


def test_change_page_filter_is_pushed_to_the_scan(spark, data_root):
    plan = _plan(jobs.read_changes_since(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id,0)]" in plan
    assert "TakeOrderedAndProject" in plan


def test_insights_aggregate_ratings_before_the_film_join(spark, data_root):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.best_movies(spark, f"{data_root}/sf0.001").explain()
    lines = out.getvalue().splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    per_year = [i for i, line in enumerate(lines)
                if "HashAggregate(keys=[movie_id" in line and ("year(" in line or "_groupingexpression" in line)]
    # The plan tree prints parents first: the per-(film, year) aggregate sits below the join.
    assert per_year and min(per_year) > join
