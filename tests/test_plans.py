"""Plan shape: main jobs stay in the JVM and prune columns at the scan."""

import pytest

from reelcraft.plans import catalog, entities, ratings


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_title_jobs_leave_unused_columns_unread(spark, sf001):
    plan = physical(catalog.yearly_average_votes(spark, sf001))
    assert "ReadSchema: struct<title_id:string,title:string,year:string,votes:string,fetched_at:timestamp>" in plan


def test_films_parse_each_dump_line_once(spark, sf001):
    plan = physical(entities.films(spark, sf001))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_rating_scan_reads_only_needed_columns(spark, sf001):
    plan = physical(ratings.approx_distinct_raters(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan
    assert "PushedFilters: [IsNotNull(rating)]" in plan
