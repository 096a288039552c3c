"""DuckDB SQL reference queries for the final results of the ``ratings`` streaming jobs."""

from marquee.plans.maintenance_sql import build_ratings_upsert_sql
from marquee.plans.statistics_sql import (
    GENRE_CHARTS,
    MOST_RATED,
    EPOCH_SECONDS,
    build_monthly_counts_sql,
    build_trending_sql,
)

_LIVE_PAIRS = """
select uid, mid, last(score order by ts, seq) as new_score, min(ts) as new_ts, count(*) as n_events
from rating_events where isfinite(score) group by all"""

RATINGS_AFTER_EVENTS = f"""
select uid, mid, score, ts from ({build_ratings_upsert_sql("from ratings", _LIVE_PAIRS)})"""

LIVE_MOVIE_STATS = f"""
select mid, sum(n_events)::bigint as n_events, count(*) as n_raters, avg(new_score) as avg_score
from ({_LIVE_PAIRS}) group by mid"""

MONTHLY_COUNTS_AFTER_EVENTS = build_monthly_counts_sql(
    f"""select mid, {EPOCH_SECONDS} as seconds from ratings
        union all
        select mid, new_ts from ({_LIVE_PAIRS}) anti join ratings using (uid, mid)"""
)

CHARTS_AFTER_EVENTS = f"""
with merged as materialized ({RATINGS_AFTER_EVENTS}),
months as materialized ({MONTHLY_COUNTS_AFTER_EVENTS})
from (
    with ratings as (from merged)
    select 'trending' as chart, yearmonth::varchar as scope, mid, rank, n_ratings, name, avg_score
    from ({build_trending_sql("from months")})
    union all
    select 'most_rated', 'all', mid, rank, n_ratings, name, avg_score from ({MOST_RATED})
    union all
    select 'genre', genre, mid, rank, n_ratings, name, avg_score
    from ({GENRE_CHARTS})
    join (select mid, count(*) as n_ratings from ratings group by mid) using (mid)
)"""
