"""DuckDB reference queries for ``pages``."""

from marquee.plans.collaborative_sql import TOP_MOVIES_PER_USER
from marquee.plans.search_sql import build_more_like_this_sql
from marquee.plans.statistics_sql import (
    GENRE_CHARTS,
    MONTHLY_COUNTS,
    MOVIES_WITH_MEANS,
    NEW_RELEASES,
)
from marquee.streaming.recommender_sql import LIVE_RECOMMENDATIONS

_RANKED_EDGES = """
select *, row_number() over (partition by mid order by sim desc, other_mid)::int as rank
from movie_neighbours"""

SIMILAR_MOVIE_RESPONSES = f"""
select request_id, other_mid, sim, rank, name, genres, avg_score
from service_requests r join ({_RANKED_EDGES}) edge on edge.mid = r.mid and rank <= num
join ({MOVIES_WITH_MEANS}) shown on shown.mid = other_mid
where route = 'same'"""

_PREFERRED_GENRE_CHARTS = f"""
select username, mid, genre, avg_score, rank
from (
    select username, len(pref_genres) as n,
           split_part(pref_genres[(uid % n + n + 42) % n + 1], ' ', 1) as genre
    from user_profiles where n > 0
) join ({GENRE_CHARTS}) using (genre)"""

COLD_START_RECOMMENDATIONS = f"""
from ({_PREFERRED_GENRE_CHARTS})
where username in (select username from user_profiles anti join user_vectors using (uid))"""

_LAST_LIVE_MOVIE = (
    "(select last(mid order by ts, seq) from rating_events e where e.uid = p.uid)"
)


def _build_requests_sql(route: str) -> str:
    return f"""
select request_id, username, uid, num, coalesce(mid, {_LAST_LIVE_MOVIE}) as seed_mid
from service_requests join user_profiles p using (username)
where route = '{route}' and num > 0"""


def _build_page_sql(route: str, recommendations_sql: str) -> str:
    return f"""
with lists as materialized ({recommendations_sql})
select request_id, mid, rank, source, score, name, avg_score
from (
    select request_id, mid, rank, source, score from lists
    union all
    select request_id, mid, rank, 'genre', avg_score
    from ({_build_requests_sql(route)}) join ({_PREFERRED_GENRE_CHARTS}) using (username)
    where rank <= num and request_id not in (select request_id from lists)
) join ({MOVIES_WITH_MEANS}) using (mid)
qualify rank = min(rank) over (partition by request_id, mid)"""


MODEL_RESPONSES = _build_page_sql(
    "wish",
    f"""select *, 'model' as source from ({_build_requests_sql("wish")}) join ({TOP_MOVIES_PER_USER}) using (uid)
        where rank <= num""",
)

# Weighted candidates from all three sources. The enclosing query must define a `requests` CTE.
_WEIGHTED_CANDIDATES = f"""
select r.*, other_mid as mid, 'cf' as leg, sim * 0.3 as score, rank as place
from requests r join ({_RANKED_EDGES}) on mid = seed_mid
union all
select r.*, mid, 'content', score * 0.3, rank
from requests r join ({build_more_like_this_sql("select seed_mid from requests")}) using (seed_mid)
union all
select r.*, mid, 'stream', score * 0.4, rank from requests r join ({LIVE_RECOMMENDATIONS}) using (uid)"""

HYBRID_RECOMMENDATIONS = f"""
with requests as materialized ({_build_requests_sql("guess")})
select request_id,
       row_number() over (
           partition by request_id order by round(score, 6) desc, mid, leg
       )::int as rank,
       mid, leg, score
from ({_WEIGHTED_CANDIDATES}) where place <= num
qualify rank <= num"""

HYBRID_RESPONSES = _build_page_sql(
    "guess", f"select *, leg as source from ({HYBRID_RECOMMENDATIONS})"
)

HOME_PAGES = f"""
with requests as materialized (
    select username, uid, {_LAST_LIVE_MOVIE} as seed_mid from user_profiles p
),
personal as materialized (
    select username, 'hybrid' as shelf,
           row_number() over (partition by username order by round(score, 6) desc, mid) as rank,
           mid, leg as source, score
    from (
        from ({_WEIGHTED_CANDIDATES}) semi join movies using (mid)
        qualify row_number() over (
            partition by username, mid order by round(score, 6) desc, leg
        ) = 1
    )
    union all
    select username, 'offline', rank, mid, 'model', score
    from requests join ({TOP_MOVIES_PER_USER}) using (uid)
),
common as (
    select 'trending' as shelf,
           row_number() over (order by yearmonth desc, n_ratings desc, mid) as rank, mid,
           n_ratings as score
    from (
        from ({MONTHLY_COUNTS}) semi join movies using (mid)
        qualify yearmonth = max(yearmonth) over (partition by mid)
    )
    union all
    select 'most_rated', row_number() over (order by count(*) desc, mid), mid, count(*)
    from ratings semi join movies using (mid) group by mid
    union all
    select 'new_releases', rank, mid, null from ({NEW_RELEASES})
)
select username, shelf, rank::int as rank, mid, source, score, name, genres, avg_score
from (
    from personal
    union all
    select username, shelf, rank, mid, 'genre', avg_score
    from (select *, unnest(['hybrid', 'offline']) as shelf from ({_PREFERRED_GENRE_CHARTS}))
    anti join personal using (username, shelf)
    union all
    select username, shelf, rank, mid, 'chart', score from requests, common
) join ({MOVIES_WITH_MEANS}) using (mid)
where rank <= 6"""
