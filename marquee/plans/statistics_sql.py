"""DuckDB SQL reference queries for the ``statistics`` jobs."""

EPOCH_SECONDS = "if(ts >= 100000000000, ts // 1000, ts)"

MEAN_SCORES = """
select mid, count(*) as n_scores, avg(score) as avg_score
from ratings where isfinite(score) group by mid"""

MOVIES_WITH_MEANS = f"""
select movies.*, coalesce(avg_score, 0) as avg_score
from movies left join ({MEAN_SCORES}) using (mid)"""


def build_monthly_counts_sql(ratings_sql: str) -> str:
    """Build a query that counts the (mid, seconds) rows of ``ratings_sql`` by month and movie."""
    return f"""
select strftime(make_timestamp(seconds * 1000000), '%Y%m')::int as yearmonth, mid,
       count(*) as n_ratings
from ({ratings_sql}) where seconds between 0 and 253402300799 group by all"""


MONTHLY_COUNTS = build_monthly_counts_sql(
    f"select mid, {EPOCH_SECONDS} as seconds from ratings"
)

GENRE_MEMBERS = """
select genre, mid, count(*) over (partition by genre) as genre_size
from movies join genre_labels on genres != '' and contains(lower(genres), lower(genre))"""

GENRE_CHARTS = f"""
select genre, mid,
       row_number() over (partition by genre order by round(avg_score, 6) desc, mid)::int as rank,
       name, n_scores, avg_score
from ({GENRE_MEMBERS}) join movies using (mid) join ({MEAN_SCORES}) using (mid)
qualify rank <= 10"""

ALL_STATISTICS = f"""
select 'count' as stat, 'all' as scope, mid, count(*) as n_ratings, null::double as avg_score,
       null::int as rank
from ratings group by mid
union all select 'monthly', yearmonth::varchar, mid, n_ratings, null, null from ({MONTHLY_COUNTS})
union all select 'average', 'all', mid, null, avg_score, null from ({MEAN_SCORES})
union all select 'genre', genre, mid, null, avg_score, rank from ({GENRE_CHARTS})"""

MOST_RATED = f"""
select mid, rank, n_ratings, name, genres, avg_score
from (
    select mid, count(*) as n_ratings, row_number() over (order by count(*) desc, mid)::int as rank
    from ratings group by mid
) join ({MOVIES_WITH_MEANS}) using (mid)
where rank <= 100"""


def build_trending_sql(counts_sql: str) -> str:
    """Build a query for the trending chart from the monthly counts in ``counts_sql``."""
    return f"""
select mid, rank, yearmonth, n_ratings, name, avg_score
from (
    select *, row_number() over (order by yearmonth desc, n_ratings desc, mid)::int as rank
    from ({counts_sql})
) join ({MOVIES_WITH_MEANS}) using (mid)
where rank <= 100
qualify rank = min(rank) over (partition by mid)"""


TRENDING = build_trending_sql(MONTHLY_COUNTS)

NEW_RELEASES = f"""
select mid, row_number() over (order by release_date desc nulls last, mid)::int as rank,
       release_date, name, avg_score
from (
    select *, if(regexp_full_match(issue, ' *[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}} *'),
                 try_strptime(trim(issue, ' '), '%B %d, %Y')::date, null) as release_date
    from ({MOVIES_WITH_MEANS})
)
qualify rank <= 100"""

MONTHLY_CHARTS = f"""
select *, row_number() over (partition by yearmonth order by n_ratings desc, mid)::int as rank
from ({MONTHLY_COUNTS})
qualify rank <= 10"""

SCORE_HISTOGRAMS = """
select username, bucket::int as bucket, count(mid) as n_ratings
from (select username, uid, unnest(range(1, 11)) as bucket from user_profiles)
left join (select uid, mid, round(score / 0.5) as bucket from ratings) using (uid, bucket)
group by all"""

USER_ACTIVITY = """
select uid, n_ratings, n_movies, count(username) as n_profiles,
       first(username order by created_ms, username) as username
from (select uid, count(*) as n_ratings, count(distinct mid) as n_movies from ratings group by uid)
left join user_profiles using (uid)
group by uid, n_ratings, n_movies"""
