"""DuckDB reference queries for ``lookups``."""

from marquee.plans.statistics_sql import (
    MOVIES_WITH_MEANS,
    SCORE_HISTOGRAMS,
    EPOCH_SECONDS,
)

_STORED_SCORES = f"""
select uid, mid, score as stored_score from ratings
qualify row_number() over (
    partition by uid, mid order by {EPOCH_SECONDS} desc nulls last, score desc nulls last
) = 1"""

REQUESTED_MOVIES = f"""
select * from ({MOVIES_WITH_MEANS})
where mid in (select mid from service_requests where route = 'info')"""

RATED_MOVIES = f"""
select username, mid, name, genres, stored_score as score
from user_profiles join ({_STORED_SCORES}) using (uid) join movies using (mid)
where username in (select username from service_requests where route = 'myrate')"""

EXISTING_RATINGS = f"""
select request_id, uid, mid, stored.uid is not null as already_rated, stored_score
from service_requests join user_profiles using (username)
left join ({_STORED_SCORES}) as stored using (uid, mid)
where route = 'rate' and mid is not null"""

REQUESTED_HISTOGRAMS = f"""
select request_id, username, list(n_ratings order by bucket) as counts
from service_requests join ({SCORE_HISTOGRAMS}) using (username)
where route = 'stat'
group by all"""

REQUESTED_TAGS = """
select uid, mid, tag, ts from movie_tags
where mid in (select mid from service_requests where route = 'tag')"""

REQUESTED_USER_TAGS = """
select username, uid, mid, tag, ts
from (select distinct username, mid from service_requests where route = 'mytag')
join user_profiles using (username) join movie_tags using (uid, mid)"""

RESOLVED_USERS = """
select request_id, username, uid is not null as known, uid, is_first, pref_genres
from service_requests left join user_profiles using (username)
where username is not null"""
