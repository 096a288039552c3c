"""DuckDB reference queries for ``maintenance``."""

from marquee.plans.search_sql import DOCUMENTS

_REQUEST_SECONDS = "(ts_ms - (ts_ms % 1000 + 1000) % 1000) // 1000"

RATING_SUBMISSIONS = f"""
select request_id, ts_ms, uid, mid, {_REQUEST_SECONDS} as ts,
       round((score / 2)::varchar::decimal(38, 20), 2) as stars
from service_requests join user_profiles using (username)
where route = 'rate' and mid is not null and isfinite(score)"""

NEW_TAGS = f"""
select request_id, ts_ms, uid, mid, text, {_REQUEST_SECONDS} as ts
from service_requests join user_profiles using (username)
where route = 'newtag' and mid is not null and text is not null"""


def build_ratings_upsert_sql(target_sql: str, changes_sql: str) -> str:
    """Build a query upserting ``changes_sql`` (uid, mid, new_score, new_ts) into ``target_sql``."""
    return f"""
select uid, mid, coalesce(new_score, score) as score, ts,
       if(new_score is null, 'kept', 'updated') as status
from ({target_sql}) left join ({changes_sql}) using (uid, mid)
union all
select uid, mid, new_score, new_ts, 'inserted'
from ({changes_sql}) anti join ({target_sql}) using (uid, mid)"""


_CHANGES = """
select uid, mid, last(stars order by ts_ms, request_id)::double as new_score, min(ts) as new_ts"""

UPSERTED_RATINGS = build_ratings_upsert_sql(
    "from ratings", f"{_CHANGES} from ({RATING_SUBMISSIONS}) group by all"
)

_RATING_DELETES = """
select request_id, ts_ms, uid, mid from service_requests join user_profiles using (username)
where route = 'remove_rating'"""

_CHANGES_AFTER_LAST_DELETE = f"""
{_CHANGES}
from ({RATING_SUBMISSIONS}) s
where not exists (
    from ({_RATING_DELETES}) r
    where r.uid = s.uid and r.mid = s.mid and (r.ts_ms, r.request_id) > (s.ts_ms, s.request_id)
)
group by all"""

_RATINGS_AFTER_DELETES = f"from ratings anti join ({_RATING_DELETES}) using (uid, mid)"

REPLAYED_RATINGS = f"""
select uid, mid, score, ts from ({build_ratings_upsert_sql(_RATINGS_AFTER_DELETES, _CHANGES_AFTER_LAST_DELETE)})"""

RATING_LOG_LINES = f"""
select request_id,
       'MOVIE_RATING_PREFIX:'
       || concat_ws('|', uid, mid, regexp_replace(stars::varchar, '0$', ''), ts) as line
from ({RATING_SUBMISSIONS})"""

STATS_BEFORE_AND_AFTER_SUBMISSIONS = f"""
select mid,
       (select count(*) from ratings where mid = merged.mid) as n_before,
       (select avg(score) from ratings where mid = merged.mid and isfinite(score)) as avg_before,
       count(*) as n_after, avg(score) filter (isfinite(score)) as avg_after
from ({UPSERTED_RATINGS}) merged
group by mid
having bool_or(status != 'kept')"""

APPENDED_TAGS = f"""
select uid, mid, tag, ts, false as is_new from movie_tags
union all select uid, mid, text, ts, true from ({NEW_TAGS})"""

UPDATED_DOCUMENT_TAGS = f"""
select mid, coalesce(tags || '|' || added, added, tags) as tags, coalesce(n_added, 0) as n_added
from ({DOCUMENTS}) left join (
    select mid, string_agg(text, '|' order by ts_ms, request_id) as added, count(*) as n_added
    from ({NEW_TAGS}) group by mid
) using (mid)"""

VALIDATED_SIGNUPS = """
with units as (
    select request_id, ts_ms, username, flatten([
        if(code < 65536, [code], [55296 + (code - 65536) // 1024, 56320 + code % 1024])
        for code in [unicode(letter)::bigint for letter in regexp_extract_all(username, '(?s).')]
    ]) as units
    from service_requests where route = 'register'
),
hashed as (
    select *, if(username is null, null,
                 (list_reduce([0::bigint] || units, lambda h, u: (h * 31 + u) % 4294967296)
                  + 2147483648) % 4294967296 - 2147483648) as uid
    from units
),
enrolled as (
    from hashed anti join user_profiles using (username) anti join user_profiles taken using (uid)
    where username is not null
    qualify row_number() over (partition by uid order by ts_ms, request_id) = 1
)
select request_id, username, uid,
       case when username is null then 'invalid'
            when request_id in (select request_id from enrolled) then 'accepted'
            when username in (select username from user_profiles)
                or username in (select username from enrolled)
                then 'name_taken'
            else 'uid_taken' end as outcome
from hashed"""


def build_preferences_merge_sql(profiles_sql: str, requests_sql: str) -> str:
    """Build a query that merges the 'pref' requests in ``requests_sql`` into ``profiles_sql``."""
    return f"""
select username, uid, is_first and chosen is null as is_first, created_ms,
       if(chosen is null, pref_genres, coalesce(pref_genres, []) || chosen) as pref_genres
from ({profiles_sql}) left join (
    select username, flatten(list(
        if(rtrim(text, ',') = '', [], string_split(rtrim(text, ','), ','))
        order by ts_ms, request_id
    )) as chosen
    from ({requests_sql}) where route = 'pref' and text is not null group by username
) using (username)"""


MERGED_PREFERENCES = build_preferences_merge_sql(
    "from user_profiles", "from service_requests"
)

ROWS_AFTER_DELETES = f"""
select 'movies' as table_name, null::bigint as uid, mid, name as label, null::double as score,
       null::bigint as ts
from movies anti join (from service_requests where route = 'remove_movie') using (mid)
union all
select 'user_profiles', uid, null, username, null, null
from user_profiles anti join (from service_requests where route = 'remove_user') using (username)
union all
select 'ratings', uid, mid, null, score, ts {_RATINGS_AFTER_DELETES}
union all
select 'movie_tags', uid, mid, tag, null, ts
from movie_tags anti join (
    select uid, mid, text as tag from service_requests join user_profiles using (username)
    where route = 'remove_tag'
) using (uid, mid, tag)"""
