"""DuckDB SQL reference queries for the final results of the ``requests`` streaming jobs."""

from marquee.plans.maintenance_sql import (
    VALIDATED_SIGNUPS,
    NEW_TAGS,
    build_preferences_merge_sql,
)
from marquee.plans.search_sql import (
    DOCUMENTS,
    REQUESTED_SEEDS,
    TOKENIZE_TEXT,
    build_more_like_this_sql,
    build_postings_sql,
)

TAG_POSTINGS = f"""
with texts as (
    select distinct mid, tag as text from movie_tags
    union all
    select mid, text from ({NEW_TAGS})
)
select term, mid, count(*) as tf, sum(tf) over (partition by mid)::bigint as field_length,
       count(*) over (partition by term) as df
from (select mid, {TOKENIZE_TEXT} as term from texts semi join movies using (mid))
group by term, mid"""

_TAGGED_DOCUMENTS = f"""
select * exclude (added) replace (concat_ws('|', tags, added) as tags)
from ({DOCUMENTS})
left join (select mid, string_agg(text, '|') as added from ({NEW_TAGS}) group by mid) using (mid)"""

SIMILAR_TEXT_HITS_AFTER_TAGS = build_more_like_this_sql(
    REQUESTED_SEEDS, build_postings_sql(_TAGGED_DOCUMENTS)
)

_ACCEPTED_SIGNUPS = f"""
select request_id, signup.username, uid, ts_ms
from ({VALIDATED_SIGNUPS}) signup join service_requests using (request_id)
where outcome = 'accepted'"""

PROFILES_AFTER_REQUESTS = build_preferences_merge_sql(
    f"from user_profiles union all select username, uid, true, ts_ms, [] from ({_ACCEPTED_SIGNUPS})",
    f"""from service_requests r where not exists (
            from ({_ACCEPTED_SIGNUPS}) e
            where e.username = r.username and (e.ts_ms, e.request_id) > (r.ts_ms, r.request_id)
        )""",
)
