"""DuckDB SQL reference queries for the ``storage`` jobs."""

TOTALS_PER_LAYOUT = """
select 'uid' as layout, uid as key_id, count(*) as n_rows, count(distinct mid) as n_others,
       coalesce(sum(score) filter (isfinite(score)), 0) as score_sum
from ratings group by uid
union all
select 'mid', mid, count(*), count(distinct uid), coalesce(sum(score) filter (isfinite(score)), 0)
from ratings group by mid"""

PROFILES = "select username, uid, is_first, created_ms, pref_genres from user_profiles"

NEIGHBOUR_LISTS = """
select mid, count(*)::int as n_recs,
       list({'mid': other_mid, 'score': sim} order by sim desc, other_mid) as recs
from movie_neighbours group by mid"""

_COMMON_CHECKS = """
count(*) as n_rows,
count(*) filter (mid not in (select mid from movies)) as unknown_movie,
count(*) filter (uid not in (select uid from user_profiles)) as unknown_user,
count(*) filter (ts is null) as missing_time,
count(*) filter (ts >= 100000000000) as time_in_ms"""

FAILED_CHECKS = rf"""
select 'ratings' as table_name, check_name, n_rows, n_failed
from (
    select {_COMMON_CHECKS},
           count(*) filter (score is null or score * 2 not in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10))
               as bad_score,
           count(*) - count(distinct (uid, mid)) as repeated_pair
    from ratings
) unpivot (n_failed for check_name in (columns(* exclude n_rows)))
union all
select 'movie_tags', check_name, n_rows, n_failed
from (
    select {_COMMON_CHECKS},
           count(*) filter (tag is null or regexp_full_match(tag, '[\x00-\x20]*')) as blank_tag,
           count(*) - count(distinct (uid, mid, tag)) as repeated_tag
    from movie_tags
) unpivot (n_failed for check_name in (columns(* exclude n_rows)))"""
