"""DuckDB reference query for ``backtest``."""

from marquee.plans.collaborative_sql import TOP_MOVIES_PER_USER
from marquee.plans.history_sql import RECOMMENDATIONS_FROM_HISTORY
from marquee.plans.statistics_sql import MOST_RATED, TRENDING

RECOMMENDER_QUALITY = f"""
with likes as materialized (
    select uid, mid from rating_events anti join ratings using (uid, mid)
    where isfinite(score) group by all having last(score order by ts, seq) > 3
),
users as (
    select uid, count(*) as n_likes,
           list_sum([1 / log2(place + 2) for place in range(least(n_likes, 20))]) as ideal
    from likes group by uid
),
lists as materialized (
    from (
        select 'model' as recommender, uid, mid, rank from ({TOP_MOVIES_PER_USER})
        union all select 'priority', uid, mid, rank from ({RECOMMENDATIONS_FROM_HISTORY})
        union all select 'most_rated', uid, mid, rank from users, ({MOST_RATED})
        union all select 'trending', uid, mid, rank from users, ({TRENDING})
    ) join users using (uid) left join (select *, true as hit from likes) using (uid, mid)
    where rank <= 20
)
select recommender, (select count(*) from users) as n_users, count(distinct uid) as n_served,
       count(distinct mid) as n_movies, count(hit) as n_hits,
       count(hit) / 20 / any_value(divisor) as mean_precision,
       coalesce(sum(1 / n_likes) filter (hit), 0) / any_value(divisor) as mean_recall,
       coalesce(sum(1 / log2(rank + 1) / ideal) filter (hit), 0) / any_value(divisor) as mean_ndcg
from (
    select unnest(['model', 'priority', 'most_rated', 'trending']) as recommender,
           (select nullif(count(*), 0) from users) as divisor
) left join lists using (recommender)
group by recommender"""
