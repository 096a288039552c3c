"""DuckDB reference queries for the parts of ``refresh`` that need no model training or hashing."""

from marquee.plans.collaborative_sql import NEAREST_MOVIES
from marquee.plans.loading_sql import LOADED_TABLES
from marquee.plans.pages_sql import MODEL_RESPONSES
from marquee.plans.statistics_sql import ALL_STATISTICS
from marquee.streaming.recommender_sql import LIVE_RECOMMENDATIONS

STATISTICS_PER_LOADED_MOVIE = f"""
with {LOADED_TABLES}
select mid, coalesce(max(n_ratings) filter (stat = 'count'), 0) as n_ratings,
       count(*) filter (stat = 'monthly') as n_months, max(avg_score) as avg_score,
       min(rank) as best_genre_rank
from movies left join ({ALL_STATISTICS}) using (mid)
group by mid"""

# Recommendations after a rollout, given the new factors in ``user_vectors`` and ``movie_vectors``.
RECOMMENDATIONS_FROM_VECTORS = f"""
with nearest as materialized ({NEAREST_MOVIES}),
movie_neighbours as (select mid, other_mid, sim from nearest)
select 'same' as kind, request_id as owner_id, other_mid as mid, rank, sim as score, name
from service_requests r join nearest on nearest.mid = r.mid and rank <= num
join movies on movies.mid = other_mid
where route = 'same'
union all select 'wish', request_id, mid, rank, score, name from ({MODEL_RESPONSES})
union all select 'live', uid, mid, rank, score, name
from ({LIVE_RECOMMENDATIONS}) left join movies using (mid)"""
