"""DuckDB SQL reference queries for the final results of the ``recommender`` streaming jobs."""

from marquee.plans.history_sql import build_recommendations_sql
from marquee.plans.maintenance_sql import RATING_SUBMISSIONS
from marquee.streaming.log_sql import PARSED_EVENTS


def _build_live_recommendations_sql(events_sql: str) -> str:
    rated_sql = (
        f"select uid, mid from ratings union all select uid, mid from ({events_sql})"
    )
    recommendations_sql = build_recommendations_sql(
        events_sql, "ts desc, seq desc", rated_sql
    )
    return f"select uid, mid, priority as score, rank from ({recommendations_sql})"


LIVE_RECOMMENDATIONS = _build_live_recommendations_sql(
    "from rating_events where isfinite(score)"
)

LIVE_RECOMMENDATIONS_FROM_LOG = _build_live_recommendations_sql(
    f"from ({PARSED_EVENTS}) where status = 'ok'"
)

LIVE_RECOMMENDATIONS_FROM_SUBMISSIONS = _build_live_recommendations_sql(
    f"select request_id as seq, uid, mid, stars::double as score, ts from ({RATING_SUBMISSIONS})"
)

CANDIDATES_PER_EVENT = """
select seq, other_mid, uid, sim,
       row_number() over (partition by seq order by sim desc, other_mid)::int as rank
from rating_events e join movie_neighbours using (mid)
where isfinite(score) and not exists (from ratings r where r.uid = e.uid and r.mid = other_mid)
qualify rank <= 20"""
