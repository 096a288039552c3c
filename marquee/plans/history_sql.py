"""DuckDB reference queries for ``history``."""

from marquee.plans.statistics_sql import EPOCH_SECONDS

_PRIORITY = """avg(edge.sim * recent.score)
    + log10(greatest(count(*) filter (recent.score > 3), 1))
    - log10(greatest(count(*) filter (recent.score <= 3), 1))"""


def build_recommendations_sql(
    history_sql: str, recency_order: str, rated_sql: str
) -> str:
    """Build a query for user recommendations from ``history_sql``, excluding ``rated_sql`` pairs."""
    return f"""
with recent as (
    select *, row_number() over (partition by uid order by {recency_order}) as age
    from ({history_sql}) qualify age <= 20
),
candidates as (
    from (
        select uid, other_mid as mid, sim
        from recent join movie_neighbours using (mid) where age = 1
    ) anti join ({rated_sql}) using (uid, mid)
    qualify row_number() over (partition by uid order by sim desc, mid) <= 20
)
select c.uid, c.mid, {_PRIORITY} as priority,
       row_number() over (partition by c.uid order by round(priority, 6) desc, c.mid)::int as rank
from candidates c join recent on recent.uid = c.uid
join movie_neighbours edge on edge.mid = c.mid and edge.other_mid = recent.mid and edge.sim > 0.7
group by c.uid, c.mid"""


RECOMMENDATIONS_FROM_HISTORY = build_recommendations_sql(
    "from ratings where isfinite(score) and ts is not null",
    f"{EPOCH_SECONDS} desc, mid desc, score desc",
    "from ratings",
)

RECOMMENDATIONS_PER_EVENT = f"""
with events as (
    select *, row_number() over (partition by uid order by ts, seq) as turn
    from rating_events where isfinite(score)
),
candidates as (
    from (
        select seq, uid, turn, other_mid as mid, sim from events join movie_neighbours using (mid)
    ) c
    where not exists (from ratings r where r.uid = c.uid and r.mid = c.mid)
      and not exists (from events e where e.uid = c.uid and e.mid = c.mid and e.turn <= c.turn)
    qualify row_number() over (partition by seq order by sim desc, mid) <= 20
),
recent as materialized (
    select now.seq, past.mid, past.score
    from events now join events past
    on past.uid = now.uid and past.turn between now.turn - 19 and now.turn
),
offers as (
    select c.seq, c.mid, {_PRIORITY} as priority
    from candidates c join recent on recent.seq = c.seq
    join movie_neighbours edge on edge.mid = c.mid and edge.other_mid = recent.mid
    where edge.sim > 0.7
    group by c.seq, c.mid
)
select seq, uid, count(offers.mid)::int as n_recs,
       first(offers.mid order by round(priority, 6) desc, offers.mid) as best_mid,
       first(priority order by round(priority, 6) desc, offers.mid) as best_priority
from events left join offers using (seq)
group by seq, uid"""
