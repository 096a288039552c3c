"""DuckDB reference queries for the ``collaborative`` results derived from stored factors."""

_PREDICTION = "list_dot_product(u.features::double[], m.features::double[])"

PREDICTIONS = f"""
select uid, mid, {_PREDICTION} as prediction
from (select distinct uid, mid from rating_events)
join user_vectors u using (uid) join movie_vectors m using (mid)"""

PREDICTION_ERRORS = " union all ".join(f"""
select '{source}' as source, count(*) as n_rows, count({_PREDICTION}) as n_scored,
       sqrt(avg((score - {_PREDICTION}) ^ 2)) as rmse
from {source} left join user_vectors u using (uid) left join movie_vectors m using (mid)
where isfinite(score)""" for source in ("ratings", "rating_events"))

_ALL_PREDICTIONS = f"""
select uid, mid, {_PREDICTION} as score from user_vectors u, movie_vectors m
where mid in (select mid from movies) and round(score, 6) > 0"""

_USER_RANK = "row_number() over (partition by uid order by round(score, 6) desc, mid)::int as rank"

TOP_MOVIES_PER_USER = (
    f"select *, {_USER_RANK} from ({_ALL_PREDICTIONS}) qualify rank <= 20"
)

TOP_UNRATED_MOVIES_PER_USER = f"""
select *, {_USER_RANK}
from ({_ALL_PREDICTIONS})
anti join ratings using (uid, mid) anti join rating_events using (uid, mid)
qualify rank <= 20"""

NEAREST_MOVIES = """
with vectors as (
    select mid, features::double[] as vector from movie_vectors
    where list_dot_product(vector, vector) > 0
)
select a.mid, b.mid as other_mid, list_cosine_similarity(a.vector, b.vector) as sim,
       row_number() over (partition by a.mid order by round(sim, 6) desc, b.mid)::int as rank
from vectors a join vectors b on a.mid != b.mid
where round(sim, 6) > 0.8
qualify rank <= 20"""
