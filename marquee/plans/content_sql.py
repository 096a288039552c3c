"""DuckDB reference queries for the ``content`` results that use exact (unhashed) vocabularies."""


def _weights(column: str, token_pattern: str) -> str:
    return f"""
select mid, term, count(*) as tf, count(*) over (partition by term) as df,
       tf * ln(((select count(*) from movies) + 1) / (df + 1)) as weight
from (select mid, unnest(regexp_extract_all(lower({column}), '{token_pattern}')) as term from movies)
group by mid, term"""


def _build_neighbours_sql(weights_sql: str, threshold: float) -> str:
    return f"""
with units as (
    select mid, term, weight / sqrt(sum(weight * weight) over (partition by mid)) as weight
    from ({weights_sql}) where weight > 0
)
select a.mid, b.mid as other_mid, sum(a.weight * b.weight) as sim,
       row_number() over (partition by a.mid order by round(sim, 6) desc, b.mid)::int as rank
from units a join units b on a.term = b.term and a.mid != b.mid
group by a.mid, b.mid
having round(sim, 6) > {threshold}
qualify rank <= 20"""


GENRE_WEIGHTS = _weights("genres", r"[^| \t-\r]+")

GENRE_NEIGHBOURS = _build_neighbours_sql(GENRE_WEIGHTS, 0.6)

PLOT_NEIGHBOURS = _build_neighbours_sql(_weights("descri", r"[\p{L}\p{N}]+"), 0.2)
