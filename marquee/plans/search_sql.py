"""DuckDB SQL reference queries for the ``search`` jobs."""

from marquee.plans.statistics_sql import MOVIES_WITH_MEANS

TOKENIZE_TEXT = r"unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+'))"

_BM25 = """ln(1 + (n_docs - df + 0.5) / (df + 0.5))
    * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * field_length / avg_length))"""

DOCUMENTS = """
select *, (
    select string_agg(distinct tag, '|' order by tag) from movie_tags where mid = m.mid
) as tags
from movies m"""


def build_postings_sql(documents_sql: str) -> str:
    """Build a query for the postings and statistics of the documents in ``documents_sql``."""
    return f"""
with occurrences as (
    select field, mid, {TOKENIZE_TEXT} as term
    from ({documents_sql}) unpivot (text for field in (name, descri, genres, actors, directors, tags))
),
lengths as (select field, mid, count(*) as field_length from occurrences group by all)
select field, term, mid, tf, field_length, count(*) over (partition by field, term) as df,
       n_docs, avg_length
from (select field, term, mid, count(*) as tf from occurrences group by all)
join lengths using (field, mid)
join (select field, count(*) as n_docs, avg(field_length) as avg_length from lengths group by all)
using (field)"""


POSTINGS = build_postings_sql(DOCUMENTS)

FULL_TEXT_HITS = f"""
with field_scores as (
    select request_id, mid, field, sum({_BM25}) as score
    from (
        select distinct request_id, {TOKENIZE_TEXT} as term
        from service_requests where route = 'search'
    ) join ({POSTINGS}) using (term)
    where field in ('name', 'descri')
    group by all
)
select request_id, mid, score,
       row_number() over (partition by request_id order by round(score, 6) desc, mid)::int as rank,
       name, avg_score
from (select request_id, mid, max(score) as score from field_scores group by all)
join ({MOVIES_WITH_MEANS}) using (mid)
qualify rank <= 100"""

# DuckDB computes edit distance in bytes, so each pair is first mapped to single-byte characters.
FUZZY_GENRE_HITS = f"""
with postings as (select * from ({POSTINGS}) where field = 'genres'),
pairs as (
    select request_id, lower(text) as query, term,
           array_to_string(list_distinct(string_split(query || term, '')), '') as letters,
           (select string_agg(chr(code::int), '') from range(1, 128) codes(code)) as bytes
    from service_requests, (select distinct term from postings)
    where route = 'genres'
),
near as (
    select request_id, term, least(length(query), length(term)) as shorter,
           levenshtein(translate(query, letters, bytes), translate(term, letters, bytes)) as edits
    from pairs
    where edits <= case when length(query) <= 2 then 0 when length(query) <= 5 then 1 else 2 end
    qualify row_number() over (partition by request_id order by edits, term) <= 50
)
select request_id, mid, max((1 - edits / shorter) * {_BM25}) as score,
       row_number() over (partition by request_id order by round(score, 6) desc, mid)::int as rank
from near join postings using (term)
group by request_id, mid
qualify rank <= 100"""


def build_more_like_this_sql(seeds_sql: str, postings_sql: str = POSTINGS) -> str:
    """Build a query for the most textually similar movies to each movie ID in ``seeds_sql``."""
    return f"""
with postings as materialized ({postings_sql}),
typical as (
    select mid as seed_mid, field, term from postings
    where mid in ({seeds_sql}) and tf >= 2 and df >= 5
    qualify row_number() over (
        partition by mid order by tf * (1 + ln((n_docs + 1) / (df + 1))) desc, field, term
    ) <= 25
)
select seed_mid, mid, sum({_BM25}) as score,
       row_number() over (partition by seed_mid order by round(score, 6) desc, mid)::int as rank
from (select *, count(*) over (partition by seed_mid) as n_terms from typical)
join postings using (field, term)
where mid != seed_mid
group by seed_mid, mid, n_terms
having count(*) >= n_terms * 3 // 10
qualify rank <= 100"""


REQUESTED_SEEDS = "select mid from service_requests where route = 'same'"

SIMILAR_TEXT_HITS = build_more_like_this_sql(REQUESTED_SEEDS)
