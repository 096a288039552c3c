"""DuckDB reference queries for ``loading``."""

from marquee.schemas import MOVIE_FIELDS


def text_field(position: int) -> str:
    """Return a SQL expression for the trimmed field at the 1-based ``position`` in ``pieces``."""
    return (
        rf"regexp_replace(pieces[{position}], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    )


def integer_field(position: int) -> str:
    text = text_field(position)
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), try_cast({text} as bigint), null)"


def decimal_field(position: int) -> str:
    text = text_field(position)
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({text} as double)"
    return f"if(regexp_full_match({text}, '{decimal_pattern}') and isfinite({value}), {value}, null)"


def seconds_field(position: int) -> str:
    return f"{integer_field(position)} // if({integer_field(position)} >= 100000000000, 1000, 1)"


def build_parse_lines_sql(
    lines_sql: str, key: str, separator: str, fields: dict[str, str]
) -> str:
    """Build a query parsing each ``line`` of ``lines_sql`` into ``key``, status and ``fields``."""
    return f"""
select {key}, status, {", ".join(f"if(status = 'ok', {name}, null) as {name}" for name in fields)}
from (
    select *, case when len(pieces) < {len(fields)} then 'too_few_fields'
                   when {" or ".join(f"{name} is null" for name in fields)} then 'bad_number'
                   else 'ok' end as status
    from (select *, {", ".join(f"{expr} as {name}" for name, expr in fields.items())}
          from (select {key}, string_split(line, '{separator}') as pieces from ({lines_sql})))
)"""


PARSED_MOVIE_LINES = build_parse_lines_sql(
    "select * from import_lines where file_name = 'movies'",
    "line_id",
    "^",
    {"mid": integer_field(1)}
    | {name: text_field(n) for n, name in enumerate(MOVIE_FIELDS, 2)},
)

PARSED_RATING_LINES = build_parse_lines_sql(
    "select * from import_lines where file_name = 'ratings'",
    "line_id",
    ",",
    dict(
        uid=integer_field(1),
        mid=integer_field(2),
        score=decimal_field(3),
        ts=seconds_field(4),
    ),
)

PARSED_TAG_LINES = build_parse_lines_sql(
    "select * from import_lines where file_name = 'tags'",
    "line_id",
    ",",
    dict(
        uid=integer_field(1),
        mid=integer_field(2),
        tag=text_field(3),
        ts=seconds_field(4),
    ),
)

# CTEs that shadow the stored tables with the parsed import data.
LOADED_TABLES = f"""
movies as (
    select * from ({PARSED_MOVIE_LINES}) where status = 'ok'
    qualify row_number() over (partition by mid order by line_id desc) = 1
),
ratings as (select * from ({PARSED_RATING_LINES}) where status = 'ok'),
movie_tags as (select * from ({PARSED_TAG_LINES}) where status = 'ok')"""

LOADED_MOVIES = f"""
with {LOADED_TABLES}
select mid, name, genres,
       (select string_agg(distinct tag, '|' order by tag) from movie_tags where mid = m.mid)
           as tags,
       (select count(*) from ratings where mid = m.mid) as n_ratings,
       (select count(*) from movie_tags where mid = m.mid) as n_tags,
       (select avg(score) from ratings where mid = m.mid) as avg_score
from movies m"""
