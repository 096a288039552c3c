"""DuckDB SQL equivalents of the final results of the ``log`` jobs."""

from marquee.plans.loading_sql import (
    decimal_field,
    integer_field,
    build_parse_lines_sql,
    text_field,
)

RATING_PAYLOADS = f"""
select seq, {text_field(2)} as payload
from (select seq, string_split(line, 'MOVIE_RATING_PREFIX:') as pieces from app_log)
where len(pieces) > 1"""

PARSED_EVENTS = build_parse_lines_sql(
    f"select seq, payload as line from ({RATING_PAYLOADS})",
    "seq",
    "|",
    dict(
        uid=integer_field(1),
        mid=integer_field(2),
        score=decimal_field(3),
        ts=integer_field(4),
    ),
)
