"""DuckDB SQL equivalent of the final result of the ``queues`` job."""

RATING_QUEUES = """
select uid, row_number() over (partition by uid order by ts desc, seq desc)::int as position,
       seq, mid, score, ts
from rating_events where isfinite(score)
qualify position <= 40"""
