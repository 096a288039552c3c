"""Tests for chart and genre matching cases that the SQL comparison tests do not cover."""

import pytest

from marquee.operators.charts import get_latest_releases
from tests.compare import assert_rows
from tests.sites import make_df, make_movie

MOVIES = [
    make_movie(1, genres="Action|Science fiction", issue="November 20, 2001"),
    make_movie(2, genres="ACTION|action|tv", issue="April 3, 2010"),
    make_movie(3, genres="Musical", issue="September 1, 1995"),
    make_movie(4, genres=""),
    make_movie(5),
]


@pytest.mark.parametrize(
    "as_text, order", [(False, [2, 1, 3, 4]), (True, [3, 1, 2, 4])]
)
def test_latest_releases_sort_by_parsed_date_or_raw_string(spark, as_text, order):
    chart_df = get_latest_releases(make_df(spark, MOVIES, "movies"), 4, as_text)
    assert_rows(chart_df.select("rank", "mid"), list(enumerate(order, 1)))
