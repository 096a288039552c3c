"""Edge-case tests for column expressions. The malformed values are synthetic."""

from datetime import date

from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from marquee.functions import dates, numbers, text
from marquee.sources.records import parse_log, format_rating_log_line
from tests import brute_force
from tests.compare import assert_rows
from tests.sites import INF, MAX_ID, MIN_ID, NAN, make_df

VALUE_COLUMN = "value"


def assert_expression_results(spark, column_type: str, expression, cases: dict) -> None:
    input_df = make_df(
        spark, [(value,) for value in cases], f"{VALUE_COLUMN} {column_type}"
    )
    assert_rows(
        input_df.select(VALUE_COLUMN, expression), list(cases.items()), tolerance=0
    )


def test_parse_integer_accepts_only_ascii_64_bit_integers(spark):
    valid = {"7": 7, "+7": 7, "-007": -7, str(MIN_ID): MIN_ID, "0" * 30 + "1": 1}
    invalid = ["", "+", "1.0", "1e3", "7L", "٣", "7 ", str(MAX_ID + 1), None]
    assert_expression_results(
        spark,
        "string",
        numbers.parse_integer(F.col(VALUE_COLUMN)),
        valid | dict.fromkeys(invalid),
    )


def test_parse_decimal_accepts_only_finite_decimals(spark):
    valid = {"4.5": 4.5, ".5": 0.5, "5.": 5.0, "-1E+1": -10.0, "1e-999": 0.0}
    invalid = ["", ".", "NaN", "inf", "1e999", "4d", "0x1p2", "1,5", None]
    assert_expression_results(
        spark,
        "string",
        numbers.parse_decimal(F.col(VALUE_COLUMN)),
        valid | dict.fromkeys(invalid),
    )


def test_to_stars_halves_scores_with_decimal_rounding(spark):
    cases = {
        8.0: "4.0",
        7.0: "3.5",
        8.25: "4.13",
        -8.25: "-4.13",
        2.01: "1.01",
        20.0: "10.0",
    }
    cases |= {-0.001: "0.0", -0.0: "0.0", 2e22: "10000000000000000000000.0"}
    assert_expression_results(
        spark, "double", numbers.format_stars(numbers.to_stars(VALUE_COLUMN)), cases
    )


def test_half_star_bucket_rounds_half_up(spark):
    cases = {
        0.24: None,
        0.25: 1,
        3.24: 6,
        3.25: 7,
        5.0: 10,
        5.25: None,
        NAN: None,
        -INF: None,
    }
    assert_expression_results(
        spark, "double", numbers.half_star_bucket(VALUE_COLUMN), cases
    )


def test_millis_to_seconds_uses_floor_division(spark):
    cases = {
        value: value // 1000 for value in (0, 1999, -1, -1000, -1001, MAX_ID, MIN_ID)
    }
    assert_expression_results(
        spark, "long", dates.millis_to_seconds(VALUE_COLUMN), cases
    )


def test_year_month_from_epoch_seconds_and_milliseconds(spark):
    cases = {0: 197001, -1: None, 1262303999: 200912, 1262304000000: 201001, None: None}
    cases |= {
        10**11 - 1: 513811,
        10**11: 197303,
        253402300799999: 999912,
        253402300800000: None,
    }
    assert_expression_results(
        spark,
        "long",
        dates.to_year_month(dates.to_epoch_seconds(VALUE_COLUMN)),
        cases | {MIN_ID: None},
    )


def test_to_storage_timestamp_is_idempotent(spark):
    cases = {5: 5, 10**11: 10**8, 10**14 - 1: 10**11 - 1, 10**14: 10**14, None: None}
    assert_expression_results(
        spark, "long", dates.to_storage_timestamp(VALUE_COLUMN), cases
    )


def test_to_year_month_respects_time_zone(spark):
    cases = {1262275199: 200912, 1262275200: 201001, MAX_ID: None}
    assert_expression_results(
        spark, "long", dates.to_year_month(F.col(VALUE_COLUMN), "Asia/Shanghai"), cases
    )


def test_parse_long_date_accepts_only_valid_long_form_dates(spark):
    valid = {
        "March 4, 2011": date(2011, 3, 4),
        "  fEBRUARY 29, 2024 ": date(2024, 2, 29),
    }
    invalid = [
        "February 29, 2023",
        "Mar 4, 2011",
        "March  4, 2011",
        "March 4, 11",
        "May 0, 2011",
    ]
    invalid += ["\tMay 1, 2011", "2011-03-04", "", None]
    assert_expression_results(
        spark,
        "string",
        dates.parse_long_date(VALUE_COLUMN),
        valid | dict.fromkeys(invalid),
    )


def test_tokenize_words_handles_unicode_scripts(spark):
    cases = {
        "L'Été, 2001: 月亮🎬Ветер": ["l", "été", "2001", "月亮", "ветер"],
        "?!": [],
        None: None,
    }
    assert_expression_results(spark, "string", text.tokenize_words(VALUE_COLUMN), cases)


def test_split_on_commas_drops_only_trailing_empty_strings(spark):
    cases = {
        "a,, b,,": ["a", "", " b"],
        ",a": ["", "a"],
        ",,": [],
        "": [],
        "a, ": ["a", " "],
    }
    assert_expression_results(
        spark, "string", text.split_on_commas(VALUE_COLUMN), cases
    )


def test_name_hash_matches_known_values(spark):
    cases = {"abc": 96354, "Aa": 2112, "BB": 2112, "": 0, None: None, "😀": 1772899}
    assert_expression_results(
        spark,
        "string",
        text.name_hash(VALUE_COLUMN),
        cases | {"polygenelubricants": -(2**31)},
    )


@settings(max_examples=8, deadline=None, database=None)
@given(strategies.sets(strategies.text(), min_size=20))
def test_name_hash_matches_reference_for_arbitrary_text(spark, names):
    assert_expression_results(
        spark,
        "string",
        text.name_hash(VALUE_COLUMN),
        {n: brute_force.hash_username(n) for n in names},
    )


ID_STRATEGY = strategies.integers(MIN_ID, MAX_ID)
SCORE_STRATEGY = strategies.integers(-(10**6), 10**6).map(
    lambda hundredths: hundredths / 100
)


@settings(max_examples=8, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.tuples(
            ID_STRATEGY, ID_STRATEGY, ID_STRATEGY, SCORE_STRATEGY, ID_STRATEGY
        ),
        min_size=20,
    )
)
def test_rating_log_line_round_trip(spark, events):
    log_df = make_df(spark, events, "rating_events").select(
        "seq", format_rating_log_line().alias("line")
    )
    assert_rows(parse_log(log_df).drop("payload", "status"), events, tolerance=0)
