"""The site's delimited line formats. Malformed lines get a reject reason and don't fail the job."""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee import schemas
from marquee.functions.numbers import format_stars, parse_decimal, parse_integer
from marquee.functions.text import trim_whitespace

# Prefix that the web service logs before each rating payload.
RATING_MARKER = "MOVIE_RATING_PREFIX:"

_NUMBER_PARSERS = {"bigint": parse_integer, "double": parse_decimal}


class LineFormat(NamedTuple):
    """A delimited text format with no header or quoting."""

    separator: str
    columns: str


MOVIE_LINE_FORMAT = LineFormat("^", schemas.MOVIE_SCHEMA)
RATING_LINE_FORMAT = LineFormat(",", schemas.RATING_SCHEMA)
TAG_LINE_FORMAT = LineFormat(",", schemas.TAG_SCHEMA)
EVENT_PAYLOAD_FORMAT = LineFormat("|", schemas.RATING_SCHEMA)


def parse_lines(
    lines: DataFrame, line_format: LineFormat, column: str = "line"
) -> DataFrame:
    """Add ``status`` and the typed, trimmed fields of each line; extra fields are ignored.

    ``status`` is 'ok', 'too_few_fields' or 'bad_number'. All fields of a rejected line are null.
    """
    schema = StructType.fromDDL(line_format.columns)
    raw_fields = F.split(column, re.escape(line_format.separator), len(schema) + 1)
    field_exprs, numeric_cols = {}, []
    for index, field in enumerate(schema):
        field_exprs[field.name] = trim_whitespace(F.get("_pieces", index))
        if parser := _NUMBER_PARSERS.get(field.dataType.simpleString()):
            field_exprs[field.name] = parser(field_exprs[field.name])
            numeric_cols.append(field.name)
    status = F.expr(f"""case when size(_pieces) < {len(schema)} then 'too_few_fields'
                 when {" or ".join(f"{name} is null" for name in numeric_cols)} then 'bad_number'
                 else 'ok' end""")
    return (
        lines.withColumn("_pieces", raw_fields)
        .withColumns(field_exprs)
        .withColumn("status", status)
        .selectExpr(
            *lines.columns,
            "status",
            *(f"if(status = 'ok', {name}, null) as {name}" for name in schema.names),
        )
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that parsed successfully, without the ``status`` column."""
    return parsed.where("status = 'ok'").drop("status")


def filter_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with ``status`` renamed to ``reason``."""
    return parsed.where("status != 'ok'").withColumnRenamed("status", "reason")


def extract_rating_payloads(log: DataFrame, marker: str = RATING_MARKER) -> DataFrame:
    """Extract (seq, payload) from the log lines that contain ``marker``.

    The payload is the text after the first marker, up to the second marker if there is one.
    """
    payload = trim_whitespace(F.split_part("line", F.lit(marker), F.lit(2)))
    return log.where(F.col("line").contains(marker)).select(
        "seq", payload.alias("payload")
    )


def parse_log(log: DataFrame) -> DataFrame:
    """Parse the rating lines of a static or streaming log into events with a ``status``."""
    return parse_lines(extract_rating_payloads(log), EVENT_PAYLOAD_FORMAT, "payload")


def format_rating_log_line(marker: str = RATING_MARKER) -> Column:
    """Format the uid, mid, score and ts columns as a log line that ``parse_log`` can parse."""
    payload = F.concat_ws(
        EVENT_PAYLOAD_FORMAT.separator, "uid", "mid", format_stars("score"), "ts"
    )
    return F.concat(F.lit(marker), payload)
