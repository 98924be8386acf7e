"""Raw CSV ball files: parse, bind columns by header name, cast and validate.

A feed row is one line of one file (``source_file``, ``line_no``, ``line``).
Parsing is done with Spark's built-in string and array expressions, so it runs
in the JVM inside whole-stage code generation, one line at a time, with no
Python in the path. A line is only ever joined with the header of its own file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions import lenient_int
from crease.schema import FEED_COLUMNS

BOM = "\ufeff"

# One CSV field: double-quoted (a quote inside written as two), or plain text
# without commas. Quotes after the first character of plain text are text.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"][^,]*+|'
# A whole well-formed line: fields separated by single commas.
_LINE = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# A comma followed by one field; the line is searched with a comma put in
# front, so every match is at least one character long and empty fields are
# never skipped.
_TOKEN = rf",({_FIELD})"

REJECT_FIELD_COUNT = "field count differs from header"
REJECT_QUOTING = "malformed quoting"
REJECT_NO_HEADER = "file has no header line"


def strip_line(line: Column, line_no: Column) -> Column:
    """The line without one trailing carriage return, and without a leading
    byte-order mark when it is line 1."""
    no_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.when(
        (line_no == 1) & no_cr.startswith(BOM), no_cr.substr(F.lit(2), F.length(no_cr))
    ).otherwise(no_cr)


def split_fields(text: Column) -> Column:
    """The fields of a CSV line, unquoted, as ``array<string>``."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_TOKEN), 1)
    return F.transform(
        raw,
        lambda x: F.when(
            x.startswith('"'), F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(x),
    )


def well_formed(text: Column) -> Column:
    return text.rlike(_LINE)


def _bound(fields: Column, header: Column, name: str) -> Column:
    pos = F.array_position(header, name)
    return F.when(pos > 0, F.element_at(fields, pos.cast("int")))


def _typed(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.when(value != "", value)
    return lenient_int(value, dtype.simpleString())


def classify_lines(feed: DataFrame) -> DataFrame:
    """Every data line with its file's header fields and its own fields.

    Adds ``text`` (the stripped line), ``fields``, ``header`` and ``reason``
    (NULL for an accepted line). Empty lines and lines equal to their file's
    header are dropped. Headers are one row per file, joined back on
    ``source_file``; a file without a line 1 rejects all of its lines.
    """
    lines = feed.select(
        "source_file", "line_no", strip_line(F.col("line"), F.col("line_no")).alias("text")
    )
    headers = lines.where(F.col("line_no") == 1).select(
        "source_file",
        F.col("text").alias("header_text"),
        split_fields(F.col("text")).alias("header"),
    )
    body = lines.where((F.col("line_no") != 1) & (F.col("text") != ""))
    joined = body.join(headers, "source_file", "left").where(
        F.col("header_text").isNull() | (F.col("text") != F.col("header_text"))
    )
    ok_quotes = well_formed(F.col("text"))
    fields = F.when(ok_quotes, split_fields(F.col("text")))
    return joined.select(
        "source_file",
        "line_no",
        "text",
        fields.alias("fields"),
        "header",
        F.when(F.col("header").isNull(), F.lit(REJECT_NO_HEADER))
        .when(~ok_quotes, F.lit(REJECT_QUOTING))
        .when(F.size(fields) != F.size("header"), F.lit(REJECT_FIELD_COUNT))
        .alias("reason"),
    )


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Typed delivery rows of the accepted lines, columns bound by header name."""
    ok = classified.where(F.col("reason").isNull())
    cols = [
        _typed(_bound(F.col("fields"), F.col("header"), name), dtype).alias(name)
        for name, dtype in FEED_COLUMNS
    ]
    return ok.select("source_file", "line_no", *cols)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines: file, line number, the reason and the line's text."""
    return classified.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "reason", F.col("text").alias("line")
    )


def parse_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted rows, rejected lines)`` of a set of whole feed files."""
    classified = classify_lines(feed)
    return accepted_rows(classified), rejected_lines(classified)
