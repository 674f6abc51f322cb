"""Checking and typing the lines of candle files: `date,hour,open,high,low,close,flag`.

Spark's CSV reader skips blank lines, accepts exponents, and misses faults in the columns that a
query does not read. So files are read as text and all seven fields are checked here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    size,
    split,
    substring,
    when,
)

from wickwork.functions.trading import CANDLE_PRICE_TYPE, PRICE_COLUMNS, any_null
from wickwork.operators.filters import filter_without_pushdown

FILE_KEY = ("delivery_id", "symbol")
FIELDS = ("date_text", "hour_text", *PRICE_COLUMNS, "delete_flag")

# File format: maximum date and hour lengths, and accepted flag values (case-insensitive).
DATE_LENGTH = 11
HOUR_LENGTH = 6
TRUE_FLAGS = ("1", "t", "true", "y", "yes", "on")
FALSE_FLAGS = ("0", "f", "false", "n", "no", "off")

_NUMBER_PATTERN = r" *+[+-]?(?:\d++\.?\d*+|\.\d++) *+"
_TRUE_PATTERN = rf" *+(?i:{'|'.join(TRUE_FLAGS)}) *+"
_FALSE_PATTERN = rf" *+(?i:{'|'.join(FALSE_FLAGS)}) *+"

# Matches nearly all valid lines and no invalid ones: no quotes, and simple prices below 9999.
_FAST_PATH_PATTERN = (
    rf'[^,"]{{1,{DATE_LENGTH}}}+,[^,"]{{1,{HOUR_LENGTH}}}+,'
    + r" ?(?!9999)\d{1,4}+(?:\.\d*+)?+," * len(PRICE_COLUMNS)
    + rf"(?:{_FALSE_PATTERN}|{_TRUE_PATTERN})"
)


def parse_lines(lines: DataFrame, price_type: str = CANDLE_PRICE_TYPE) -> DataFrame:
    """Parse `line_text` into the seven typed `FIELDS` and add `fault`, null for a valid line.

    `fault` is the first failed check among 'field_count', 'empty_field', 'too_long', 'bad_number',
    'out_of_range' and 'bad_flag'. Does not check that the date and hour form a valid timestamp.
    """
    raw_columns = [f"_{name}" for name in FIELDS]
    date, hour, *prices, flag = map(col, raw_columns)
    typed_columns = {
        "date_text": date,
        "hour_text": hour,
        **{
            name: text.try_cast(price_type) for name, text in zip(PRICE_COLUMNS, prices)
        },
        "delete_flag": when(_is_full_match(flag, _FALSE_PATTERN), False).when(
            _is_full_match(flag, _TRUE_PATTERN), True
        ),
    }
    error_code = (
        when(size("_fields") != len(FIELDS), "field_count")
        .when(lit("").isin(date, hour, *prices, flag), "empty_field")
        .when((length(date) > DATE_LENGTH) | (length(hour) > HOUR_LENGTH), "too_long")
        .when(
            ~_is_full_match(
                concat_ws(",", *prices), ",".join([_NUMBER_PATTERN] * len(prices))
            ),
            "bad_number",
        )
        .when(any_null(PRICE_COLUMNS), "out_of_range")
        .when(isnull("delete_flag"), "bad_flag")
    )
    return (
        lines.withColumn("_fields", split("line_text", ","))
        .withColumns(
            {
                name: _strip_quotes(get("_fields", i))
                for i, name in enumerate(raw_columns)
            }
        )
        .withColumns(typed_columns)
        .withColumn("fault", error_code)
        .drop("_fields", *raw_columns)
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add only the `fault` column of `parse_lines`, skipping parsing for fast-path matches."""
    slow_path_text = when(
        ~_is_full_match(col("line_text"), _FAST_PATH_PATTERN), col("line_text")
    )
    parsed = parse_lines(
        lines.withColumns({"_line": col("line_text"), "line_text": slow_path_text})
    )
    return parsed.withColumns(
        {"fault": when(isnotnull("line_text"), col("fault")), "line_text": col("_line")}
    ).select(*lines.columns, "fault")


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail validation, with the error code as `reason`."""
    invalid_lines = filter_without_pushdown(validate_lines(lines), isnotnull("fault"))
    return invalid_lines.withColumnRenamed("fault", "reason")


def build_file_report(parsed: DataFrame) -> DataFrame:
    """Report each file's load status and first invalid line. Any invalid line fails the file."""
    is_bad = col("is_bad")
    return merge_partial_reports(
        parsed.groupBy(*FILE_KEY, isnotnull("fault").alias("is_bad"))
        .agg(count("*").alias("line_count"), F.min("line_no").alias("first_line"))
        .withColumn("bad_lines", when(is_bad, col("line_count")).otherwise(0))
        .withColumn("first_bad_line", when(is_bad, col("first_line")))
    )


def merge_partial_reports(partial_reports: DataFrame) -> DataFrame:
    """Merge partial `line_count`, `bad_lines` and `first_bad_line` into one report row per file."""
    is_valid = col("bad_lines") == 0
    return (
        partial_reports.groupBy(*FILE_KEY)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("bad_lines").alias("bad_lines"),
            F.min("first_bad_line").alias("first_bad_line"),
        )
        .select(
            *FILE_KEY,
            when(is_valid, "done").otherwise("error").alias("status"),
            "line_count",
            "bad_lines",
            "first_bad_line",
            when(is_valid, col("line_count")).otherwise(0).alias("rows_loaded"),
        )
    )


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^{pattern}\z")


def _strip_quotes(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(is_quoted, substring(field, 2, length(field) - 2)).otherwise(field)
