"""Column expressions for parsing warehouse labels and raw input text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one RFC 4180 field. Possessive quantifiers avoid a regex stack overflow on long fields.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-5][0-9])?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_warehouse_name(label: Column) -> Column:
    """Extract the name from a warehouse label `id - name[ - suffix]`; null if missing or empty."""
    return F.nullif(F.split_part(label, F.lit(" - "), F.lit(2)), F.lit(""))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes; null if the quoting is malformed.

    Spark's CSV parser silently repairs stray and unclosed quotes, so it cannot report them.
    """
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_full_match(line, f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"),
        F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
        ),
    )


def format_csv_line(values: Column) -> Column:
    """Format an array of strings as a CSV line with every field quoted."""
    escaped = F.transform(
        values, lambda value: F.replace(value, F.lit('"'), F.lit('""'))
    )
    return F.concat(F.lit('"'), F.array_join(escaped, '","', ""), F.lit('"'))


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from `split_csv_line`; null if it is empty, quoted or not."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_sale_date(text: Column) -> Column:
    """Parse `YYYY-MM-DD[ HH:MM:SS]` as a local timestamp; null if the format or date is invalid."""
    return F.when(is_full_match(text, _DATE_PATTERN), text.try_cast("timestamp_ntz"))
