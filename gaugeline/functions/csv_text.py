"""Strict CSV parsing for observation files: one record per line, with exactly three fields.

Spark's CSV reader tolerates stray quotes and cannot distinguish an empty field from a missing one, so it cannot
be used to validate files.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field either contains no quotes or commas, or is fully quoted with inner quotes escaped by doubling.
_FIELD = r'([^",]*+|"(?:[^"]++|"")*+")'
RECORD_PATTERN = rf"\A{_FIELD},{_FIELD},{_FIELD}\z"


def split_lines(text: str) -> Column:
    """Split text into non-empty lines, stripping at most one trailing carriage return from each."""
    return F.expr(
        rf"array_remove(split(replace(concat({text}, '\n'), '\r\n', '\n'), '\n'), '')"
    )


def parse_fields(line: str) -> Column:
    """Parse a line into unquoted fields. The result has three fields if and only if the record is well formed."""
    unquoted = ", ".join(
        rf"""replace(regexp_replace(regexp_extract({line}, r'{RECORD_PATTERN}', {n}), r'\A"|"\z', ''), '""', '"')"""
        for n in (1, 2, 3)
    )
    return F.expr(f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {line} RLIKE r'{RECORD_PATTERN}' THEN array({unquoted})
             ELSE array() END""")


def has_provably_distinct_seconds(lines: str) -> Column:
    """Check, without parsing timestamps, that no two data lines fall in the same second.

    Returns true if every data line starts with a UTC timestamp with a two-digit hour and the prefixes up to the
    second are all distinct. A false result is inconclusive.
    """
    prefix = "IF(endswith(substring_index(line, ',', 1), 'Z') AND substr(line, 14, 1) = ':', left(line, 19), '')"
    prefixes = f"transform(slice({lines}, 2, array_size({lines})), line -> {prefix})"
    return F.expr(
        f"array_size(array_except({prefixes}, array(''))) = array_size({lines}) - 1"
    )


def extract_header_unit(field: str) -> Column:
    """Extract the unit from the last pair of parentheses in a header field such as `shift (mm)`; null if absent."""
    return F.expr(
        rf"try_element_at(regexp_extract_all({field}, r'\(([^()]*+)\)', 1), -1)"
    )
