"""Strict JSON parsing for document validation, built on `from_json`.

On its own, `from_json` ignores trailing text and coerces the number 5 to the string "5". This module prefixes
every string with a marker before parsing, so strings can be distinguished from other types afterwards. It also
appends an unmarked sentinel object, which is parsed as the second element only if the input was exactly one value.

In this module, an *object* is an array of (key, value) entries in document order, and a *value* is one of those
values: null, a marked string, or the JSON text of any other type.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_MARKER = "~"
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def parse_object(text: str) -> Column:
    """Parse text into an object. Returns null unless the text is exactly one valid JSON object."""
    marked = f"""regexp_replace({text}, r'{_STRING_PATTERN}', '"{_STRING_MARKER}$1')"""
    parsed = f"""from_json(concat('[', {marked}, ',{{"end":1}}]'), 'array<map<string,string>>', {_OPTIONS})"""
    validated = (
        f"filter(array({parsed}), pair -> map_contains_key(get(pair, 1), 'end'))"
    )
    return F.expr(f"map_entries(get(get({validated}, 0), 0))")


def with_lower_case_keys(json_object: str) -> Column:
    lower_key = (
        f"translate(entry.key, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return F.expr(
        f"transform({json_object}, entry -> named_struct('key', {lower_key}, 'value', entry.value))"
    )


def _member_sql(json_object: str, key: str) -> str:
    return f"try_element_at(filter({json_object}, entry -> entry.key = '{_STRING_MARKER}{key}'), -1).value"


def _parse_object_sql(value: str) -> str:
    return f"map_entries(from_json({value}, 'map<string,string>'))"


def get_member(json_object: str, key: str, *nested_keys: str) -> Column:
    """Return the value at a key path, or null if it is missing. For duplicate keys, the last one is used."""
    value = _member_sql(json_object, key)
    for nested_key in nested_keys:
        value = _member_sql(_parse_object_sql(value), nested_key)
    return F.expr(value)


def as_object(value: str) -> Column:
    """Return the value as an object, or null if it is not an object."""
    return F.expr(_parse_object_sql(value))


def as_array(value: str) -> Column:
    """Return the value as an array of values, or null if it is not an array."""
    return F.expr(f"from_json({value}, 'array<string>')")


def as_string(value: str) -> Column:
    """Return the value as a string, or null if it is not a string."""
    return F.expr(
        f"CASE WHEN startswith({value}, '{_STRING_MARKER}') THEN substr({value}, 2) END"
    )


def _parse_number_sql(value: str) -> str:
    return f"CASE WHEN abs(try_cast({value} AS double)) < double('inf') THEN try_cast({value} AS double) END"


def as_number(value: str) -> Column:
    """Return the value as a double, or null if it is not a finite number."""
    return F.expr(_parse_number_sql(value))


def all_numeric_or_null(values: str) -> Column:
    """Check that every value in an array is a number or null."""
    return F.expr(
        f"forall({values}, item -> item IS NULL OR {_parse_number_sql('item')} IS NOT NULL)"
    )
