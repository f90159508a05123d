"""Parse numeric measurements from text and round them to the precision used in sync mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits with an optional decimal point, and an optional exponent. Spark's cast alone would also
# accept padding, 'Inf', hexadecimal and suffixes such as '1d'.
NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
NAN_PATTERN = r"\A[nN][aA][nN]\z"


def all_finite(*columns: str) -> Column:
    """Check that none of the columns is null, NaN or infinite."""
    return F.expr(
        " AND ".join(
            f"{column} IS NOT NULL AND abs({column}) < double('inf')"
            for column in columns
        )
    )


def finite_or_null(number: str) -> Column:
    """Return the number if it is finite, otherwise null. Negative zero is normalised to zero."""
    return F.expr(f"CASE WHEN abs({number}) < double('inf') THEN {number} + 0D END")


def parse_decimal(raw: str) -> Column:
    """Parse a decimal literal to the nearest double. Returns infinity on overflow and null for invalid text."""
    return F.expr(f"CASE WHEN {raw} RLIKE r'{NUMBER_PATTERN}' THEN double({raw}) END")


def number_error_code(raw: str, parsed: str, field: str) -> Column:
    """Return the error code `nan_<field>` or `bad_<field>` if `raw` failed to parse, otherwise null."""
    return F.expr(
        f"""
        CASE WHEN {parsed} IS NULL THEN IF({raw} RLIKE r'{NAN_PATTERN}', 'nan_{field}', 'bad_{field}') END"""
    )


def format_six_decimals(number: str) -> Column:
    """Round the exact binary value to six decimal places with ties to even, matching `%f`.

    Spark's `round` and `bround` use the shortest decimal representation, so they can misround values that are
    close to a tie. Scaling by a million can also introduce a false tie. Splitting the number into high and low
    parts whose products are exact (Dekker, 1971) recovers the rounding error of the scaling, and its sign
    breaks the tie. From 2^33 upwards, doubles are more than 1e-6 apart and are returned unchanged.
    """
    scaled = f"({number} * 1e6)"
    split_product = f"({number} * {2**27 + 1}D)"
    high = f"({split_product} - ({split_product} - {number}))"
    rounding_error = f"(({high} * 1e6 - {scaled}) + ({number} - {high}) * 1e6)"
    return F.expr(f"""
        CASE WHEN abs({number}) >= {2**33}D THEN {number}
             WHEN abs({scaled} - rint({scaled})) = 0.5D THEN rint({scaled} + signum({rounding_error}) / 2) / 1e6
             ELSE rint({scaled}) / 1e6 END + 0D""")
