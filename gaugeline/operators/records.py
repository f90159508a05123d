"""Parse the text of observation files into numbered, typed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions import csv_text, numbers, times
from gaugeline.operators.files import observation_files
from gaugeline.operators.sizes import has_sufficient_parallelism
from gaugeline.schemas import FILE_KEY

RAW_FIELDS = ["time_raw", "value_raw", "error_raw"]

# Large files are split into blocks of this many records so they can be parsed in parallel.
RECORDS_PER_BLOCK = 4096


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Replace `line` with `well_formed` and the three raw fields, which are null for malformed records."""
    return (
        lines_df.withColumn("fields", csv_text.parse_fields("line"))
        .withColumn("well_formed", F.expr("array_size(fields) = 3"))
        .withColumns(
            {
                name: F.expr(f"IF(well_formed, get(fields, {i}), NULL)")
                for i, name in enumerate(RAW_FIELDS)
            }
        )
        .drop("line", "fields")
    )


def _explode_numbered_lines(files_df: DataFrame) -> DataFrame:
    """Return (batch_dir, file_name, has_distinct_seconds, row_no, line). A file with no records gets a null header."""
    block_starts_sql = (
        f"sequence(0, greatest(array_size(lines) - 1, 0), {RECORDS_PER_BLOCK})"
    )
    blocks_sql = f"transform({block_starts_sql}, start -> slice(lines, start + 1, {RECORDS_PER_BLOCK}))"
    file_cols = [*FILE_KEY, "has_distinct_seconds"]
    blocks_df = (
        observation_files(files_df)
        .select(*FILE_KEY, csv_text.split_lines("file_text").alias("lines"))
        .withColumn(
            "has_distinct_seconds", csv_text.has_provably_distinct_seconds("lines")
        )
        .selectExpr(*file_cols, f"posexplode({blocks_sql}) AS (block_no, lines)")
    )
    if not has_sufficient_parallelism(files_df):
        blocks_df = blocks_df.hint("rebalance", *FILE_KEY, "block_no")
    lines_df = blocks_df.selectExpr(
        *file_cols, "block_no", "posexplode_outer(lines) AS (line_no, line)"
    )
    return lines_df.selectExpr(
        *file_cols,
        f"block_no * {RECORDS_PER_BLOCK} + coalesce(line_no, 0) AS row_no",
        "line",
    )


def split_records(files_df: DataFrame) -> DataFrame:
    """Split each observation file into one row per record, with `row_no` starting at 0 for the header."""
    return _with_fields(
        _explode_numbered_lines(files_df)
        .filter("line IS NOT NULL")
        .drop("has_distinct_seconds")
    )


def header_records(files_df: DataFrame) -> DataFrame:
    """Return the first record of each observation file."""
    first_line = F.get(csv_text.split_lines("file_text"), 0)
    return _with_fields(
        observation_files(files_df).select(*FILE_KEY, first_line.alias("line"))
    )


def parse_timestamps(records_df: DataFrame) -> DataFrame:
    """Add `obs_time`, `offset_minutes` and the unrounded `utc_second`, or a `time_fault` if parsing fails.

    `utc_second` is a separate column because a fraction such as .9999996 rounds `obs_time` up to the next second.
    """
    return (
        records_df.withColumn("aligned", times.normalise_time_text("time_raw"))
        .withColumn("offset_minutes", times.offset_minutes("aligned"))
        .withColumn("utc_second", times.to_epoch_seconds("aligned", "offset_minutes"))
        .withColumns(
            {
                "obs_time": times.to_rounded_timestamp("aligned", "utc_second"),
                "offset_minutes": F.expr(
                    "IF(utc_second IS NULL, NULL, offset_minutes)"
                ),
                "time_fault": F.expr("IF(utc_second IS NULL, 'bad_time', NULL)"),
            }
        )
        .drop("aligned")
    )


def parse_measurements(records_df: DataFrame) -> DataFrame:
    """Add `obs_value` and `obs_error` as finite numbers, or a `value_fault` or `error_fault` for invalid input."""
    for field in ("value", "error"):
        raw_col = f"{field}_raw"
        parsed_col = f"obs_{field}"
        records_df = (
            records_df.withColumn(parsed_col, numbers.parse_decimal(raw_col))
            .withColumn(parsed_col, numbers.finite_or_null(parsed_col))
            .withColumn(
                f"{field}_fault", numbers.number_error_code(raw_col, parsed_col, field)
            )
        )
    return records_df


def parse_record_fields(records_df: DataFrame) -> DataFrame:
    """Parse all raw fields, adding each record's first error as `code` and the invalid input as `refused_text`.

    Headers are only checked for CSV structure.
    """
    status_code = F.expr("""
        CASE WHEN NOT well_formed THEN 'csv_shape'
             WHEN row_no = 0 THEN 'ok'
             ELSE coalesce(time_fault, value_fault, error_fault, 'ok') END""")
    when_clauses = " ".join(
        f"WHEN {field}_fault IS NOT NULL THEN {field}_raw"
        for field in ("time", "value", "error")
    )
    invalid_text = F.expr(f"CASE WHEN row_no = 0 THEN NULL {when_clauses} END")
    return parse_measurements(parse_timestamps(records_df)).withColumns(
        {"code": status_code, "refused_text": invalid_text}
    )


def parse_records(files_df: DataFrame) -> DataFrame:
    """Parse all observation files into typed records. A file containing only line breaks gets a malformed header."""
    return parse_record_fields(_with_fields(_explode_numbered_lines(files_df)))
