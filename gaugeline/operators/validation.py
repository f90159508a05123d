"""Validate CSV/sidecar file pairs and determine the load status of each file in a batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.catalog import Catalog, with_catalog_keys, with_pair_check
from gaugeline.operators.files import with_csv_file_name
from gaugeline.operators.frames import union_all
from gaugeline.operators.joins import lookup_join
from gaugeline.schemas import FILE_KEY, SYNC
from gaugeline.workspace import materialize

# File error codes and their messages, in order of precedence.
ERROR_MESSAGES = {
    "missing_sidecar": "there is no JSON file of the same name",
    "bad_json": "the sidecar is not one JSON object with values of the expected types",
    "not_point": "the type of the sidecar is not Point",
    "bad_coordinates": "the sidecar does not have exactly two coordinates",
    "csv_shape": "a record does not have three well-quoted fields",
    "bad_time": "a time is not an RFC 3339 time with a zone",
    "bad_value": "a value is not a finite decimal number",
    "nan_value": "a value is NaN",
    "bad_error": "an error is not a finite decimal number",
    "nan_error": "an error is NaN",
    "duplicate_time": "several rows are written with the same second",
    "unknown_type_method": "the catalog does not have this type with this method",
    "unknown_sample_system": "the catalog does not have this sample in this system",
    "empty_sync": "a file without rows cannot replace a site and type",
    "duplicate_key": "several rows fall in the same UTC second",
}
FIELD_ERROR_CODES = ("bad_time", "bad_value", "nan_value", "bad_error", "nan_error")
SYNC_ERROR_CODES = ("empty_sync", "duplicate_key")

# Columns of the parsed records that `summarise_records` requires.
SUMMARY_INPUTS = [
    *FILE_KEY,
    "row_no",
    "code",
    "refused_text",
    "utc_second",
    "offset_minutes",
    "has_distinct_seconds",
]


def summarise_records(records: DataFrame) -> DataFrame:
    """Return one row per file with its row counts, duplicate timestamp counts and first CSV error.

    `duplicate_times` counts rows that duplicate a second with the same UTC offset; `sync_collisions` counts those
    that duplicate a UTC second with any offset. `csv_fault` is null for a valid file. A malformed record anywhere
    takes precedence over an invalid field. `row_no` locates either, and `refused_text` is the field's raw text.
    """
    # Most files are known to have no duplicate seconds, so each is aggregated to one row before the shuffle.
    second = F.expr(
        "IF(fault IS NULL AND row_no > 0 AND NOT has_distinct_seconds, utc_second, NULL) AS second"
    )
    # Group invalid records a second time, by error. A min() over strings would require sorting all rows.
    error = F.expr(
        "explode(IF(code = 'ok', array(NULL), array(NULL, struct(code, refused_text)))) AS fault"
    )
    per_time = records.select("*", error).groupBy(
        *FILE_KEY, second, "offset_minutes", "fault"
    )
    per_time = per_time.agg(
        F.expr("count_if(fault IS NULL AND row_no > 0) AS data_rows"),
        F.expr(
            "count_if(fault IS NULL AND row_no > 0 AND utc_second IS NOT NULL) AS timed_rows"
        ),
        F.min("row_no").alias("row_no"),
    )
    per_file = per_time.groupBy(*FILE_KEY).agg(
        F.expr("sum(data_rows) AS data_rows"),
        F.expr("sum(timed_rows) AS timed_rows"),
        F.expr(
            "sum(IF(second IS NULL, 0, timed_rows)) - count(second) AS duplicate_times"
        ),
        F.expr(
            "sum(IF(second IS NULL, 0, timed_rows)) - count(DISTINCT second) AS sync_collisions"
        ),
        F.expr(
            "min(IF(fault IS NULL, NULL, struct(fault.code != 'csv_shape', row_no, fault))) AS first"
        ),
    )
    return per_file.selectExpr(
        *FILE_KEY,
        "data_rows",
        "timed_rows",
        "duplicate_times",
        "sync_collisions",
        "coalesce(first.fault.code, IF(duplicate_times > 0, 'duplicate_time', NULL)) AS csv_fault",
        "first.row_no",
        "first.fault.refused_text",
    )


def check_sidecars(sidecars: DataFrame, catalog: Catalog | None) -> DataFrame:
    """Return parsed sidecars keyed by observation file name, with `sidecar_code` and `catalog_faults`.

    If a catalog is given, also add the type, method and sample keys. Otherwise, all IDs are accepted.
    """
    renamed = with_csv_file_name(sidecars).withColumnRenamed("code", "sidecar_code")
    if catalog is None:
        return renamed.withColumn(
            "catalog_faults", F.expr("CAST(array() AS array<string>)")
        )
    catalog_errors = F.expr(
        """
        array_compact(array(IF(sidecar_code = 'ok' AND NOT pair_allowed, 'unknown_type_method', NULL),
                            IF(sidecar_code = 'ok' AND sample_pk IS NULL, 'unknown_sample_system', NULL)))"""
    )
    keyed = with_pair_check(with_catalog_keys(renamed, catalog, "left"), catalog)
    return keyed.withColumn("catalog_faults", catalog_errors).drop("pair_allowed")


def with_first_error(check_results: DataFrame) -> DataFrame:
    """Reduce each file's CSV and sidecar check results to a single `code` and its `row_no`."""
    code = F.expr("""
        CASE WHEN sidecar_code IS NULL THEN 'missing_sidecar'
             WHEN sidecar_code != 'ok' THEN sidecar_code
             ELSE coalesce(csv_fault, get(catalog_faults, 0), 'ok') END""")
    results = check_results.withColumns(
        {"code": code, "row_no": F.expr("IF(sidecar_code = 'ok', row_no, NULL)")}
    )
    return results.drop("sidecar_code", "csv_fault", "catalog_faults")


def build_validation_results(
    records: DataFrame, checked_sidecars: DataFrame
) -> DataFrame:
    """Return one row per observation file with its first error code or `ok`, its counts and its sidecar metadata."""
    return with_first_error(
        summarise_records(records).join(checked_sidecars, FILE_KEY, "left")
    )


def validation_message() -> Column:
    """Build a readable validation message with details to help fix the file, such as the row and rejected text."""
    when_clauses = " ".join(
        f"WHEN '{code}' THEN '{text}'" for code, text in ERROR_MESSAGES.items()
    )
    return F.expr(
        f"""
        concat_ws(': ', CASE code {when_clauses} ELSE 'valid' END,
                  CASE code WHEN 'ok' THEN concat(string(data_rows), ' rows')
                            WHEN 'duplicate_time' THEN concat(string(duplicate_times), ' too many')
                            WHEN 'unknown_type_method' THEN concat(type_id, ', ', method_id)
                            WHEN 'unknown_sample_system' THEN concat(sample_id, ', ', system_id)
                            ELSE concat('row ', string(row_no)) END,
                  IF(code IN {FIELD_ERROR_CODES}, concat('"', refused_text, '"'), NULL))"""
    )


def build_validation_report(results: DataFrame) -> DataFrame:
    """Build the validation report for data providers: (batch_dir, file_name, code, row_no, message)."""
    return results.select(
        *FILE_KEY, "code", "row_no", validation_message().alias("message")
    )


def with_load_mode_checks(results: DataFrame, load_mode: Column) -> DataFrame:
    """Add `load_mode` and apply the sync-only checks to otherwise valid files."""
    code = F.expr(f"""
        CASE WHEN load_mode != '{SYNC}' THEN code
             WHEN code != 'ok' THEN code
             WHEN data_rows = 0 THEN 'empty_sync'
             WHEN sync_collisions > 0 THEN 'duplicate_key'
             ELSE 'ok' END""")
    return (
        results.withColumn("load_mode", load_mode)
        .withColumn("code", code)
        .drop("sync_collisions")
    )


def first_batch_error(*details: Column) -> Column:
    """Aggregate a batch's results to the `file_name`, `code` and `details` of its first error, or null if none.

    Sidecars must exist before any file is read, so a missing sidecar takes precedence over all other errors.
    """
    error = F.struct(F.col("code") != "missing_sidecar", "file_name", "code", *details)
    return F.min(F.when(F.col("code") != "ok", error))


def with_load_status(results: DataFrame) -> DataFrame:
    """Add `status` for a load that processes each batch's files in name order and stops at the first error.

    The first invalid file is `failed`, earlier files are `loaded` and later ones are `skipped`. If a sidecar is
    missing, all files in the batch are `blocked`.
    """
    batch_key = ["batch_dir", "load_mode"]
    first_errors = (
        results.filter("code != 'ok'")
        .groupBy(*batch_key)
        .agg(first_batch_error().alias("stop"))
    )
    status = F.expr("""
        CASE WHEN stop.code = 'missing_sidecar' THEN 'blocked'
             WHEN stop IS NULL OR file_name < stop.file_name THEN 'loaded'
             WHEN file_name = stop.file_name THEN 'failed'
             ELSE 'skipped' END""")
    return (
        lookup_join(results, first_errors, batch_key, "left")
        .withColumn("status", status)
        .drop("stop")
    )


def with_independent_status(results: DataFrame) -> DataFrame:
    """Add `status` for a load in which each file succeeds or fails independently."""
    return results.withColumn("status", F.expr("IF(code = 'ok', 'loaded', 'failed')"))


def _with_rejects(records: DataFrame) -> DataFrame:
    """Add `rejects`: all errors in a parsed record as (code, field_text), or null if the record is valid."""
    field_errors = ", ".join(
        f"named_struct('code', {field}_fault, 'field_text', {field}_raw)"
        for field in ("time", "value", "error")
    )
    rejects = F.expr(f"""
        CASE code WHEN 'ok' THEN NULL
                  WHEN 'csv_shape' THEN array(named_struct('code', code, 'field_text', string(NULL)))
                  ELSE array({field_errors}) END""")
    return records.withColumn("rejects", rejects)


def _explode_rejects(records: DataFrame) -> DataFrame:
    return records.selectExpr(*FILE_KEY, "row_no", "inline_outer(rejects)").filter(
        "code IS NOT NULL"
    )


def rejected_fields(records: DataFrame) -> DataFrame:
    """Return (batch_dir, file_name, row_no, code, field_text) for each malformed record and invalid field."""
    return _explode_rejects(_with_rejects(records))


def summarise_errors(records: DataFrame, checked_sidecars: DataFrame) -> DataFrame:
    """Return one row per file and error code, with its `occurrences` and `first_row_no`."""
    records = materialize(_with_rejects(records).select(*SUMMARY_INPUTS, "rejects"))
    row_errors = (
        _explode_rejects(records.filter("code != 'ok'"))
        .groupBy(*FILE_KEY, "code")
        .agg(F.count("*").alias("occurrences"), F.min("row_no").alias("first_row_no"))
    )
    codes = F.expr("""
        concat(array(coalesce(sidecar_code, 'missing_sidecar'), IF(duplicate_times > 0, 'duplicate_time', 'ok')),
               coalesce(catalog_faults, array()))""")
    file_errors = (
        summarise_records(records)
        .join(checked_sidecars, FILE_KEY, "left")
        .withColumn("code", F.explode(codes))
        .filter("code != 'ok'")
        .selectExpr(
            *FILE_KEY,
            "code",
            "IF(code = 'duplicate_time', duplicate_times, 1) AS occurrences",
        )
    )
    return union_all([row_errors, file_errors])
