"""Parse and validate sidecars, the JSON documents that identify an observation file's site and series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions import strict_json
from gaugeline.operators.files import json_files, observation_files, with_csv_file_name
from gaugeline.operators.frames import with_pushdown_barrier
from gaugeline.operators.staging import with_sample_defaults
from gaugeline.schemas import FILE_KEY, SERIES_IDS, SITE_DETAILS

# Map each output column to its key in the sidecar's `properties`.
STRING_PROPERTIES = {
    "site_id": "siteID",
    "type_id": "typeID",
    "method_id": "methodID",
    "sample_id": "sampleID",
    "system_id": "systemID",
    "site_name": "name",
}
NUMBER_PROPERTIES = {"height": "height", "ground_relationship": "groundRelationship"}

_READERS = {
    "geometry": strict_json.as_string,
    "coordinates": strict_json.as_array,
    "properties": strict_json.as_object,
    **dict.fromkeys(STRING_PROPERTIES, strict_json.as_string),
    **dict.fromkeys(NUMBER_PROPERTIES, strict_json.as_number),
}


def _with_members(
    documents_df: DataFrame, parent_col: str, json_keys: dict[str, str]
) -> DataFrame:
    """Add raw and typed columns for each of `json_keys` in the `parent_col` object, matching case-insensitively."""
    return (
        documents_df.withColumn(
            parent_col, strict_json.with_lower_case_keys(parent_col)
        )
        .withColumns(
            {
                f"given_{name}": strict_json.get_member(parent_col, key.lower())
                for name, key in json_keys.items()
            }
        )
        .withColumns({name: _READERS[name](f"given_{name}") for name in json_keys})
    )


def _with_code(documents_df: DataFrame) -> DataFrame:
    has_type_mismatch = " OR ".join(
        f"(given_{name} IS NOT NULL AND {name} IS NULL)" for name in _READERS
    )
    status_code = F.expr(f"""
        CASE WHEN document IS NULL OR {has_type_mismatch} OR NOT numeric_coordinates THEN 'bad_json'
             WHEN geometry IS DISTINCT FROM 'Point' THEN 'not_point'
             WHEN array_size(coordinates) IS DISTINCT FROM 2 THEN 'bad_coordinates'
             ELSE 'ok' END""")
    has_numeric_coordinates = strict_json.all_numeric_or_null("coordinates")
    return documents_df.withColumn(
        "numeric_coordinates", has_numeric_coordinates
    ).withColumn("code", status_code)


def _with_defaults(sidecars_df: DataFrame) -> DataFrame:
    defaults = dict.fromkeys(STRING_PROPERTIES, "''") | dict.fromkeys(
        ["longitude", "latitude", *NUMBER_PROPERTIES], "0D"
    )
    return with_sample_defaults(
        sidecars_df.withColumns(
            {
                name: F.expr(f"coalesce({name}, {default})")
                for name, default in defaults.items()
            }
        )
    )


def parse_sidecars(files_df: DataFrame) -> DataFrame:
    """Return one row per JSON file with its validation `code` and, if that is `ok`, its five IDs and site details.

    A sidecar is a single strict JSON object: a `Point` with `coordinates` (longitude first) and `properties`.
    Unknown keys are ignored, but a known key with a value of the wrong type yields `bad_json`. Missing strings
    default to empty and missing numbers to 0. Missing or empty sample and system IDs default to `none`.
    """
    documents_df = json_files(files_df).select(
        *FILE_KEY, strict_json.parse_object("file_text").alias("document")
    )
    top_level_keys = {
        "geometry": "type",
        "coordinates": "coordinates",
        "properties": "properties",
    }
    documents_df = _with_members(documents_df, "document", top_level_keys)
    documents_df = _with_members(
        documents_df, "properties", STRING_PROPERTIES | NUMBER_PROPERTIES
    )
    parsed_df = _with_code(documents_df).withColumns(
        {
            name: strict_json.as_number(f"get(coordinates, {i})")
            for i, name in enumerate(["longitude", "latitude"])
        }
    )
    field_exprs = [
        f"IF(code = 'ok', {name}, NULL) AS {name}"
        for name in [*SERIES_IDS, *SITE_DETAILS]
    ]
    return with_pushdown_barrier(
        _with_defaults(parsed_df).selectExpr(*FILE_KEY, "code", *field_exprs)
    )


def valid_sidecars(files_df: DataFrame) -> DataFrame:
    """Return the sidecars that pass validation, whether or not they have a matching observation file."""
    return parse_sidecars(files_df).filter("code = 'ok'").drop("code")


def join_valid_sidecars(files_df: DataFrame) -> DataFrame:
    """Return the sidecar metadata for each observation file with a valid sidecar. CSV content is not validated."""
    return with_csv_file_name(valid_sidecars(files_df)).join(
        observation_files(files_df), FILE_KEY, "left_semi"
    )
