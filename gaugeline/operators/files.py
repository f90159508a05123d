"""Select the files to load from a batch and pair them with their sidecars, based only on names and sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.joins import lookup_join
from gaugeline.operators.ordering import latest_per_key, with_position
from gaugeline.schemas import FILE_KEY
from gaugeline.workspace import materialize

IS_CSV_FILE = "(endswith(file_name, '.csv') AND NOT contains(file_name, '/'))"
IS_JSON_FILE = "(endswith(file_name, '.json') AND NOT contains(file_name, '/'))"
IS_OBSERVATION_FILE = f"({IS_CSV_FILE} AND file_text != '')"


def observation_files(files: DataFrame) -> DataFrame:
    """Return the files to load: non-empty `*.csv` files at the top level of a batch directory."""
    return files.filter(IS_OBSERVATION_FILE)


def json_files(files: DataFrame) -> DataFrame:
    """Return the candidate sidecars: `*.json` files at the top level of a batch directory, including empty ones."""
    return files.filter(IS_JSON_FILE)


def get_latest_file_versions(files: DataFrame) -> DataFrame:
    """Return the most recently modified version of each file. Contents are shuffled only if duplicates exist."""
    if files.groupBy(*FILE_KEY).count().filter("count > 1").isEmpty():
        return files
    return materialize(latest_per_key(files, FILE_KEY, ["modified_at"]))


def _replace_extension(old: str, new: str) -> Column:
    return F.expr(f"concat(left(file_name, length(file_name) - {len(old)}), '{new}')")


def with_csv_file_name(sidecars: DataFrame) -> DataFrame:
    """Rewrite `file_name` from `X.json` to `X.csv` so that sidecars can be joined to their observation files."""
    return sidecars.withColumn("file_name", _replace_extension(".json", ".csv"))


def explode_pair_file_names(csv_files: DataFrame) -> DataFrame:
    """Explode each `X.csv` row into two rows, one for `X.csv` and one for `X.json`."""
    return csv_files.withColumn(
        "file_name",
        F.explode(F.array("file_name", _replace_extension(".csv", ".json"))),
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Return every file with its `size_bytes` and its `role` in a load."""
    expected_sidecars = observation_files(files).select(
        "batch_dir",
        _replace_extension(".csv", ".json").alias("file_name"),
        F.lit(True).alias("is_wanted"),
    )
    sizes = files.selectExpr(*FILE_KEY, "bigint(octet_length(file_text)) AS size_bytes")
    return sizes.join(expected_sidecars, FILE_KEY, "left").selectExpr(
        *FILE_KEY,
        "size_bytes",
        """CASE WHEN contains(file_name, '/') THEN 'nested'
                WHEN endswith(file_name, '.csv') THEN IF(size_bytes = 0, 'empty_csv', 'observation')
                WHEN is_wanted THEN 'sidecar'
                WHEN endswith(file_name, '.json') THEN 'orphan_json'
                ELSE 'other' END AS role""",
    )


def pair_files(files: DataFrame) -> DataFrame:
    """Return each observation file with its sidecar name, its order in the batch and a `batch_blocked` flag.

    A single missing sidecar blocks the whole batch.
    """
    sidecars = with_csv_file_name(
        json_files(files).selectExpr(*FILE_KEY, "file_name AS sidecar_name")
    )
    pairs = materialize(
        observation_files(files).select(*FILE_KEY).join(sidecars, FILE_KEY, "left")
    )
    batch_status = pairs.groupBy("batch_dir").agg(
        F.expr("bool_or(sidecar_name IS NULL) AS batch_blocked")
    )
    return lookup_join(
        with_position(pairs, ["batch_dir"], ["file_name"]), batch_status, ["batch_dir"]
    ).selectExpr(
        *FILE_KEY, "sidecar_name", "int(position) AS file_order", "batch_blocked"
    )


def find_resent_pairs(files: DataFrame) -> DataFrame:
    """Return the CSV/sidecar pairs that duplicate an earlier pair, with the first occurrence and their `copy_no`.

    Contents are compared by SHA-256, so only digests are shuffled.
    """
    digests = materialize(
        files.filter(f"{IS_OBSERVATION_FILE} OR {IS_JSON_FILE}").selectExpr(
            *FILE_KEY, "unhex(sha2(file_text, 256)) AS digest"
        )
    )
    sidecars = with_csv_file_name(json_files(digests)).withColumnRenamed(
        "digest", "sidecar_digest"
    )
    pairs = digests.join(sidecars, FILE_KEY).selectExpr(
        *FILE_KEY, "concat(digest, sidecar_digest) AS content"
    )
    duplicate_groups = (
        pairs.groupBy("content")
        .agg(
            F.min(F.struct(*FILE_KEY)).alias("original"), F.count("*").alias("sendings")
        )
        .filter("sendings > 1")
    )
    ranked = with_position(
        materialize(lookup_join(pairs, duplicate_groups, ["content"])),
        ["content"],
        FILE_KEY,
    )
    return ranked.filter("position > 1").selectExpr(
        *FILE_KEY,
        "original.batch_dir AS first_batch_dir",
        "original.file_name AS first_file_name",
        "int(position) AS copy_no",
    )
