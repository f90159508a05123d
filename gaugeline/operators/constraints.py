"""Checks that report violations of the constraints that a database would enforce but Parquet does not."""

from collections.abc import Iterator, Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline.operators.frames import union_all
from gaugeline.operators.merge import filter_by_keys
from gaugeline.schemas import OBSERVATION_KEY, SERIES_KEY
from gaugeline.workspace import materialize

# Foreign key columns by table. Each references the column of the same name in a parent table.
FOREIGN_KEYS = {
    "observations": SERIES_KEY,
    "visual_observations": ["site_pk"],
    "type_methods": ["type_pk", "method_pk"],
    "obs_samples": ["system_pk"],
    "staged_observations": ["site_id", "type_id", "method_id"],
}
PARENT_COLUMNS = {
    "sites": ["site_pk", "site_id"],
    "obs_types": ["type_pk", "type_id"],
    "obs_methods": ["method_pk", "method_id"],
    "obs_samples": ["sample_pk"],
    "sample_systems": ["system_pk"],
}

_FOREIGN_KEY_ID = ["child_table", "child_column"]


def _unpivot_columns(columns: list[str]) -> Column:
    """Unpivot the columns into (child_column, value) rows, casting values to strings."""
    pairs = ", ".join(f"'{name}', string({name})" for name in columns)
    return F.expr(f"stack({len(columns)}, {pairs}) AS (child_column, value)")


def foreign_key_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return (child_table, child_column, value, child_rows, is_orphan) for each distinct foreign key value.

    Each child table is scanned once and aggregated before the join.
    """
    child_values = union_all(
        tables[name]
        .groupBy(*columns)
        .count()
        .select(F.lit(name).alias("child_table"), _unpivot_columns(columns), "count")
        for name, columns in FOREIGN_KEYS.items()
    )
    parent_values = union_all(
        tables[name].select(_unpivot_columns(columns))
        for name, columns in PARENT_COLUMNS.items()
    )
    return (
        child_values.filter("value IS NOT NULL")
        .groupBy(*_FOREIGN_KEY_ID, "value")
        .agg(F.sum("count").alias("child_rows"))
        .join(
            parent_values.distinct().withColumn("is_known", F.lit(True)),
            ["child_column", "value"],
            "left",
        )
        .selectExpr(
            *_FOREIGN_KEY_ID, "value", "child_rows", "is_known IS NULL AS is_orphan"
        )
    )


def summarise_foreign_keys(fk_values: DataFrame) -> DataFrame:
    """Count checked rows, orphan rows and orphan values per foreign key, including those of empty tables."""
    values_sql = ", ".join(
        f"('{table}', '{column}')"
        for table, columns in FOREIGN_KEYS.items()
        for column in columns
    )
    all_foreign_keys = fk_values.sparkSession.sql(
        f"SELECT *, 0L AS child_rows FROM VALUES {values_sql} AS t({', '.join(_FOREIGN_KEY_ID)})"
    )
    return (
        union_all([fk_values, all_foreign_keys])
        .groupBy(*_FOREIGN_KEY_ID)
        .agg(
            F.expr("sum(child_rows) AS checked_rows"),
            F.expr("sum(IF(is_orphan, child_rows, 0)) AS orphan_rows"),
            F.expr("count_if(is_orphan) AS orphan_values"),
        )
    )


def orphan_rows(tables: Mapping[str, DataFrame], fk_values: DataFrame) -> DataFrame:
    """Return orphan child rows, once per violated foreign key. Tables without violations are not rescanned."""
    orphans = materialize(fk_values.filter("is_orphan"))
    tables_with_orphans = {
        name for (name,) in orphans.select("child_table").distinct().collect()
    }
    candidates = union_all(
        tables[name]
        .filter(F.lit(name in tables_with_orphans))
        .select(F.lit(name).alias("child_table"), _unpivot_columns(columns), "*")
        for name, columns in FOREIGN_KEYS.items()
    )
    return candidates.join(orphans, [*_FOREIGN_KEY_ID, "value"], "left_semi")


def find_insert_conflicts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the observation keys that would fail a plain insert: those duplicated in `incoming` or already stored."""
    key_counts = materialize(
        incoming.filter("obs_time IS NOT NULL")
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_distinct("delivery_id").alias("deliveries"),
        )
    )
    existing_keys = filter_by_keys(stored, key_counts).selectExpr(
        *OBSERVATION_KEY, "true AS is_stored"
    )
    joined = key_counts.join(existing_keys, OBSERVATION_KEY, "left").withColumn(
        "is_stored", F.expr("is_stored IS NOT NULL")
    )
    return joined.filter("staged_rows > 1 OR is_stored")


def count_duplicate_keys(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return a one-row key uniqueness summary with `checked_rows`, `repeated_keys` and `surplus_rows`."""
    return (
        df.groupBy(*key_columns)
        .count()
        .selectExpr(
            f"'{', '.join(key_columns)}' AS key_columns",
            "coalesce(sum(count), 0) AS checked_rows",
            "count_if(count > 1) AS repeated_keys",
            "coalesce(sum(count - 1), 0) AS surplus_rows",
        )
    )


def _flatten_schema(
    schema: StructType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], str]]:
    for field in schema:
        yield (*prefix, field.name), field.dataType.simpleString()
        if isinstance(field.dataType, StructType):
            yield from _flatten_schema(field.dataType, (*prefix, field.name))


def profile_columns(df: DataFrame) -> DataFrame:
    """Count the nulls, empty strings and non-finite numbers in each column in a single scan.

    Nested struct fields get their own rows, and count as null wherever the parent struct is null.
    """

    def build_counts_expr(path: tuple[str, ...], data_type: str) -> str:
        column = ".".join(f"`{name}`" for name in path)
        empty_expr = f"count_if({column} = '')" if data_type == "string" else "0L"
        non_finite_expr = (
            f"count_if(abs({column}) >= double('inf'))"
            if data_type in ("float", "double")
            else "0L"
        )
        return f"""named_struct('column_name', '{".".join(path)}', 'total_rows', count(*),
                                'null_rows', count_if({column} IS NULL),
                                'empty_rows', {empty_expr}, 'non_finite_rows', {non_finite_expr})"""

    return df.selectExpr(
        f"inline(array({', '.join(starmap(build_counts_expr, _flatten_schema(df.schema)))}))"
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run `profile_columns` on each table and union the results, adding `table_name`."""
    return union_all(
        profile_columns(tables[name]).select(F.lit(name).alias("table_name"), "*")
        for name in tables
    )


def require_no_nulls(tables: Mapping[str, DataFrame]) -> None:
    """Raise a `ValueError` listing the columns that contain nulls, if there are any."""
    violations = (
        profile_tables(tables).filter("null_rows > 0").collect() if tables else []
    )
    if violations:
        null_columns = sorted(
            f"{row.table_name}.{row.column_name}" for row in violations
        )
        raise ValueError(
            f"A store holds no nulls, but there are some in {', '.join(null_columns)}."
        )
