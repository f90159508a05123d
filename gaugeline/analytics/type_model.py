"""Classify readings by observation type to detect deliveries declared with the wrong type.

The model is a naive Bayes classifier over log-scale features: the magnitude of the values, their standard
deviation, their stated errors and the sampling interval. Heavy-tailed likelihoods keep a single outlying feature
from dominating the score. Missing features, such as errors given as 0, are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.numbers import all_finite, finite_or_null
from gaugeline.operators.staging import clean_rows
from gaugeline.schemas import (
    MEASUREMENT_COLUMNS,
    READING_COLUMNS,
    SERIES_KEY,
    STAGED_KEY,
)
from gaugeline.sources.tables import write_table

MIN_DELIVERY_ROWS = 10

FEATURE_EXPRESSIONS = {
    "magnitude": "avg(ln(abs(obs_value)))",
    "scatter": "ln(stddev_samp(obs_value))",
    "stated_error": "avg(ln(abs(obs_error)))",
    "cadence": "ln(try_divide(unix_micros(max(obs_time)) - unix_micros(min(obs_time)), count(*) - 1))",
}

DEGREES_OF_FREEDOM = 4

# Smooth each type's scale estimate with one pseudo-observation that deviates by this much in natural log space.
PRIOR_SPREAD = 0.5


def _compute_features(df: DataFrame, keys: list[str]) -> DataFrame:
    features = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        *(F.expr(expr).alias(name) for name, expr in FEATURE_EXPRESSIONS.items()),
    )
    return features.withColumns(
        {name: finite_or_null(name) for name in FEATURE_EXPRESSIONS}
    )


def _log_likelihood(trait: str) -> str:
    """Build SQL for a feature's log-likelihood under the Student's t-distribution of the candidate type `known`."""
    loc = f"known.{trait}_centre"
    scale = f"known.{trait}_spread"
    penalty = f"{(DEGREES_OF_FREEDOM + 1) / 2} * log1p(pow(({trait} - {loc}) / {scale}, 2) / {DEGREES_OF_FREEDOM})"
    return f"coalesce(-ln({scale}) - {penalty}, 0)"


@dataclass(frozen=True)
class TypeModel:
    """An observation type classifier, with one row of parameters per catalog type that has stored series."""

    table: DataFrame

    @classmethod
    def train(cls, observations: DataFrame, obs_types: DataFrame) -> "TypeModel":
        features = _compute_features(
            observations.filter(all_finite(*MEASUREMENT_COLUMNS)), SERIES_KEY
        )
        aggregations = [F.count("*").alias("series_count")]
        for name in FEATURE_EXPRESSIONS:
            sum_of_squares = f"var_pop({name}) * count({name}) + {PRIOR_SPREAD**2}"
            # Floating-point sums depend on summation order, so round them to keep training reproducible.
            aggregations.append(F.expr(f"round(avg({name}), 6) AS {name}_centre"))
            aggregations.append(
                F.expr(
                    f"round(sqrt(({sum_of_squares}) / (count({name}) + 1)), 6) AS {name}_spread"
                )
            )
        return cls(
            features.join(obs_types, "type_pk").groupBy("type_id").agg(*aggregations)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TypeModel":
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> "TypeModel":
        return TypeModel(write_table(self.table, path))

    def predict(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Return `row_count` and `predicted_type` for each group of readings, using only times, values and errors."""
        score = " + ".join(
            ["ln(known.series_count)", *map(_log_likelihood, FEATURE_EXPRESSIONS)]
        )
        best_id = f"array_max(transform(types, known -> named_struct('score', {score}, 'id', known.type_id))).id"
        type_params = self.table.agg(
            F.collect_list(F.struct(*self.table.columns))
        ).scalar()
        features = _compute_features(df, keys).withColumn("types", type_params)
        return features.selectExpr(
            *keys,
            "row_count",
            f"IF(array_size(types) > 0, {best_id}, NULL) AS predicted_type",
        )

    def check_deliveries(self, staged: DataFrame) -> DataFrame:
        """Flag deliveries as `suspect` when the predicted type differs from that of their first clean row.

        Deliveries with fewer than `MIN_DELIVERY_ROWS` clean rows are omitted.
        """
        valid_rows = clean_rows(staged)
        first_rows = valid_rows.groupBy("delivery_id", "type_id").agg(
            F.min("row_no").alias("row_no")
        )
        declared = first_rows.groupBy("delivery_id").agg(
            F.min_by("type_id", "row_no").alias("declared_type")
        )
        predicted = self.predict(
            valid_rows.select(*STAGED_KEY, *READING_COLUMNS).distinct(), ["delivery_id"]
        )
        return (
            predicted.filter(f"row_count >= {MIN_DELIVERY_ROWS}")
            .join(declared, "delivery_id")
            .selectExpr(
                "delivery_id",
                "declared_type",
                "predicted_type",
                "declared_type != predicted_type AS suspect",
            )
        )
