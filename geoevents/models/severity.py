"""Logistic regression model of road accident severity."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoevents.functions.binding import with_columns_once
from geoevents.functions.text import parse_date
from geoevents.models.vectors import sparse_vector, index_column_values
from geoevents.workspace import materialize, materialize_with_metrics

SEVERE_LABELS = ("grave", "fatal")

# Maximum number of buckets per numeric feature. The last bucket is reserved for unknown values.
CLASSES_PER_FEATURE = 16


def _categorical_features() -> dict[str, Column]:
    """Return each feature's bucket index expression, null for missing or out-of-range values."""

    def cap_count(name: str, max_value: int) -> Column:
        return F.when(F.col(name) >= 0, F.least(F.col(name), F.lit(max_value)))

    hour = F.regexp_substr("heure", F.lit(r"^\s*(?:[01]?\d|2[0-3])(?=:)")).cast("int")
    return {
        "speed": F.when(
            F.col("vitesse").between(0, 130), F.floor(F.col("vitesse") / 10)
        ),
        "vehicles": cap_count("nb_vehicules", 4),
        "pedestrians": cap_count("nb_pietons", 2),
        "time_of_day": F.floor(hour / 2),
    }


def build_labelled_accidents(raw: DataFrame) -> DataFrame:
    """Return one labelled row per `record_id` that has a date and a severity.

    `traits` holds the one-hot index of every feature except the road surface, which is in `road`.
    """
    severity = F.lower(F.trim("gravite"))
    one_hot_indices = [
        (
            F.coalesce(F.max(bucket), F.lit(CLASSES_PER_FEATURE - 1))
            + feature_index * CLASSES_PER_FEATURE
        ).cast("int")
        for feature_index, bucket in enumerate(_categorical_features().values())
    ]
    return (
        with_columns_once(
            raw.filter(severity != ""), event_date=parse_date(F.col("dt_accdn"))
        )
        .filter(F.col("event_date").isNotNull())
        .groupBy("record_id")
        .agg(
            F.min("event_date").alias("event_date"),
            F.bool_or(severity.isin(*SEVERE_LABELS)).alias("is_severe"),
            F.array(*one_hot_indices).alias("traits"),
            F.coalesce(F.max(F.lower(F.trim("surface"))), F.lit("")).alias("road"),
        )
    )


def score_severity(raw: DataFrame, holdout_start: date) -> DataFrame:
    """Train on accidents before `holdout_start` and predict a severity `probability` for the rest."""
    accidents = materialize(build_labelled_accidents(raw))
    is_held_out = F.col("event_date") >= holdout_start
    accidents, num_surfaces = index_column_values(
        accidents, "road", accidents.filter(~is_held_out)
    )
    # Each road surface gets its own one-hot index. Surfaces unseen in training share the last one.
    surface_offset = len(_categorical_features()) * CLASSES_PER_FEATURE
    surface_index = surface_offset + F.coalesce("value_no", F.lit(num_surfaces))
    accidents = accidents.withColumn("traits", F.array_append("traits", surface_index))
    probability = _fit_severity_model(
        accidents.filter(~is_held_out), surface_offset + num_surfaces + 1
    ).alias("probability")
    return accidents.filter(is_held_out).select(
        "record_id", "event_date", "is_severe", probability
    )


def _fit_severity_model(accidents: DataFrame, num_features: int) -> Column:
    """Fit the model and return its predicted probability as an expression over `traits`.

    Bucketing leaves at most 10,000 distinct examples per road surface. Training on those,
    weighted by count and in a fixed order, keeps the fit fast and reproducible.
    """
    example_counts = accidents.groupBy(
        "traits", F.expr("int(is_severe) AS label")
    ).count()
    train_df, metrics = materialize_with_metrics(
        example_counts.repartition(1).sortWithinPartitions("traits", "label"),
        severe=F.expr("zeroifnull(sum(count * label))"),
        all=F.expr("zeroifnull(sum(count))"),
    )
    if metrics["severe"] in (0, metrics["all"]):
        return F.lit((metrics["severe"] + 1) / (metrics["all"] + 2))

    one_hot = sparse_vector(
        num_features, F.col("traits"), F.array_repeat(F.lit(1.0), F.size("traits"))
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=3e-3, maxIter=20, tol=1e-4
    )
    model = estimator.fit(train_df.withColumn("features", one_hot))
    coefficients = F.lit(model.coefficients.toArray())
    log_odds = F.aggregate(
        "traits", F.lit(model.intercept), lambda acc, index: acc + coefficients[index]
    )
    return 1 / (1 + F.exp(-log_odds))
