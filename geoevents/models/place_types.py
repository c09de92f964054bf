"""Place types: grid cells clustered by their distribution of crime categories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.analytics.cells import group_by_cell
from geoevents.functions.grid import CITY_GRID, Grid, bin_id
from geoevents.models.vectors import sparse_vector, index_column_values
from geoevents.workspace import materialize, materialize_with_metrics

CELLS_PER_TASK = 200_000
SEED = 7


@dataclass(frozen=True)
class PlaceTypes:
    """Clustering result: each cell's `cluster_no` and `distance`, and each cluster's `mean_share` per category."""

    cells: DataFrame
    mean_profiles: DataFrame


def place_types(
    crimes: DataFrame, k: int = 5, min_crimes: int = 10, grid: Grid = CITY_GRID
) -> PlaceTypes:
    """Cluster cells with at least `min_crimes` crimes using k-means on their category shares.

    Categories are free text. Each gets its own feature dimension, regardless of cardinality.
    """
    counts = materialize(
        group_by_cell(crimes.filter("categorie != ''"), grid, "categorie")
        .count()
        .select(bin_id(), "categorie", "count")
    )
    cell_totals = counts.groupBy("bin_id").agg(F.sum("count").alias("crimes"))
    profiles = materialize(
        counts.join(cell_totals.filter(F.col("crimes") >= min_crimes), "bin_id")
    )
    clusters = materialize(_cluster_profiles(profiles, k))

    shares = profiles.withColumn("share", F.expr("count / crimes")).join(
        clusters, "bin_id"
    )
    centroids = materialize(
        shares.groupBy("cluster_no", "categorie")
        .agg(F.sum("share").alias("share"))
        .join(clusters.groupBy("cluster_no").count(), "cluster_no")
        .selectExpr("cluster_no", "categorie", "share / count AS mean_share")
    )
    # Cell profiles are sparse, so start from the centroid's squared norm to cover categories a cell lacks.
    squared_norms = centroids.groupBy("cluster_no").agg(
        F.expr("sum(mean_share * mean_share) AS whole")
    )
    cells = (
        shares.join(centroids, ["cluster_no", "categorie"])
        .groupBy("bin_id", "crimes", "cluster_no")
        .agg(F.expr("sum(share * (share - 2 * mean_share)) AS own"))
        .join(squared_norms, "cluster_no")
        .selectExpr(
            "bin_id",
            "crimes",
            "cluster_no",
            "sqrt(greatest(whole + own, 0)) AS distance",
        )
    )
    return PlaceTypes(cells, centroids)


def _cluster_profiles(profiles: DataFrame, k: int) -> DataFrame:
    indexed, num_features = index_column_values(profiles, "categorie", profiles)
    entries = F.expr(
        "sort_array(collect_list((value_no, count / crimes AS share))) AS entries"
    )
    features = sparse_vector(
        num_features, F.col("entries.value_no"), F.col("entries.share")
    ).alias("features")
    vectors, metrics = materialize_with_metrics(
        indexed.groupBy("bin_id").agg(entries).select("bin_id", features)
    )
    if metrics["row_count"] < 2:
        return vectors.select("bin_id", F.lit(0).alias("cluster_no"))

    # Seeded initialization samples per partition, so partitioning and row order must depend only on the data.
    num_partitions = metrics["row_count"] // CELLS_PER_TASK + 1
    partitioned = materialize(
        vectors.repartition(num_partitions, "bin_id").sortWithinPartitions("bin_id")
    )
    # The default solver fails if there are fewer distinct profiles than clusters.
    estimator = KMeans(
        k=k, seed=SEED, maxIter=15, solver="row", predictionCol="cluster_no"
    )
    return estimator.fit(partitioned).transform(partitioned).drop("features")
