"""Spatiotemporal patterns: repeat events and clusters.

Events are aggregated into weighted sites before any distance is computed. This limits skew: a default
address that accounts for a large share of the events becomes a single site per day and kind.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.geometry import METRES_PER_DEGREE_LAT, METRES_PER_DEGREE_LON
from geoevents.operators.components import with_components
from geoevents.operators.proximity import (
    NeighbourCriteria,
    find_neighbours,
    aggregate_sites,
)
from geoevents.profiles import ACCIDENTS, CRIME
from geoevents.workspace import materialize

LOCATION_COLUMNS = ["lat", "lon"]


def find_repeat_locations(crimes: DataFrame) -> DataFrame:
    """Return locations with crimes on multiple days, with counts, median gap and most frequent category."""
    counts = materialize(
        crimes.groupBy(*LOCATION_COLUMNS, "event_date", "categorie").count()
    )
    previous_date = F.lag("event_date").over(
        Window.partitionBy(LOCATION_COLUMNS).orderBy("event_date")
    )
    repeat_locations = (
        counts.groupBy(*LOCATION_COLUMNS, "event_date")
        .agg(F.sum("count").alias("crimes"))
        .withColumn("gap", F.datediff("event_date", previous_date))
        .groupBy(LOCATION_COLUMNS)
        .agg(
            F.sum("crimes").alias("crimes"),
            F.count("*").alias("active_days"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.median("gap").alias("median_gap_days"),
        )
        .filter("active_days > 1")
    )
    top_categories = (
        counts.filter("categorie IS NOT NULL")
        .groupBy(*LOCATION_COLUMNS, "categorie")
        .agg(F.sum("count").alias("count"))
        .groupBy(LOCATION_COLUMNS)
        .agg(F.expr("min((-count, categorie)).categorie AS top_categorie"))
    )
    return repeat_locations.join(top_categories, LOCATION_COLUMNS, "left")


def find_near_repeats(
    crimes: DataFrame, radius_m: float = 200.0, window_days: int = 14
) -> DataFrame:
    """For each crime, count earlier nearby crimes of its category, with the minimum time gap and distance."""
    crime_keys = materialize(crimes.select(CRIME.key))
    sites = aggregate_sites(
        crime_keys.filter("categorie IS NOT NULL"), "event_date", "categorie"
    )
    probes = sites.drop("weight")
    criteria = NeighbourCriteria(radius_m, days=(-window_days, -1), same=("categorie",))
    neighbour_stats = (
        find_neighbours(probes, sites, criteria, find_nearest=True)
        .groupBy(probes.columns)
        .agg(
            F.sum("near_weight").alias("forerunners"),
            F.min(F.datediff("event_date", "near_event_date")).alias("days_since"),
            F.min("distance_m").alias("nearest_m"),
        )
    )
    joined = crime_keys.join(neighbour_stats, probes.columns, "left").fillna(
        {"forerunners": 0}
    )
    return joined.select(*CRIME.key, "forerunners", "days_since", "nearest_m")


def crimes_near_accidents(
    accidents: DataFrame,
    crimes: DataFrame,
    radius_m: float = 250.0,
    window_days: int = 3,
) -> DataFrame:
    """For each accident, count nearby crimes and their distinct categories within +/- `window_days`."""
    accident_keys = accidents.select(ACCIDENTS.key)
    probes = accident_keys.select(*LOCATION_COLUMNS, "event_date").distinct()
    sites = aggregate_sites(crimes, "event_date", "categorie")
    aggregates = {
        "nearby_crimes": F.sum("near_weight"),
        "same_day_crimes": F.expr(
            "sum(if(near_event_date = event_date, near_weight, 0))"
        ),
        "categories": F.count_distinct("near_categorie"),
    }
    neighbour_stats = (
        find_neighbours(
            probes, sites, NeighbourCriteria(radius_m, days=(-window_days, window_days))
        )
        .groupBy(probes.columns)
        .agg(*[agg.alias(name) for name, agg in aggregates.items()])
    )
    joined = accident_keys.join(neighbour_stats, probes.columns, "left").fillna(
        0, list(aggregates)
    )
    return joined.select(*ACCIDENTS.key, *aggregates)


def cluster_accident_blackspots(
    accidents: DataFrame, radius_m: float = 50.0, min_accidents: int = 5
) -> DataFrame:
    """Cluster accident locations with DBSCAN, weighting each location by its accident count.

    A cluster is labelled by its minimum core point, and a border point takes the minimum label among
    the clusters it is reachable from, so the result does not depend on traversal order.
    """
    sites = aggregate_sites(accidents).withColumn("clique", _clique_id(radius_m))
    criteria = NeighbourCriteria(radius_m)
    core_points = materialize(_find_core_points(sites, criteria, min_accidents))
    core_neighbours = find_neighbours(
        sites.select(LOCATION_COLUMNS), core_points, criteria
    )
    reachable_cliques = materialize(
        core_neighbours.selectExpr(
            *LOCATION_COLUMNS, "near_clique AS clique"
        ).distinct()
    )
    edges = (
        reachable_cliques.withColumnRenamed("clique", "b")
        .join(core_points, LOCATION_COLUMNS)
        .selectExpr("clique AS a", "b")
    )
    cliques = core_points.groupBy("clique").agg(
        F.min(F.struct(*LOCATION_COLUMNS)).alias("first")
    )
    clustered = with_components(cliques, "clique", edges)
    cluster_labels = clustered.groupBy("component").agg(F.min("first").alias("name"))
    memberships = (
        reachable_cliques.join(clustered.join(cluster_labels, "component"), "clique")
        .groupBy(LOCATION_COLUMNS)
        .agg(F.min("name").alias("name"))
    )
    return (
        sites.join(
            core_points.select(*LOCATION_COLUMNS, F.lit(True).alias("is_core")),
            LOCATION_COLUMNS,
            "left",
        )
        .join(memberships, LOCATION_COLUMNS, "left")
        .selectExpr(
            *LOCATION_COLUMNS,
            "weight AS accidents",
            "CASE WHEN is_core THEN 'core' WHEN name IS NULL THEN 'noise' ELSE 'border' END AS point_role",
            "name.lat AS cluster_lat",
            "name.lon AS cluster_lon",
        )
    )


def _find_core_points(
    sites: DataFrame, criteria: NeighbourCriteria, min_weight: int
) -> DataFrame:
    """Return sites whose neighbourhood weight is at least `min_weight`. Dense cliques skip the search."""
    meets_min_weight = F.col("total") >= min_weight
    dense_cliques = (
        sites.groupBy("clique")
        .agg(F.sum("weight").alias("total"))
        .filter(meets_min_weight)
    )
    neighbour_weights = (
        find_neighbours(
            sites.join(dense_cliques, "clique", "left_anti"),
            sites.drop("clique"),
            criteria,
        )
        .groupBy(sites.columns)
        .agg(F.sum("near_weight").alias("total"))
    )
    return (
        sites.join(dense_cliques, "clique")
        .unionByName(neighbour_weights.filter(meets_min_weight))
        .drop("total")
    )


def crime_series(
    crimes: DataFrame, radius_m: float = 100.0, window_days: int = 7
) -> DataFrame:
    """Find chains of two or more crimes of the same category, linked by proximity in space and time."""
    sites = aggregate_sites(
        crimes.filter("categorie IS NOT NULL"), "event_date", "categorie"
    )
    binned_sites = sites.withColumn("square", _clique_id(radius_m))

    def time_bucket(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / (window_days + 1))

    def node_id(square: Column, bucket: Column) -> Column:
        return F.concat_ws(
            "|", square.cast("string"), bucket.cast("string"), "categorie"
        )

    # A backward search in time is sufficient: every edge is found from its later endpoint.
    neighbours = find_neighbours(
        sites,
        binned_sites,
        NeighbourCriteria(radius_m, days=(-window_days, 0), same=("categorie",)),
    )
    endpoint_cols = {
        "square": _clique_id(radius_m),
        "span": time_bucket("event_date"),
        "near_span": time_bucket("near_event_date"),
    }
    pairs = neighbours.withColumns(endpoint_cols).select(
        "categorie", "near_square", *endpoint_cols
    )
    pairs = pairs.filter("square != near_square OR span != near_span").distinct()
    edges = pairs.select(
        node_id(pairs.square, pairs.span).alias("a"),
        node_id(pairs.near_square, pairs.near_span).alias("b"),
    )
    return (
        with_components(
            binned_sites.withColumn(
                "clique", node_id(binned_sites.square, time_bucket("event_date"))
            ),
            "clique",
            edges,
        )
        .groupBy("component", "categorie", *LOCATION_COLUMNS)
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.sum("weight").alias("crimes"),
        )
        .groupBy("component", "categorie")
        .agg(
            F.expr("min((first_date, lat AS first_lat, lon AS first_lon)) AS first"),
            F.max("last_date").alias("last_date"),
            F.sum("crimes").alias("crimes"),
            F.count("*").alias("locations"),
        )
        .filter("crimes > 1")
        .select("categorie", "first.*", "last_date", "crimes", "locations")
    )


def _clique_id(radius_m: float) -> Column:
    """Return the id of a grid cell small enough that all its sites are within `radius_m` of each other.

    Clusters are built from these cells rather than from sites, which bounds the edges per node.
    """
    side_m = radius_m / math.sqrt(2) * (1 - 1e-6)
    cell_x = F.floor(F.col("lon") * (METRES_PER_DEGREE_LON / side_m))
    cell_y = F.floor(F.col("lat") * (METRES_PER_DEGREE_LAT / side_m))
    return cell_x * 2**32 + cell_y
