"""Readers for the input tables and the derived datasets shared by most queries."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.filesystem import FileSystem
from geoevents.operators.cleaning import union_datasets, clean
from geoevents.operators.containment import ShapeLayer, ShapeIndex
from geoevents.operators.enrichment import build_borough_index, enrich
from geoevents.operators.scoring import monthly_totals, score_areas
from geoevents.profiles import CITY_BOX, BoundingBox, EventProfile
from geoevents.schemas import INPUT_TABLES
from geoevents.sources.boundaries import load_boroughs
from geoevents.sources.zones import check_zones
from geoevents.streaming.runner import replay

# A table below this size may be a single Parquet row group, which would be read by only one task.
SINGLE_TASK_BYTES = 128 * 2**20


@dataclass(frozen=True)
class InputTables:
    """Reads each table in `INPUT_TABLES` from `<folder>/<name>.parquet`, a file or a directory."""

    spark: SparkSession
    folder: str
    box: BoundingBox = CITY_BOX

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))

    def texts(self, name: str, *partition_cols: str) -> DataFrame:
        """Read a table that is expensive to parse, repartitioning it for parallelism if it is small."""
        df, path = self.table(name), self.path(name)
        if FileSystem(self.spark, path).size(path) > SINGLE_TASK_BYTES:
            return df
        return df.repartition(
            self.spark.sparkContext.defaultParallelism, *partition_cols
        )

    def stream(self, name: str) -> DataFrame:
        return replay(self.spark, self.path(name), INPUT_TABLES[name])

    def pulls(self) -> DataFrame:
        return self.texts("portal_pulls", "pull_id")

    def pages(self) -> DataFrame:
        return self.texts("portal_pages", "pull_id", "page_offset")

    def raw_files(self) -> DataFrame:
        return self.texts("raw_files", "file_path")

    def raw(self, profile: EventProfile) -> DataFrame:
        return self.table(f"raw_{profile.name}")

    def raw_stream(self, profile: EventProfile) -> DataFrame:
        return self.stream(f"raw_{profile.name}")

    def split_newest(self, profile: EventProfile) -> tuple[DataFrame, DataFrame]:
        """Split a dataset's raw records into (previous snapshots, latest snapshot)."""
        raw = self.raw(profile)
        latest_date = F.lit(raw.agg(F.max("snapshot_date")).first()[0]).cast("date")
        return raw.filter(raw.snapshot_date < latest_date), raw.filter(
            raw.snapshot_date == latest_date
        )

    def curated(self, profile: EventProfile, **extra_aggs: Column) -> DataFrame:
        return clean(self.raw(profile), replace(profile, box=self.box), **extra_aggs)

    def events(self, **extra_aggs: Column) -> DataFrame:
        """Return the curated events of both datasets, with any extra aggregates over their records."""
        return union_datasets(lambda profile: self.curated(profile, **extra_aggs))

    def layer(self, name: str) -> ShapeLayer:
        return load_boroughs(
            self.table("boundary_files").filter(F.col("layer") == name)
        )

    @cached_property
    def boroughs(self) -> ShapeLayer:
        return self.layer("current")

    @cached_property
    def index(self) -> ShapeIndex:
        return build_borough_index(self.boroughs)

    def enriched(self, profile: EventProfile) -> DataFrame:
        return enrich(self.curated(profile), self.index)

    def enriched_events(self, **extra_aggs: Column) -> DataFrame:
        return enrich(self.events(**extra_aggs), self.index)

    def monthly_totals(self) -> DataFrame:
        return monthly_totals(self.enriched_events(), self.boroughs)

    def scores(self) -> DataFrame:
        return score_areas(self.enriched_events(), self.boroughs)

    def zone_features(self) -> DataFrame:
        return self.texts("zone_features", "zone_id")

    def sound_zones(self) -> DataFrame:
        """Return the zones that pass all validation checks."""
        return check_zones(self.zone_features()).filter("status = 'ok'")
