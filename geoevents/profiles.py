"""Per-dataset configuration: field names, filters and the deduplication key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BoundingBox:
    """A bounding box in WGS84 degrees with inclusive bounds."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float

    def contains_point(self) -> Column:
        """Return a boolean column that is true when `lat` and `lon` are within the box."""
        within_lat = F.col("lat").between(self.min_lat, self.max_lat)
        return within_lat & F.col("lon").between(self.min_lon, self.max_lon)


CITY_BOX = BoundingBox(min_lat=45.0, max_lat=46.1, min_lon=-74.2, max_lon=-73.2)
WORLD_BOX = BoundingBox(min_lat=-90.0, max_lat=90.0, min_lon=-180.0, max_lon=180.0)


@dataclass(frozen=True)
class EventProfile:
    """Configuration for transforming one dataset's raw records into curated events.

    Attributes:
        name: The dataset name used in paths, metrics and `dataset` columns.
        required: Normalized names of the raw fields that an input must have.
        date_field, lat_field, lon_field: Source fields for `event_date`, `lat` and `lon`.
        kind: The event type field. Part of the deduplication key.
        unit: The reporting unit code field. Part of the deduplication key.
        detail: A descriptive field that is retained but is not part of the deduplication key.
        columns: The curated columns in order, excluding `year` and `month`.
        trims_text: Whether to trim spaces from `kind`, `unit` and `detail`.
        county_pattern: An optional regular expression that must match somewhere in `detail`.
        box: The bounding box that valid events must fall within.
        extra_date_formats: Fallback Spark datetime patterns for dates that are not ISO-like.
    """

    name: str
    required: tuple[str, ...]
    date_field: str
    lat_field: str
    lon_field: str
    kind: str
    unit: str
    detail: str
    columns: tuple[str, ...]
    trims_text: bool = False
    county_pattern: str | None = None
    box: BoundingBox = CITY_BOX
    extra_date_formats: tuple[str, ...] = ()

    @property
    def key(self) -> list[str]:
        """The deduplication key: records that match on these columns are the same event."""
        return ["event_date", self.unit, "lat", "lon", self.kind]


CRIME = EventProfile(
    name="crime",
    required=("categorie", "date", "quart", "pdq", "latitude", "longitude"),
    date_field="date",
    lat_field="latitude",
    lon_field="longitude",
    kind="categorie",
    unit="pdq",
    detail="quart",
    columns=("categorie", "quart", "pdq", "event_date", "lat", "lon"),
    trims_text=True,
)

ACCIDENTS = EventProfile(
    name="accidents",
    required=("gravite", "cd_muncp", "dt_accdn", "loc_lat", "loc_long", "mrc"),
    date_field="dt_accdn",
    lat_field="loc_lat",
    lon_field="loc_long",
    kind="gravite",
    unit="cd_muncp",
    detail="mrc",
    columns=("gravite", "cd_muncp", "event_date", "lat", "lon", "mrc"),
    # Matches the name and code of the city's county as spelled in the provincial records.
    county_pattern=r"Montr[eé]al\s*\(66",
)

PROFILES = (CRIME, ACCIDENTS)
RECORD_FIELDS = CRIME.required + ACCIDENTS.required

# The event key after both datasets are mapped to the common `kind` and `unit_code` columns.
EVENT_KEY = ("dataset", "kind", "unit_code", "event_date", "lat", "lon")
