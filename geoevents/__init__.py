"""Clean geolocated event data, assign it to areas and score those areas with Apache Spark."""

__version__ = "0.1.0"
