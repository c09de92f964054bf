"""Land boundary documents, including their geometry, in a folder used for event enrichment."""

from __future__ import annotations

import posixpath
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.filesystem import FileSystem
from geoevents.functions.json_text import plain_text
from geoevents.functions.text import url_file_name
from geoevents.operators.enrichment import build_borough_index
from geoevents.operators.scoring import event_counts, summed_counts
from geoevents.sinks.snapshots import (
    STAGING_FOLDER,
    unescape_path,
    relative_file_uri,
    escape_path,
)
from geoevents.sources.boundaries import (
    compute_area_ordinals,
    explode_features,
    load_boroughs,
)
from geoevents.sources.portal import with_metadata
from geoevents.workspace import run_concurrently, materialize, materialize_with_metrics


def landed_path(file_path: Column, pull_date: date) -> Column:
    """Return the document path with a yyyy-MM folder for `pull_date` inserted before the file name."""
    return F.regexp_replace(file_path, r"(?s)\A(.*/|)", f"$1{pull_date:%Y-%m}/").alias(
        "landed_path"
    )


def extract_downloaded_documents(pulls: DataFrame) -> DataFrame:
    """Return each pull's downloaded file as `file_content`, with <prefix>/<file name> as `file_path`."""
    missing_file_error = F.raise_error(
        F.format_string("resource %s has no file to download", "resource_id")
    )
    return with_metadata(pulls).select(
        F.concat_ws("/", "prefix", url_file_name(F.col("url"))).alias("file_path"),
        F.coalesce(
            F.when(F.col("url").isNotNull(), F.col("file_content")), missing_file_error
        ).alias("file_content"),
    )


def land_documents(documents: DataFrame, root: str, pull_date: date) -> None:
    """Write each document (`file_path`, `file_content`) unchanged to its `landed_path` under `root`.

    Executors stage the documents, so the driver only handles their paths. Each file is then renamed over
    any existing one to avoid partial writes. A null path or content fails the job before anything is landed.
    """
    fs = FileSystem(documents.sparkSession, root)
    content = F.col("file_content")
    incomplete_error = F.raise_error(
        F.format_string("document %s lacks a path or content", "file_path")
    )
    # Spark's text writer supports any Hadoop file system but appends a line separator to every row. Use each
    # document's last character as the separator so that the content is unchanged.
    split_documents = documents.select(
        F.monotonically_increasing_id().alias("number"),
        F.coalesce(
            escape_path(landed_path(F.col("file_path"), pull_date)), incomplete_error
        ).alias("path"),
        F.left(content, F.length(content) - 1).alias("body"),
        F.coalesce(F.right(content, F.lit(1)), incomplete_error).alias("ending"),
    )
    targets, metrics = materialize_with_metrics(
        split_documents, endings=F.collect_set("ending")
    )

    with fs.staging_folder(f"{root}/{STAGING_FOLDER}") as staging_path:
        for last_char in filter(None, metrics["endings"]):
            bodies = targets.filter(F.col("ending") == last_char).select(
                "number", "body"
            )
            bodies.write.partitionBy("number").text(
                f"{staging_path}/{ord(last_char)}",
                compression="none",
                lineSep=last_char,
            )
        for document_id, path, last_char in targets.drop("body").toLocalIterator():
            if last_char:
                partition_path = f"{staging_path}/{ord(last_char)}/number={document_id}"
                [staged_file] = [
                    f"{partition_path}/{name}"
                    for name in fs.names_in(partition_path)
                    if name.startswith("part-")
                ]
            else:
                staged_file = f"{staging_path}/empty"
                fs.write_text(staged_file, "")
            fs.make_folder(posixpath.dirname(f"{root}/{path}"))
            fs.move_over(staged_file, f"{root}/{path}")


def read_landed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Read the documents under `root`, with their landed path as `file_path`."""
    text_df = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    return text_df.select(
        unescape_path(relative_file_uri(spark, root)).alias("file_path"),
        F.col("value").alias("file_content"),
    )


def build_feature_report(documents: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per feature with its area, if any, and event counts. `documents` needs a `layer` column."""
    documents, metrics = materialize_with_metrics(
        documents, layers=F.collect_set("layer")
    )
    location_counts = materialize(events.groupBy("lat", "lon").agg(*event_counts()))

    def summarize_layer_areas(layer: str) -> DataFrame:
        boroughs = load_boroughs(
            documents.filter(F.col("layer") == layer), may_be_empty=True
        )
        matched = build_borough_index(boroughs).with_first_match(
            location_counts, "area"
        )
        area_counts = matched.groupBy("area.source", "area.position").agg(
            *summed_counts()
        )
        return boroughs.shapes.join(compute_area_ordinals(boroughs), join_keys).join(
            area_counts, join_keys, "left"
        )

    join_keys = ["source", "position"]
    areas = reduce(
        DataFrame.union,
        run_concurrently(
            documents.sparkSession, summarize_layer_areas, metrics["layers"] or [""]
        ),
    )
    return (
        explode_features(documents)
        .withColumnRenamed("file_path", "source")
        .join(areas, join_keys, "left")
        .select(
            F.col("source").alias("landed_path"),
            F.col("position").cast("bigint").alias("feature_no"),
            "layer",
            F.coalesce(plain_text(F.col("text")), F.lit("null")).alias("feature"),
            plain_text(F.col("feature.geometry.type")).alias("geometry_type"),
            "area_ord",
            "borough_code",
            F.col("vertices").cast("bigint"),
            *[F.zeroifnull(name).alias(name) for name in ("crimes", "accidents")],
        )
    )
