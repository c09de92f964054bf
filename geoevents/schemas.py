"""Explicit schemas for the input tables, so batch and streaming reads can skip schema inference."""

RAW_CRIME = """
    record_id bigint, snapshot_date date, categorie string, date string, quart string, pdq string,
    x double, y double, longitude string, latitude string, remarque string
"""

RAW_ACCIDENTS = """
    record_id bigint, snapshot_date date, gravite string, dt_accdn string, cd_muncp string,
    mrc string, loc_long string, loc_lat string, heure string, rue string, surface string,
    vitesse int, nb_vehicules int, nb_pietons int
"""

RAW_FILES = "file_path string, dataset string, sep string, file_content string"

PULL_REQUESTS = """
    pull_id bigint, resource_id string, dataset_name string, prefix string, pull_date date,
    page_size int, max_rows bigint, filters array<string>
"""

PORTAL_PULLS = (
    f"{PULL_REQUESTS}, show_status int, show_body string, file_content string"
)

PORTAL_PAGES = "pull_id bigint, page_offset bigint, http_status int, page_body string"

BOUNDARY_FILES = "file_path string, layer string, file_content string"

ZONE_FEATURES = "zone_id bigint, feature string"

# The `inputs` column holds a run's comma-separated input paths, then this marker and the code version.
CODE_VERSION_MARKER = ";code="
SCORE_RUNS = """
    run_id string, started_at timestamp, ended_at timestamp, inputs string, outputs string,
    status string, row_counts string
"""

STORED_SCORES = """
    area_id string, period string, safety_score double, color string, crimes bigint,
    accidents bigint, updated_at timestamp, run_id string
"""

INPUT_TABLES = {
    "raw_crime": RAW_CRIME,
    "raw_accidents": RAW_ACCIDENTS,
    "raw_files": RAW_FILES,
    "portal_pulls": PORTAL_PULLS,
    "portal_pages": PORTAL_PAGES,
    "boundary_files": BOUNDARY_FILES,
    "zone_features": ZONE_FEATURES,
    "score_runs": SCORE_RUNS,
    "stored_scores": STORED_SCORES,
}
