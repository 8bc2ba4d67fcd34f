"""Geolocation of sample clusters from survey GPS files, with validation against region boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, count, desc, expr, lit

from kinfold.functions.cells import parse_int
from kinfold.functions.paths import ensure_trailing_slash, parent_folder
from kinfold.operators.ordering import distinct_by, last_row_per_key
from kinfold.operators.polygons import join_covering_shapes, shape_type
from kinfold.operators.routing import route_first_match
from kinfold.operators.skew import with_join_hint, join_skewed, join_small_side
from kinfold.plans.antimalarial.manifest import gps_files, match_gps_names, survey_codes
from kinfold.plans.records import get_latest_numeric_records
from kinfold.sources.archive import WOMAN_KEY, Archive
from kinfold.sources.csv_files import write_csv
from kinfold.sources.listing import DOWNLOADS_FOLDER, join_matching_files
from kinfold.workspace import materialize, resolve_output_folder

FEVER_STUDY = "fever"
ANTIMALARIAL_STUDY = "antimalarial"
STUDY_CLUSTER_KEY = ["study", "survey_id", "cluster"]
COORDINATES = ["longitude", "latitude"]


def match_gps_files(
    archive: Archive, surveys: DataFrame, downloads_dir: str = DOWNLOADS_FOLDER
) -> DataFrame:
    """Return the `gps_path` (null if unmatched) and `match_kind` for each `study` and survey.

    The fever study uses the lexicographically first shapefile in the survey's download folder. The antimalarial
    study uses the file name with the closest version, preferring a copy in that folder.
    """
    surveys = surveys.select("survey_id").distinct()
    surveys = surveys.withColumn(
        "folder",
        concat(lit(ensure_trailing_slash(downloads_dir)), "survey_id", lit("/")),
    )
    by_folder = join_matching_files(
        surveys, "folder", "*.shp", archive.file_listing, "gps_path", first_only=True
    )
    by_folder = by_folder.withColumn(
        "match_kind", expr("nvl2(gps_path, 'folder', 'none')")
    )

    files = gps_files(archive.file_listing)
    folder_paths = files.groupBy("gps_name", parent_folder().alias("folder")).agg(
        F.min("path").alias("own_path")
    )
    fallback_paths = files.groupBy("gps_name").agg(F.min("path").alias("any_path"))
    name_matches = match_gps_names(
        surveys.join(survey_codes(archive.record_spec), "survey_id", "left"), files
    )
    by_version = join_skewed(
        name_matches.join(folder_paths, ["gps_name", "folder"], "left"),
        fallback_paths,
        ["gps_name"],
        "left",
    )
    by_version = by_version.withColumn("gps_path", coalesce("own_path", "any_path"))

    fever, antimalarial = (
        matches.select(lit(study).alias("study"), "survey_id", "gps_path", "match_kind")
        for study, matches in (
            (FEVER_STUDY, by_folder),
            (ANTIMALARIAL_STUDY, by_version),
        )
    )
    return fever.unionByName(antimalarial)


def get_sampled_clusters(archive: Archive) -> DataFrame:
    """Return each `cluster` in the latest interview records with its most frequent `stated_region` (lowest on ties)."""
    women = get_latest_numeric_records(
        archive.women,
        WOMAN_KEY,
        cluster=parse_int("v001"),
        stated_region=parse_int("v024"),
    )
    region_counts = women.dropna(subset=["cluster"]).groupBy(
        "survey_id", "cluster", "stated_region"
    )
    region_counts = region_counts.agg(count("stated_region").alias("votes"))
    return distinct_by(
        region_counts, ["survey_id", "cluster"], [desc("votes"), "stated_region"]
    ).drop("votes")


def locate_clusters(
    archive: Archive, downloads_dir: str = DOWNLOADS_FOLDER
) -> DataFrame:
    """Return the sampled clusters for each study, with the matched GPS file and their latest coordinates in it."""
    points = archive.cluster_points.selectExpr(
        "path AS gps_path", "cluster", "row_id", *COORDINATES
    )
    # GPS files use (0, 0) as a sentinel for clusters with no location.
    has_valid_coordinates = "abs(longitude) <= 180 AND abs(latitude) <= 90 AND (longitude != 0 OR latitude != 0)"
    points = (
        last_row_per_key(points, ["gps_path", "cluster"], "row_id")
        .filter(has_valid_coordinates)
        .drop("row_id")
    )
    clusters = materialize(get_sampled_clusters(archive))
    clusters_with_paths = join_small_side(
        clusters, match_gps_files(archive, clusters, downloads_dir), ["survey_id"]
    )
    return clusters_with_paths.join(
        with_join_hint(points), ["gps_path", "cluster"], "left"
    )


def get_region_geometries(archive: Archive) -> DataFrame:
    """Return each region's latest `geometry`, dropping regions where it is not a complete polygon or multipolygon."""
    latest = last_row_per_key(
        archive.region_boundaries.dropna(subset=["region"]),
        ["survey_id", "region"],
        "row_id",
    )
    return latest.filter(shape_type().isin("Polygon", "MultiPolygon")).drop("row_id")


def cluster_locations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    downloads_dir: str = DOWNLOADS_FOLDER,
) -> DataFrame:
    """Look up each sample cluster's coordinates in the GPS file matched to its study and survey.

    Writes the `surveys_not_located` CSV, listing the surveys with no matching GPS file for each study.
    """
    locations = locate_clusters(Archive(spark, data_dir), downloads_dir)
    locations = materialize(
        locations.select(*STUDY_CLUSTER_KEY, "gps_path", "match_kind", *COORDINATES)
    )
    unmatched_surveys = (
        locations.filter("gps_path IS NULL").select("study", "survey_id").distinct()
    )
    write_csv(
        unmatched_surveys,
        f"{resolve_output_folder(spark, output_dir)}/surveys_not_located",
    )
    return locations


def cluster_boundary_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    downloads_dir: str = DOWNLOADS_FOLDER,
) -> DataFrame:
    """Validate that each cluster's point falls within the region stated in its interviews.

    Run before mapping to catch bad coordinates and mismatched GPS files. Writes the `misplaced_clusters` CSV.
    """
    archive = Archive(spark, data_dir)
    locations = materialize(locate_clusters(archive, downloads_dir))
    geometries = materialize(get_region_geometries(archive))
    spatial_matches = join_covering_shapes(
        locations.select(*STUDY_CLUSTER_KEY, "stated_region", *COORDINATES),
        geometries,
        ["survey_id"],
    )
    preferred_region_sql = "try_cast(coalesce(min(region) FILTER (WHERE region = stated_region), min(region)) AS INT)"
    matched_regions = spatial_matches.groupBy(*STUDY_CLUSTER_KEY).agg(
        expr(preferred_region_sql).alias("found_region")
    )
    boundary_flags = geometries.selectExpr(
        "survey_id", "try_cast(region AS INT) AS stated_region", "true AS drawn"
    )
    joined = join_small_side(
        locations, boundary_flags, ["survey_id", "stated_region"], "left"
    ).join(matched_regions, STUDY_CLUSTER_KEY, "left")
    status_rules = {
        "no_location": "longitude IS NULL",
        "no_boundary": "drawn IS NULL",
        "inside": "found_region = stated_region",
        "other_region": "found_region IS NOT NULL",
    }
    report = route_first_match(joined, status_rules, "outside", name="status")
    report = materialize(
        report.select(*STUDY_CLUSTER_KEY, "stated_region", "found_region", "status")
    )
    write_csv(
        report.filter("status != 'inside'"),
        f"{resolve_output_folder(spark, output_dir)}/misplaced_clusters",
    )
    return report
