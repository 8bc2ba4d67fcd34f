"""GeoJSON map layers: cluster metrics joined to GPS points and regional metrics joined to boundary geometries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    lit,
    struct,
    to_json,
    translate,
)

from kinfold.operators.columns import union_branches
from kinfold.plans.antimalarial.use import drug_files, use_by_area, use_by_child
from kinfold.plans.fever.outcomes import classify_children
from kinfold.plans.fever.summaries import summarise_by_cluster, summarise_by_region
from kinfold.plans.geography.clusters import (
    ANTIMALARIAL_STUDY,
    COORDINATES,
    FEVER_STUDY,
    locate_clusters,
    get_region_geometries,
)
from kinfold.session import run_in_parallel
from kinfold.sources.archive import Archive
from kinfold.sources.csv_files import write_csv
from kinfold.sources.filesystem import get_overwrite_writer
from kinfold.sources.listing import DOWNLOADS_FOLDER, RECORD_FOLDERS
from kinfold.workspace import materialize, resolve_output_folder

MAP_OUTCOME_COLUMNS = [
    "survey_id",
    "region",
    "cluster",
    "weight",
    "young",
    "is_case",
    "full_treat",
    "any_treat",
]


def build_point_geometries(cluster_locations: DataFrame, study: str) -> DataFrame:
    """Build a GeoJSON point for each cluster that has coordinates in the given study."""
    geometry = to_json(
        struct(lit("Point").alias("type"), array(*COORDINATES).alias("coordinates"))
    )
    points = cluster_locations.filter(col("study") == study).dropna(subset=COORDINATES)
    return points.select("survey_id", "cluster", geometry.alias("geometry"))


def build_map_layer(
    layer_name: str, results: DataFrame, geometries: DataFrame, area_column: str
) -> DataFrame:
    """Build one feature per result row, with its metrics as JSON `properties` and its `geometry` (null if unmatched)."""
    join_keys = ["survey_id", area_column]
    features = results.select(
        *join_keys,
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("properties"),
    )
    joined = features.join(geometries, join_keys, "left")
    return joined.select(
        lit(layer_name).alias("layer"),
        "survey_id",
        col(area_column).alias("area"),
        "geometry",
        "properties",
    )


def write_geojson(features: DataFrame, path: str) -> None:
    """Write features as newline-delimited GeoJSON, partitioned by layer."""
    single_line_geometry = translate("geometry", "\r\n", "  ")
    feature = format_string(
        '{"type":"Feature","geometry":%s,"properties":%s}',
        single_line_geometry,
        "properties",
    )
    get_overwrite_writer(features.select("layer", feature), path).partitionBy(
        "layer"
    ).text(path)


def survey_map_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folders: Sequence[str] = RECORD_FOLDERS,
    downloads_dir: str = DOWNLOADS_FOLDER,
) -> DataFrame:
    """Publish fever and antimalarial results, by cluster and by region, as four GeoJSON map layers.

    Each study takes its points from the GPS file that it matches to the survey. Writes the layers to `map_layers`
    and the results without a geometry to the CSV `unmapped_areas`, and returns all features.
    """
    archive = Archive(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    children, drug_use, cluster_locations, region_geometries = run_in_parallel(
        spark,
        lambda: materialize(classify_children(archive).select(*MAP_OUTCOME_COLUMNS)),
        lambda: materialize(
            use_by_child(archive, drug_files(archive, folders)).drop("caseid", "bidx")
        ),
        lambda: materialize(locate_clusters(archive, downloads_dir)),
        lambda: materialize(get_region_geometries(archive)),
    )
    fever_points, drug_points = (
        build_point_geometries(cluster_locations, study)
        for study in (FEVER_STUDY, ANTIMALARIAL_STUDY)
    )
    features = materialize(
        union_branches(
            build_map_layer(
                "fever_clusters",
                summarise_by_cluster(children),
                fever_points,
                "cluster",
            ),
            build_map_layer(
                "fever_regions",
                summarise_by_region(children),
                region_geometries,
                "region",
            ),
            build_map_layer(
                "antimalarial_clusters",
                use_by_area(drug_use, "cluster"),
                drug_points,
                "cluster",
            ),
            build_map_layer(
                "antimalarial_regions",
                use_by_area(drug_use, "region"),
                region_geometries,
                "region",
            ),
        )
    )
    write_geojson(features.filter("geometry IS NOT NULL"), f"{output_root}/map_layers")
    write_csv(
        features.filter("geometry IS NULL"),
        f"{output_root}/unmapped_areas",
        ["layer", "survey_id", "area"],
    )
    return features
