"""Tests for cluster boundary checks and map layers. All coordinates are synthetic."""

import json
from collections import Counter
from fractions import Fraction
from itertools import pairwise
from operator import itemgetter

import pytest

from kinfold.jobs import JOBS
from kinfold.sources.archive import Archive
from tests.archives import read_csv_rows
from tests.compare import group_by_key, rows, run_with_plan_checks, run_check_sql


def locate_point_in_ring(ring: list, x: float, y: float) -> str:
    """Classify a point as `on`, `in` or `out` of a ring, using northward ray casting with exact arithmetic."""
    crossings, x, y = 0, Fraction(x), Fraction(y)
    for (x1, y1), (x2, y2) in pairwise([Fraction(a), Fraction(b)] for a, b in ring):
        if x1 == x2 == x and min(y1, y2) <= y <= max(y1, y2):
            return "on"
        if x1 != x2 and min(x1, x2) <= x <= max(x1, x2):
            edge_y = y1 + (y2 - y1) * (x - x1) / (x2 - x1)
            if edge_y == y:
                return "on"
            crossings += edge_y > y and x < max(x1, x2)
    return "in" if crossings % 2 else "out"


def load_boundaries(spark, data_dir: str) -> dict[tuple, list]:
    boundary_rows = rows(
        Archive(spark, data_dir).region_boundaries.filter("region IS NOT NULL")
    )
    boundaries = {}
    for key, geojson in {
        (survey, region): geojson for _, survey, region, geojson in boundary_rows
    }.items():
        geometry = (
            json.loads(geojson) if geojson and geojson.endswith("}") else {"type": None}
        )
        if geometry["type"] in ("Polygon", "MultiPolygon"):
            boundaries[key] = (
                [geometry["coordinates"]]
                if geometry["type"] == "Polygon"
                else geometry["coordinates"]
            )
    return boundaries


def test_boundary_check_matches_brute_force(spark, data_dir, tmp_path):
    boundaries = load_boundaries(spark, data_dir)
    expected = {}
    women = group_by_key(
        run_check_sql(data_dir, "current_women"), itemgetter("survey_id", "n_v001")
    )
    for study, survey, cluster, _, _, x, y in map(
        dict.values, run_check_sql(data_dir, "cluster_locations")
    ):
        region_counts = Counter(
            woman["n_v024"]
            for woman in women[survey, cluster]
            if woman["n_v024"] is not None
        )
        reported_region = min(
            region_counts,
            key=lambda region: (-region_counts[region], region),
            default=None,
        )
        ring_positions = [
            (region, [locate_point_in_ring(ring, x, y) for ring in polygon])
            for (boundary_survey, region), polygons in boundaries.items()
            for polygon in polygons
            if boundary_survey == survey and x is not None
        ]
        covering_regions = {
            region
            for region, positions in ring_positions
            if "on" in positions or positions[0] == "in" and "in" not in positions[1:]
        }
        located_region = (
            reported_region
            if reported_region in covering_regions
            else min(covering_regions, default=None)
        )
        conditions = {
            "no_location": x is None,
            "no_boundary": (survey, reported_region) not in boundaries,
            "inside": located_region == reported_region,
        }
        status = next(
            (name for name, is_met in conditions.items() if is_met),
            "other_region" if covering_regions else "outside",
        )
        expected[study, survey, cluster] = (reported_region, located_region, status)

    actual = rows(
        run_with_plan_checks(
            JOBS["cluster_boundary_check"], spark, data_dir, str(tmp_path)
        )
    )
    assert actual == [(*key, *expected[key]) for key in sorted(expected)]
    assert len({row[-1] for row in actual}) == 5
    assert len(read_csv_rows(tmp_path)) == sum(row[-1] != "inside" for row in actual)


def test_map_layers_use_study_specific_gps_matches(spark, odd_dir, tmp_path):
    features_df = run_with_plan_checks(
        JOBS["survey_map_layers"], spark, odd_dir, str(tmp_path)
    )

    def read_layer(study_name: str, area: str) -> dict[tuple, dict]:
        files = (tmp_path / "map_layers" / f"layer={study_name}_{area}s").glob("part-*")
        features = [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]
        return {
            itemgetter("survey_id", area)(feature["properties"]): feature
            for feature in features
        }

    coordinates = {
        tuple(row.values())[:3]: list(row.values())[-2:]
        for row in run_check_sql(odd_dir, "cluster_locations")
    }
    for study in ("fever", "antimalarial"):
        points = read_layer(study, "cluster")
        assert points and all(
            feature["geometry"]["coordinates"] == coordinates[study, *key]
            for key, feature in points.items()
        )
    regional_metrics = {
        (row["survey_id"], row["region"]): row
        for row in run_check_sql(odd_dir, "regional_fever_summary")
    }
    regions = read_layer("fever", "region")
    assert (
        regions.keys()
        == regional_metrics.keys() & load_boundaries(spark, odd_dir).keys()
    )
    assert all(
        feature["properties"] == pytest.approx(regional_metrics[key])
        for key, feature in regions.items()
    )
    assert (
        len(read_csv_rows(tmp_path / "unmapped_areas"))
        == features_df.filter("geometry IS NULL").count()
        > 0
    )
