"""Point-in-polygon joins on GeoJSON geometries, using eastward ray casting.

Edges are bucketed by the latitude strips they span, so an equi-join pairs each point with only the few edges
in its own strip, and full geometries are never replicated per point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    expr,
    posexplode,
    try_parse_json,
    try_variant_get,
    when,
)

from kinfold.operators.skew import join_skewed

STRIPS_PER_DEGREE = 4
RINGS_TYPE = "array<array<array<double>>>"


def shape_type(geometry: str = "geometry") -> Column:
    """Extract the `type` from a GeoJSON string, or null if it is not a valid JSON object."""
    return try_variant_get(try_parse_json(geometry), "$.type", "string")


def _latitude_strip_sql(latitude: str) -> str:
    return f"floor(greatest(-90, least(90, {latitude})) * {STRIPS_PER_DEGREE})"


def _explode_edges(shapes: DataFrame) -> DataFrame:
    """Explode shapes to one row per edge and `_strip`, indexed by `_polygon` and `_ring`. Ring 0 is the exterior."""
    coordinates_sql = (
        "try_variant_get(try_parse_json(geometry), '$.coordinates', '{}')".format
    )
    polygons = when(shape_type() == "Polygon", array(expr(coordinates_sql(RINGS_TYPE))))
    polygons = polygons.otherwise(expr(coordinates_sql(f"array<{RINGS_TYPE}>")))
    rings = shapes.select("*", posexplode(polygons).alias("_polygon", "_rings")).drop(
        "geometry"
    )
    rings = rings.select("*", posexplode("_rings").alias("_ring", "_corners")).drop(
        "_rings"
    )
    edge_sql = "named_struct('_x1', get(a, 0), '_y1', get(a, 1), '_x2', get(b, 0), '_y2', get(b, 1))"
    edges = rings.selectExpr(
        "*",
        f"inline(zip_with(_corners, slice(_corners, 2, size(_corners)), (a, b) -> {edge_sql}))",
    )
    valid_edges = edges.drop("_corners").dropna(subset=["_x1", "_y1", "_x2", "_y2"])
    return valid_edges.withColumn(
        "_strip",
        expr(
            f"explode(sequence({_latitude_strip_sql('_y1')}, {_latitude_strip_sql('_y2')}))"
        ),
    )


def join_covering_shapes(
    points: DataFrame, shapes: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join distinct `longitude`/`latitude` points to the shapes with matching keys whose `geometry` covers them.

    A polygon covers a point that lies on any of its rings, or inside its exterior ring and outside its holes.
    Coordinates are treated as planar, and ring winding order is ignored.
    """
    output_cols = [
        *points.columns,
        *[name for name in shapes.columns if name not in (*on, "geometry")],
    ]
    bucketed = points.dropna(subset=["longitude", "latitude"]).withColumn(
        "_strip", expr(_latitude_strip_sql("latitude"))
    )
    cross_product = expr(
        "(_x2 - _x1) * (latitude - _y1) - (_y2 - _y1) * (longitude - _x1)"
    )
    joined = join_skewed(bucketed, _explode_edges(shapes), [*on, "_strip"]).withColumn(
        "_side", cross_product
    )
    candidate_edges = joined.filter(
        "latitude BETWEEN least(_y1, _y2) AND greatest(_y1, _y2)"
    )
    rings = candidate_edges.groupBy(*output_cols, "_polygon", "_ring").agg(
        expr(
            "bool_or(_side = 0 AND longitude BETWEEN least(_x1, _x2) AND greatest(_x1, _x2)) AS _on"
        ),
        expr(
            "count_if((_y1 > latitude) != (_y2 > latitude) AND (_side > 0) = (_y2 > _y1)) % 2 = 1 AS _in"
        ),
    )
    is_covered = expr(
        "bool_or(_on) OR bool_or(_in AND _ring = 0) AND NOT bool_or(_in AND _ring > 0) AS _covered"
    )
    return (
        rings.groupBy(*output_cols, "_polygon")
        .agg(is_covered)
        .filter("_covered")
        .select(*output_cols)
        .distinct()
    )
