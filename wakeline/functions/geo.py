"""Bounding-box predicates.

A box is given by two opposite corners as [lat, lon]; either may be the
north-east one, so each axis spans from the smaller to the larger corner value,
inclusive.  Rows carrying the 'not available' position (latitude 91 or
longitude 181) are never inside any box.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The subscription area of the feed: corners [lat, lon] = [40.87, 28.69] and [41.11, 29.14].
DEFAULT_BOX = ((40.87, 28.69), (41.11, 29.14))
EARTH_RADIUS_M = 6_371_000.0


def metres_between(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance on a sphere, from coordinates in degrees."""
    north, east = F.radians(lat_a) - F.radians(lat_b), F.radians(lon_a) - F.radians(lon_b)
    half = F.sin(north / 2) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.sin(east / 2) ** 2
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), half)))


def _valid_position(lat: Column, lon: Column) -> Column:
    return (lat != 91) & (lon != 181)


def box_contains(lat: Column, lon: Column, corner_a: tuple[float, float],
                 corner_b: tuple[float, float]) -> Column:
    """True when (lat, lon) lies in the box with the given literal corners."""
    (alat, alon), (blat, blon) = corner_a, corner_b
    return (_valid_position(lat, lon)
            & lat.between(min(alat, blat), max(alat, blat))
            & lon.between(min(alon, blon), max(alon, blon)))


def boxes_of_set(boxes: DataFrame, box_set: str) -> list[tuple[int, tuple[float, float], tuple[float, float]]]:
    """The boxes of one set as literals; a set is configuration, not data.  An unknown set has none."""
    rows = (boxes.where(F.col("box_set") == box_set)
            .select("box_id", "corner_a_lat", "corner_a_lon", "corner_b_lat", "corner_b_lon").collect())
    return [(r.box_id, (r.corner_a_lat, r.corner_a_lon), (r.corner_b_lat, r.corner_b_lon))
            for r in rows]


def in_any_box(boxes: Iterable[tuple[tuple[float, float], tuple[float, float]]],
               lat: str = "latitude", lon: str = "longitude") -> Column:
    """True when the position lies in at least one box; without boxes nothing does.

    Written as one SQL expression, which Spark parses to a balanced tree, so
    the comparisons reach the scan and the number of boxes is not limited.
    """
    between = "({} BETWEEN {!r}D AND {!r}D AND {} BETWEEN {!r}D AND {!r}D)"
    inside = [between.format(lat, min(a[0], b[0]), max(a[0], b[0]), lon, min(a[1], b[1]), max(a[1], b[1]))
              for a, b in boxes]
    if not inside:
        return F.lit(False)
    return _valid_position(F.col(lat), F.col(lon)) & F.expr(" OR ".join(inside))


def within_boxes(df: DataFrame, boxes: Iterable[tuple[tuple[float, float], tuple[float, float]]],
                 lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Keep rows inside at least one box; a row inside several stays once."""
    return df.where(in_any_box(boxes, lat, lon))
