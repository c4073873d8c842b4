"""Point-in-polygon join without a nested loop.

Spark has no spatial join, and a join on a containment predicate alone
becomes a cartesian product. Here every polygon is put on the grid level of its
own size, where its bounding box touches at most four cells, and every point
takes part with its one cell of each level in use. Points and polygons meet
through an equi-join on level and cell, and only those candidate pairs run the
exact planar even-odd test. A country among town districts costs no more cells
than a district.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataloom.functions.geo import polygon_strictly_contains

# Polygons smaller than 2**-20 (0.1 m, in degrees) share one level.
FINEST_LEVEL = -20


def polygon_cells(polygons: DataFrame, rings: str = "zip_code_geom") -> DataFrame:
    """One row per polygon and grid cell that its outer ring's bounding box touches: ``__level, __cx, __cy``.

    Cells of level k are 2**k wide, the first width that is not less than the
    polygon's. A polygon without points has no cells.
    """
    outer = F.element_at(F.col(rings), 1)
    side = lambda pick, axis: pick(F.transform(outer, lambda p: p[axis]))
    bounds = {f"__{end}{axis}": side(pick, axis) for end, pick in (("min", F.array_min), ("max", F.array_max))
              for axis in ("lon", "lat")}
    extent = F.greatest(F.col("__maxlon") - F.col("__minlon"), F.col("__maxlat") - F.col("__minlat"))
    level = F.when(extent > 2.0 ** FINEST_LEVEL, F.ceil(F.log2(extent))).otherwise(FINEST_LEVEL).cast("int")
    cell = lambda bound: F.floor(F.col(bound) / F.pow(F.lit(2.0), "__level"))
    return (polygons.withColumns(bounds).where("__minlon is not null and __minlat is not null")
            .withColumn("__level", level)
            .withColumn("__cx", F.explode(F.sequence(cell("__minlon"), cell("__maxlon"))))
            .withColumn("__cy", F.explode(F.sequence(cell("__minlat"), cell("__maxlat"))))
            .drop(*bounds))


def points_in_polygons(points: DataFrame, polygons: DataFrame, lon: str = "longitude", lat: str = "latitude",
                       rings: str = "zip_code_geom") -> DataFrame:
    """Each point joined to every polygon strictly containing it (inner: points in no polygon drop out).

    Polygon columns must not clash with point columns; ``rings`` holds the
    polygon's rings (first the outer boundary, then holes) of (lon, lat) structs.
    """
    cells = polygon_cells(polygons, rings)
    # One number per power of two between the smallest and the largest polygon.
    levels = sorted(r[0] for r in cells.select("__level").distinct().collect())
    width = F.pow(F.lit(2.0), "__level")
    located = (points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
               .withColumn("__level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
               .withColumns({"__cx": F.floor(F.col(lon) / width), "__cy": F.floor(F.col(lat) / width)}))
    place = ["__level", "__cx", "__cy"]
    return located.join(cells, place).where(polygon_strictly_contains(rings, lon, lat)).drop(*place)
