"""Geographic column expressions: WKT points, geohashes and planar point-in-polygon tests.

All of them are built from Spark's own expressions, so they run inside the JVM
(and, except for the polygon test's array functions, inside whole-stage codegen).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataloom.functions.text import shortest_decimal

# The standard geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wkt_point(lon: str | Column, lat: str | Column) -> Column:
    """``POINT(<lon> <lat>)`` with each number as its shortest decimal; null if either is null."""
    lon, lat = _col(lon), _col(lat)
    return F.when(lon.isNotNull() & lat.isNotNull(),
                  F.concat(F.lit("POINT("), shortest_decimal(lon), F.lit(" "), shortest_decimal(lat), F.lit(")")))


def _cell_guess(v: Column, low: float, span: float, bits: int) -> Column:
    """First guess of the cell of ``v`` among 2**bits equal cells of [low, low + span]."""
    cells = 1 << bits
    guess = F.floor((v - low) / (span / cells)).cast("long")
    return F.least(F.greatest(guess, F.lit(0).cast("long")), F.lit(cells - 1).cast("long"))


def _cell_fix(v: Column, guess: Column, low: float, span: float, bits: int) -> Column:
    """The guess corrected against the exact cell boundary.

    Doubles represent every boundary exactly (span / 2**bits is a power-of-two
    fraction), so this matches repeated bisection, where a value on a midpoint
    lands in the upper cell.
    """
    cells = 1 << bits
    step = span / cells
    start = guess * step + low
    fixed = F.when(v < start, guess - 1).when(v >= start + step, guess + 1).otherwise(guess)
    return F.least(F.greatest(fixed, F.lit(0).cast("long")), F.lit(cells - 1).cast("long"))


def _interleaved_chars(lon_idx: Column, lat_idx: Column, precision: int) -> Column:
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2

    def bit(k: int) -> Column:
        if k % 2 == 0:
            return F.shiftright(lon_idx, lon_bits - 1 - k // 2).bitwiseAND(1)
        return F.shiftright(lat_idx, lat_bits - 1 - k // 2).bitwiseAND(1)

    alphabet = F.lit(GEOHASH_ALPHABET)
    chars = []
    for i in range(precision):
        value = sum(F.shiftleft(bit(5 * i + j), 4 - j) for j in range(5))
        chars.append(alphabet.substr(value.cast("int") + 1, F.lit(1)))
    return F.concat(*chars)


def with_geohash(df: DataFrame, lon: str, lat: str, out: str = "geohash", precision: int = 12) -> DataFrame:
    """Add the standard base-32 geohash of (lon, lat), ``precision`` characters long.

    Bits alternate starting with longitude; a value equal to a midpoint takes
    the upper half. Null or out-of-range coordinates give null. The two cell
    indexes are computed once as intermediate columns, so the per-character
    bit extraction stays small enough for whole-stage codegen.
    """
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    x, y = F.col(lon), F.col(lat)
    step1 = df.withColumns({
        "__gh_lon_guess": _cell_guess(x, -180.0, 360.0, lon_bits),
        "__gh_lat_guess": _cell_guess(y, -90.0, 180.0, lat_bits),
    })
    step2 = step1.withColumns({
        "__gh_lon": _cell_fix(x, F.col("__gh_lon_guess"), -180.0, 360.0, lon_bits),
        "__gh_lat": _cell_fix(y, F.col("__gh_lat_guess"), -90.0, 180.0, lat_bits),
    })
    in_range = x.between(-180.0, 180.0) & y.between(-90.0, 90.0)
    step3 = step2.withColumn(out, F.when(in_range, _interleaved_chars(F.col("__gh_lon"), F.col("__gh_lat"),
                                                                      precision)))
    return step3.drop("__gh_lon_guess", "__gh_lat_guess", "__gh_lon", "__gh_lat")


def _edges(ring: Column) -> Column:
    """The edges of a ring as (x1, y1, x2, y2) structs, closing the ring if needed."""
    n = F.size(ring)
    following = F.concat(F.slice(ring, F.lit(2), n - 1), F.slice(ring, 1, 1))
    return F.zip_with(ring, following, lambda a, b: F.struct(
        a["lon"].alias("x1"), a["lat"].alias("y1"), b["lon"].alias("x2"), b["lat"].alias("y2")))


def _on_boundary(ring: Column, px: Column, py: Column) -> Column:
    def on_edge(e: Column) -> Column:
        cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
        return ((cross == 0)
                & px.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
                & py.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))
    return F.exists(_edges(ring), on_edge)


def _odd_crossings(ring: Column, px: Column, py: Column) -> Column:
    def crosses(e: Column) -> Column:
        straddles = (e["y1"] > py) != (e["y2"] > py)
        x_at = (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
        return straddles & (px < x_at)
    return F.size(F.filter(_edges(ring), crosses)) % 2 == 1


def ring_strictly_contains(ring: Column, px: Column, py: Column) -> Column:
    """Even-odd test: the point is inside the ring and not on any of its edges or vertices."""
    return _odd_crossings(ring, px, py) & ~_on_boundary(ring, px, py)


def polygon_strictly_contains(rings: str | Column, px: str | Column, py: str | Column) -> Column:
    """Planar point-in-polygon: strictly inside the first ring, and inside or on no later ring (hole)."""
    rings, px, py = _col(rings), _col(px), _col(py)
    outer = F.element_at(rings, 1)
    holes = F.slice(rings, F.lit(2), F.greatest(F.size(rings) - 1, F.lit(0)))
    in_hole = F.exists(holes, lambda h: _odd_crossings(h, px, py) | _on_boundary(h, px, py))
    return ring_strictly_contains(outer, px, py) & ~in_hole
