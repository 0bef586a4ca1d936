"""Conversion between Belgian Lambert 72 (EPSG:31370) and WGS 84 (EPSG:4326).

EPSG:31370 is a Lambert conformal conic projection with two standard
parallels on the International 1924 ellipsoid (datum Belge 1972).  Going to
WGS 84 takes three steps, each a set of Column expressions:

1. invert the projection to Belge 1972 latitude and longitude
   (Snyder, *Map Projections: A Working Manual*, 1987, eq. 15-5 to 15-9);
2. convert to geocentric coordinates and apply the seven-parameter
   Helmert shift from Belge 1972 to WGS 84 (position-vector convention);
3. convert back to latitude and longitude on the WGS 84 ellipsoid.

The fixed-point iterations are unrolled into separate projections; Spark
keeps each step's result instead of inlining it, so the expressions stay
small.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Belgian Lambert 72 (EPSG:31370) projection parameters.
LAMBERT72 = {
    "a": 6378388.0,                      # International 1924 semi-major axis (m)
    "inv_f": 297.0,                      # International 1924 inverse flattening
    "lat1": 51.16666723333333,           # first standard parallel (degrees)
    "lat2": 49.8333339,                  # second standard parallel (degrees)
    "lat0": 90.0,                        # latitude of false origin (degrees)
    "lon0": 4.367486666666666,           # longitude of false origin (degrees)
    "x0": 150000.013,                    # false easting (m)
    "y0": 5400088.438,                   # false northing (m)
}

# Belge 1972 to WGS 84: translations (m), rotations (arc-seconds, position
# vector convention) and scale difference (parts per million).
BD72_TO_WGS84 = {
    "tx": -106.8686, "ty": 52.2978, "tz": -103.7239,
    "rx": 0.3366, "ry": -0.457, "rz": 1.8422,
    "ds": -1.2747,
}

# WGS 84 ellipsoid.
WGS84 = {"a": 6378137.0, "inv_f": 298.257223563}

_ITERATIONS = 6


def _lcc_constants(p: dict) -> dict:
    a = p["a"]
    f = 1.0 / p["inv_f"]
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - e2 * math.sin(phi) ** 2)

    def t(phi):
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2)

    p1, p2, p0 = (math.radians(p["lat1"]), math.radians(p["lat2"]), math.radians(p["lat0"]))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    t0 = t(p0) if p["lat0"] < 90.0 else 0.0
    r0 = a * big_f * t0 ** n
    return {"a": a, "e": e, "e2": e2, "n": n, "F": big_f, "r0": r0, "lon0": math.radians(p["lon0"]),
            "x0": p["x0"], "y0": p["y0"]}


def lambert72_to_wgs84(df: DataFrame, x: str = "x", y: str = "y", lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add WGS 84 ``lon`` and ``lat`` (degrees) for Lambert 72 ``x`` and ``y`` (metres)."""
    c = _lcc_constants(LAMBERT72)
    n, e = c["n"], c["e"]
    dx = F.col(x) - F.lit(c["x0"])
    dy = F.lit(c["r0"]) - (F.col(y) - F.lit(c["y0"]))
    out = (df.withColumn("_r", F.sqrt(dx * dx + dy * dy) * F.lit(math.copysign(1.0, n)))
           .withColumn("_theta", F.atan2(dx * F.lit(math.copysign(1.0, n)), dy * F.lit(math.copysign(1.0, n))))
           .withColumn("_t", F.pow(F.col("_r") / F.lit(c["a"] * c["F"]), F.lit(1.0 / n)))
           .withColumn("_phi", F.lit(math.pi / 2) - 2 * F.atan(F.col("_t"))))
    for _ in range(_ITERATIONS):
        es = F.lit(e) * F.sin(F.col("_phi"))
        out = out.withColumn("_phi", F.lit(math.pi / 2) - 2 * F.atan(
            F.col("_t") * F.pow((1 - es) / (1 + es), F.lit(e / 2))))
    out = out.withColumn("_lam", F.col("_theta") / F.lit(n) + F.lit(c["lon0"]))
    # geodetic (Belge 1972, height 0) to geocentric
    a1, e21 = c["a"], c["e2"]
    nu = F.lit(a1) / F.sqrt(1 - F.lit(e21) * F.sin(F.col("_phi")) * F.sin(F.col("_phi")))
    out = (out.withColumn("_nu", nu)
           .withColumn("_X", F.col("_nu") * F.cos("_phi") * F.cos("_lam"))
           .withColumn("_Y", F.col("_nu") * F.cos("_phi") * F.sin("_lam"))
           .withColumn("_Z", F.col("_nu") * F.lit(1 - e21) * F.sin("_phi")))
    # seven-parameter Helmert shift (position vector)
    h = BD72_TO_WGS84
    sec = math.pi / (180 * 3600)
    rx, ry, rz = h["rx"] * sec, h["ry"] * sec, h["rz"] * sec
    s = 1 + h["ds"] * 1e-6
    X, Y, Z = F.col("_X"), F.col("_Y"), F.col("_Z")
    out = (out.withColumn("_X2", F.lit(h["tx"]) + F.lit(s) * (X - F.lit(rz) * Y + F.lit(ry) * Z))
           .withColumn("_Y2", F.lit(h["ty"]) + F.lit(s) * (F.lit(rz) * X + Y - F.lit(rx) * Z))
           .withColumn("_Z2", F.lit(h["tz"]) + F.lit(s) * (F.lit(-ry) * X + F.lit(rx) * Y + Z)))
    # geocentric to geodetic on WGS 84
    a2 = WGS84["a"]
    f2 = 1 / WGS84["inv_f"]
    e22 = 2 * f2 - f2 * f2
    out = (out.withColumn("_p", F.sqrt(F.col("_X2") * F.col("_X2") + F.col("_Y2") * F.col("_Y2")))
           .withColumn("_lat", F.atan2(F.col("_Z2"), F.col("_p") * F.lit(1 - e22))))
    for _ in range(_ITERATIONS):
        sl = F.sin(F.col("_lat"))
        nu2 = F.lit(a2) / F.sqrt(1 - F.lit(e22) * sl * sl)
        out = out.withColumn("_lat", F.atan2(F.col("_Z2") + F.lit(e22) * nu2 * sl, F.col("_p")))
    out = out.withColumn(lon, F.degrees(F.atan2(F.col("_Y2"), F.col("_X2")))).withColumn(
        lat, F.degrees(F.col("_lat")))
    return out.drop("_r", "_theta", "_t", "_phi", "_lam", "_nu", "_X", "_Y", "_Z", "_X2", "_Y2", "_Z2", "_p", "_lat")


def project_lambert72(df: DataFrame, lon: str, lat: str, x: str = "x", y: str = "y") -> DataFrame:
    """Add Lambert 72 ``x`` and ``y`` for Belge 1972 longitude and latitude in radians."""
    c = _lcc_constants(LAMBERT72)
    es = F.lit(c["e"]) * F.sin(lat)
    t = F.tan(F.lit(math.pi / 4) - F.col(lat) / 2) / F.pow((1 - es) / (1 + es), F.lit(c["e"] / 2))
    out = (df.withColumn("_r", F.lit(c["a"] * c["F"]) * F.pow(t, F.lit(c["n"])))
           .withColumn("_theta", (F.col(lon) - F.lit(c["lon0"])) * F.lit(c["n"])))
    return (out.withColumn(x, F.lit(c["x0"]) + F.col("_r") * F.sin("_theta"))
            .withColumn(y, F.lit(c["y0"] + c["r0"]) - F.col("_r") * F.cos("_theta")).drop("_r", "_theta"))


def wgs84_to_lambert72(df: DataFrame, lon: str = "lon", lat: str = "lat", x: str = "x", y: str = "y") -> DataFrame:
    """Add Lambert 72 ``x`` and ``y`` (metres) for WGS 84 ``lon`` and ``lat`` (degrees)."""
    f = 1 / WGS84["inv_f"]
    e2 = 2 * f - f * f
    phi, lam = F.radians(lat), F.radians(lon)
    nu = F.lit(WGS84["a"]) / F.sqrt(1 - F.lit(e2) * F.sin(phi) * F.sin(phi))
    h = BD72_TO_WGS84
    out = (df.withColumn("_X", nu * F.cos(phi) * F.cos(lam) - F.lit(h["tx"]))
           .withColumn("_Y", nu * F.cos(phi) * F.sin(lam) - F.lit(h["ty"]))
           .withColumn("_Z", nu * F.lit(1 - e2) * F.sin(phi) - F.lit(h["tz"])))
    # the small rotation is undone by its transpose
    sec = math.pi / (180 * 3600)
    rx, ry, rz = h["rx"] * sec, h["ry"] * sec, h["rz"] * sec
    s = 1 / (1 + h["ds"] * 1e-6)
    X, Y, Z = F.col("_X"), F.col("_Y"), F.col("_Z")
    out = (out.withColumn("_X2", F.lit(s) * (X + F.lit(rz) * Y - F.lit(ry) * Z))
           .withColumn("_Y2", F.lit(s) * (Y - F.lit(rz) * X + F.lit(rx) * Z))
           .withColumn("_Z2", F.lit(s) * (Z + F.lit(ry) * X - F.lit(rx) * Y)))
    c = _lcc_constants(LAMBERT72)
    out = (out.withColumn("_p", F.sqrt(F.col("_X2") * F.col("_X2") + F.col("_Y2") * F.col("_Y2")))
           .withColumn("_lam", F.atan2("_Y2", "_X2")))

    def closer(phi, _):
        nu1 = F.lit(c["a"]) / F.sqrt(1 - F.lit(c["e2"]) * F.pow(F.sin(phi), F.lit(2)))
        return F.atan2(F.col("_Z2") + F.lit(c["e2"]) * nu1 * F.sin(phi), F.col("_p"))

    # one expression for all steps: separate columns would multiply when a filter on the result is pushed down
    start = F.atan2(F.col("_Z2"), F.col("_p") * F.lit(1 - c["e2"]))
    out = out.withColumn("_phi", F.aggregate(F.sequence(F.lit(1), F.lit(_ITERATIONS)), start, closer))
    return project_lambert72(out, "_lam", "_phi", x, y).drop(
        "_X", "_Y", "_Z", "_X2", "_Y2", "_Z2", "_p", "_lam", "_phi")
