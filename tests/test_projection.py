"""Lambert 72 to WGS 84: the Spark expressions invert the projection and
the datum shift; running the textbook forward formulas (ellipsoid to
geocentric, reverse seven-parameter shift, Lambert conformal conic) on the
result must land within a centimetre of the starting point."""

from __future__ import annotations

import math

from sightline.functions.projection import BD72_TO_WGS84, LAMBERT72, WGS84, lambert72_to_wgs84, project_lambert72, wgs84_to_lambert72


def _forward(lon, lat):
    """WGS 84 degrees to Lambert 72 metres (height 0 on both ellipsoids)."""
    a, f = WGS84["a"], 1 / WGS84["inv_f"]
    e2 = 2 * f - f * f
    phi, lam = math.radians(lat), math.radians(lon)
    nu = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    X, Y, Z = nu * math.cos(phi) * math.cos(lam), nu * math.cos(phi) * math.sin(lam), nu * (1 - e2) * math.sin(phi)
    h = BD72_TO_WGS84
    sec = math.pi / (180 * 3600)
    rx, ry, rz, s = -h["rx"] * sec, -h["ry"] * sec, -h["rz"] * sec, 1 - h["ds"] * 1e-6
    X, Y, Z = X - h["tx"], Y - h["ty"], Z - h["tz"]
    X, Y, Z = s * (X - rz * Y + ry * Z), s * (rz * X + Y - rx * Z), s * (-ry * X + rx * Y + Z)
    a1, f1 = LAMBERT72["a"], 1 / LAMBERT72["inv_f"]
    e21 = 2 * f1 - f1 * f1
    p = math.hypot(X, Y)
    phi = math.atan2(Z, p * (1 - e21))
    for _ in range(10):
        nu = a1 / math.sqrt(1 - e21 * math.sin(phi) ** 2)
        phi = math.atan2(Z + e21 * nu * math.sin(phi), p)
    lam = math.atan2(Y, X)
    e = math.sqrt(e21)

    def m(q):
        return math.cos(q) / math.sqrt(1 - e21 * math.sin(q) ** 2)

    def t(q):
        return math.tan(math.pi / 4 - q / 2) / ((1 - e * math.sin(q)) / (1 + e * math.sin(q))) ** (e / 2)

    p1, p2 = math.radians(LAMBERT72["lat1"]), math.radians(LAMBERT72["lat2"])
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    r = a1 * big_f * t(phi) ** n
    theta = n * (lam - math.radians(LAMBERT72["lon0"]))
    return LAMBERT72["x0"] + r * math.sin(theta), LAMBERT72["y0"] - r * math.cos(theta)


def test_round_trip_within_a_centimetre(spark):
    pts = [(float(x), float(y)) for x in range(20000, 300000, 35000) for y in range(20000, 260000, 40000)]
    df = spark.createDataFrame(pts, "x double, y double")
    rows = lambert72_to_wgs84(df).collect()
    assert len(rows) == len(pts)
    for r in rows:
        assert 2.0 < r.lon < 7.0 and 49.0 < r.lat < 52.0
        fx, fy = _forward(r.lon, r.lat)
        assert math.hypot(fx - r.x, fy - r.y) < 0.01, (r.x, r.y, fx, fy)


def test_published_control_point(spark):
    """The worked example of EPSG guidance note 7-2 for this projection."""
    lon, lat = math.radians(5 + 48 / 60 + 26.533 / 3600), math.radians(50 + 40 / 60 + 46.461 / 3600)
    row = project_lambert72(spark.createDataFrame([(lon, lat)], "lon double, lat double"), "lon", "lat").first()
    assert abs(row.x - 251763.20) < 0.1 and abs(row.y - 153034.13) < 0.1


def test_back_from_degrees(spark):
    start = spark.createDataFrame([(20000.0, 200000.0), (150000.0, 170000.0), (290000.0, 30000.0)], "a double, b double")
    for row in wgs84_to_lambert72(lambert72_to_wgs84(start, "a", "b")).collect():
        assert abs(row.x - row.a) < 0.01 and abs(row.y - row.b) < 0.01
