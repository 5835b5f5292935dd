"""Reprojection of Dutch national grid points (EPSG:28992) to WGS84 degrees.

Follows the public method of IOGP Guidance Note 7-2: invert the oblique
stereographic projection on the Bessel 1841 ellipsoid, convert to geocentric
coordinates at height 0, apply a position-vector seven-parameter Helmert
shift, and convert back to geodetic coordinates on WGS84 with Bowring's
formula. The constants derived from the projection parameters are computed
once on the driver; the per-row work is built-in Spark arithmetic, one column
per intermediate so the plan stays small.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ObliqueStereographic:
    """Projection parameters; the defaults are EPSG:28992 (Amersfoort / RD New)."""

    a: float = 6377397.155
    inv_f: float = 299.1528128
    lat0_deg: float = 52.15616055555555
    lon0_deg: float = 5.38763888888889
    k0: float = 0.9999079
    false_easting: float = 155000.0
    false_northing: float = 463000.0


@dataclass(frozen=True)
class Helmert:
    """Position-vector datum shift; the defaults take Amersfoort to WGS84."""

    tx: float = 565.237
    ty: float = 50.0087
    tz: float = 465.658
    rx_arcsec: float = -0.406857
    ry_arcsec: float = 0.350733
    rz_arcsec: float = -1.87035
    scale_ppm: float = 4.0812


WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
LATITUDE_ITERATIONS = 4


def _derived(p: ObliqueStereographic) -> dict[str, float]:
    f = 1.0 / p.inv_f
    e2 = 2 * f - f * f
    e = math.sqrt(e2)
    phi0 = math.radians(p.lat0_deg)
    s0 = math.sin(phi0)
    r = p.a * math.sqrt(1 - e2) / (1 - e2 * s0 * s0)
    n = math.sqrt(1 + e2 * math.cos(phi0) ** 4 / (1 - e2))
    s1 = (1 + s0) / (1 - s0)
    s2 = (1 - e * s0) / (1 + e * s0)
    w1 = (s1 * s2**e) ** n
    sin_chi = (w1 - 1) / (w1 + 1)
    c = (n + s0) * (1 - sin_chi) / ((n - s0) * (1 + sin_chi))
    w2 = c * w1
    chi0 = math.asin((w2 - 1) / (w2 + 1))
    g = 2 * r * p.k0 * math.tan(math.pi / 4 - chi0 / 2)
    h = 4 * r * p.k0 * math.tan(chi0) + g
    return {
        "e2": e2, "e": e, "r": r, "n": n, "c": c, "chi0": chi0, "g": g, "h": h,
        "lam0": math.radians(p.lon0_deg),
    }


def with_wgs84(
    df: DataFrame,
    x_col: str = "x_rd",
    y_col: str = "y_rd",
    lat_col: str = "lat",
    lon_col: str = "lon",
    projection: ObliqueStereographic = ObliqueStereographic(),
    shift: Helmert = Helmert(),
) -> DataFrame:
    """Add WGS84 ``lat`` and ``lon`` in degrees for grid points in ``x_col``, ``y_col``.

    Rows with a null coordinate get null degrees.
    """
    k = _derived(projection)
    rk = k["r"] * projection.k0
    e, e2 = k["e"], k["e2"]
    lit = F.lit

    out = df.withColumns(
        {
            "_e": F.col(x_col).cast("double") - lit(projection.false_easting),
            "_n": F.col(y_col).cast("double") - lit(projection.false_northing),
        }
    )
    out = out.withColumns(
        {"_i": F.atan(F.col("_e") / (lit(k["h"]) + F.col("_n")))}
    )
    out = out.withColumns(
        {"_j": F.atan(F.col("_e") / (lit(k["g"]) - F.col("_n"))) - F.col("_i")}
    )
    out = out.withColumns(
        {
            "_lam": (F.col("_j") + 2 * F.col("_i")) / lit(k["n"]) + lit(k["lam0"]),
            "_chi": lit(k["chi0"])
            + 2 * F.atan((F.col("_n") - F.col("_e") * F.tan(F.col("_j") / 2)) / lit(2 * rk)),
        }
    )
    out = out.withColumns(
        {
            "_psi": F.log(
                (1 + F.sin(F.col("_chi"))) / (lit(k["c"]) * (1 - F.sin(F.col("_chi"))))
            )
            / lit(2 * k["n"])
        }
    )
    out = out.withColumns({"_phi": 2 * F.atan(F.exp(F.col("_psi"))) - lit(math.pi / 2)})
    for _ in range(LATITUDE_ITERATIONS):
        sin_phi = F.sin(F.col("_phi"))
        psi_i = F.log(
            F.tan(F.col("_phi") / 2 + lit(math.pi / 4))
            * F.pow((1 - lit(e) * sin_phi) / (1 + lit(e) * sin_phi), lit(e / 2))
        )
        out = out.withColumns(
            {
                "_phi": F.col("_phi")
                - (psi_i - F.col("_psi"))
                * F.cos(F.col("_phi"))
                * (1 - lit(e2) * sin_phi * sin_phi)
                / lit(1 - e2)
            }
        )

    # Geocentric coordinates on the source ellipsoid at height 0.
    out = out.withColumns(
        {"_nu": lit(projection.a) / F.sqrt(1 - lit(e2) * F.pow(F.sin(F.col("_phi")), 2))}
    )
    out = out.withColumns(
        {
            "_x": F.col("_nu") * F.cos(F.col("_phi")) * F.cos(F.col("_lam")),
            "_y": F.col("_nu") * F.cos(F.col("_phi")) * F.sin(F.col("_lam")),
            "_z": F.col("_nu") * lit(1 - e2) * F.sin(F.col("_phi")),
        }
    )

    # Position-vector Helmert shift.
    arcsec = math.pi / (180 * 3600)
    rx, ry, rz = shift.rx_arcsec * arcsec, shift.ry_arcsec * arcsec, shift.rz_arcsec * arcsec
    m = 1 + shift.scale_ppm * 1e-6
    x, y, z = F.col("_x"), F.col("_y"), F.col("_z")
    out = out.withColumns(
        {
            "_x2": lit(shift.tx) + lit(m) * (x - lit(rz) * y + lit(ry) * z),
            "_y2": lit(shift.ty) + lit(m) * (lit(rz) * x + y - lit(rx) * z),
            "_z2": lit(shift.tz) + lit(m) * (lit(-ry) * x + lit(rx) * y + z),
        }
    )

    # Geodetic coordinates on WGS84 (Bowring).
    wf = 1.0 / WGS84_INV_F
    we2 = 2 * wf - wf * wf
    wb = WGS84_A * (1 - wf)
    eps = we2 / (1 - we2)
    out = out.withColumns(
        {
            "_p": F.sqrt(F.col("_x2") * F.col("_x2") + F.col("_y2") * F.col("_y2")),
        }
    )
    out = out.withColumns(
        {"_q": F.atan2(F.col("_z2") * lit(WGS84_A), F.col("_p") * lit(wb))}
    )
    out = out.withColumns(
        {
            lat_col: F.degrees(
                F.atan2(
                    F.col("_z2") + lit(eps * wb) * F.pow(F.sin(F.col("_q")), 3),
                    F.col("_p") - lit(we2 * WGS84_A) * F.pow(F.cos(F.col("_q")), 3),
                )
            ),
            lon_col: F.degrees(F.atan2(F.col("_y2"), F.col("_x2"))),
        }
    )
    scratch = [
        "_e", "_n", "_i", "_j", "_lam", "_chi", "_psi", "_phi", "_nu",
        "_x", "_y", "_z", "_x2", "_y2", "_z2", "_p", "_q",
    ]
    return out.drop(*scratch)
