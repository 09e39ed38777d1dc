"""Where to station ambulances so that they stand close to the places where people get hurt.

Spark reduces all crashes to weighted cells whose width is a fixed share of the
distance to the nearest site so far.  Moving crashes to the middle of such cells
changes the mean distance of any choice of sites by a few percent at most, and
the number of cells depends on the number of sites, not on that of crashes.  The
sites are placed on the cells, measured on all crashes, and placed again on
finer cells until the mean distance stops falling.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.plans.timeline import latest_versions
from crashlens.storage import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0
#: Width of a cell as a share of its distance to the nearest site.
CELL_WIDTH = 0.1
#: Sites are final once another round brings the mean distance down by less than this share.
LEAST_GAIN = 0.02
#: Places tried at once for an additional site, and failed moves in a row after which no better one is expected.
CANDIDATES, FAILED_MOVES = 100, 5


def injury_positions(crashes: DataFrame) -> DataFrame:
    """Different positions of crashes with injured or killed persons: ``latitude``, ``longitude``, ``crashes``, ``x``, ``y``, ``z``.

    Counts the latest version of each crash.  Positions that are NULL, out of
    range or 0, 0 are unknown and left out.  The poles and the date line have
    one longitude each.  ``x``, ``y`` and ``z`` are those of the unit sphere.
    """
    latest = latest_versions(crashes.select("CRASH_ID", "LAST_UPDT_TS", "LATITUDE", "LONGITUDE", "TOT_INJRY_CNT", "DEATH_CNT"))
    hurt = latest.where(
        "(TOT_INJRY_CNT > 0 OR DEATH_CNT > 0) AND LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180"
        " AND NOT (LATITUDE = 0 AND LONGITUDE = 0)"
    )
    longitude = F.when(F.abs("LATITUDE") == 90, 0.0).when(F.col("LONGITUDE") == -180, 180.0).otherwise(F.col("LONGITUDE"))
    counted = hurt.groupBy(F.col("LATITUDE").alias("latitude"), longitude.alias("longitude")).agg(F.count("CRASH_ID").alias("crashes"))
    north, east = F.radians("latitude"), F.radians("longitude")
    return counted.select(
        "*", (F.cos(north) * F.cos(east)).alias("x"), (F.cos(north) * F.sin(east)).alias("y"), F.sin(north).alias("z")
    )


def nearest_site(sites: np.ndarray) -> Column:
    """The nearest of ``sites`` (rows of x, y, z) as a struct of ``chord`` (squared) and ``site``, ties to the first."""
    listed = F.array(*[F.struct(*(F.lit(float(v)).alias(axis) for v, axis in zip(site, "xyz")), F.lit(n).alias("n")) for n, site in enumerate(sites)])

    def measured(site: Column) -> Column:
        squares = [(F.col(axis) - site[axis]) * (F.col(axis) - site[axis]) for axis in "xyz"]
        return F.struct((squares[0] + squares[1] + squares[2]).alias("chord"), site["n"].alias("site"))

    return F.array_min(F.transform(listed, measured))


def with_nearest(positions: DataFrame, sites: np.ndarray) -> DataFrame:
    """Positions with the number of their nearest ``site`` and its ``distance`` in radians."""
    found = positions.withColumn("nearest", nearest_site(sites))
    distance = 2 * F.asin(F.least(F.sqrt("nearest.chord") / 2, F.lit(1.0)))
    return found.select(*positions.columns, F.col("nearest.site").alias("site"), distance.alias("distance"))


def mean_distance(positions: DataFrame, sites: np.ndarray) -> float:
    return with_nearest(positions, sites).agg(F.sum(F.col("crashes") * F.col("distance")) / F.sum("crashes")).first()[0]


def cells(positions: DataFrame, sites: np.ndarray, mean: float) -> tuple[np.ndarray, np.ndarray]:
    """Middles and crash counts of cells that get wider with the distance to the nearest of ``sites``."""
    ring = F.greatest(F.floor(F.log2(F.col("distance") / mean)), F.lit(0))
    width = CELL_WIDTH * mean * F.pow(F.lit(2.0), F.col("ring"))
    placed = with_nearest(positions, sites).withColumn("ring", F.coalesce(ring, F.lit(0)))
    key = ["ring", *(F.floor(F.col(axis) / width).alias(f"cell_{axis}") for axis in "xyz")]
    sums = [F.sum(F.col(axis) * F.col("crashes")).alias(axis) for axis in "xyz"]
    found = placed.groupBy(*key).agg(F.sum("crashes").alias("crashes"), *sums).toPandas()
    found = found.sort_values(["ring", "cell_x", "cell_y", "cell_z"])
    return on_sphere(found[["x", "y", "z"]].to_numpy()), found["crashes"].to_numpy(dtype=float)


def on_sphere(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def arcs(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Great-circle distances in radians of all points to all sites."""
    return np.arccos(np.clip(points @ sites.T, -1, 1))


def settle(points: np.ndarray, weights: np.ndarray, sites: np.ndarray) -> tuple[np.ndarray, float]:
    """Move each site to the geometric median of the points nearest to it, until the summed distance stops falling."""
    best, least = sites, np.inf
    while True:
        cosines = points @ sites.T
        nearest = cosines.argmax(1)
        cosine = np.clip(cosines[np.arange(len(points)), nearest], -1, 1)
        distance = np.arccos(cosine)
        total = weights @ distance
        if total < least:
            best, gain, least = sites, least - total, total
        else:
            gain = 0.0
        if gain <= 1e-4 * least:
            return best, least
        towards = points - cosine[:, None] * sites[nearest]
        pull = weights / np.maximum(np.linalg.norm(towards, axis=1), 1e-9)
        moved = np.stack([np.bincount(nearest, pull * towards[:, axis], len(sites)) for axis in range(3)], axis=1)
        stiffness = np.bincount(nearest, weights / np.maximum(distance, 1e-9), len(sites))
        sites = on_sphere(sites + moved / np.maximum(stiffness, 1e-300)[:, None])


def with_another(points: np.ndarray, weights: np.ndarray, sites: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """``sites`` and one more, at the best of some points drawn by their share of the summed distance."""
    distance = arcs(points, sites).min(1)
    share = weights * distance
    tried = points[random.choice(len(points), CANDIDATES, p=share / share.sum())]
    saved = weights @ np.maximum(distance[:, None] - arcs(points, tried), 0)
    return np.vstack([sites, tried[saved.argmax()]])


def without_least_useful(points: np.ndarray, weights: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """``sites`` but the one whose loss adds least to the summed distance."""
    distance = arcs(points, sites)
    nearest = distance.argmin(1)
    two = np.partition(distance, 1, axis=1)
    loss = np.bincount(nearest, weights * (two[:, 1] - two[:, 0]), len(sites))
    return np.delete(sites, loss.argmin(), axis=0)


def place(points: np.ndarray, weights: np.ndarray, sites: np.ndarray, n_sites: int) -> np.ndarray:
    """Up to ``n_sites`` sites with a small summed distance to weighted points, starting from ``sites``.

    Sites are added one by one.  Then the least useful site moves to where a
    further one helps most, as long as that brings the sum down.
    """
    if len(points) <= n_sites:
        return points
    random = np.random.default_rng(0)
    while len(sites) < n_sites:
        sites = with_another(points, weights, sites, random)
    sites, total = settle(points, weights, sites)
    failed = 0
    while failed < FAILED_MOVES:
        more, _ = settle(points, weights, with_another(points, weights, sites, random))
        moved, reached = settle(points, weights, without_least_useful(points, weights, more))
        failed = 0 if reached < total * (1 - 1e-3) else failed + 1
        if reached < total:
            sites, total = moved, reached
    return sites


def ambulance_station_sites(crashes: DataFrame, n_sites: int = 50) -> DataFrame:
    """Sites with the least mean distance to crashes in which people were hurt, and the crashes nearest to each.

    Returns ``site_nbr`` (from 1, south to north), ``latitude``, ``longitude``,
    ``crashes`` and ``mean_km`` (NULL for a site that is nearest to none).  With
    no more different positions than ``n_sites``, each gets a site; without any
    crash there is no row.
    """
    spark = crashes.sparkSession
    ensure_checkpoint_dir(spark)
    positions = injury_positions(crashes).checkpoint()
    places = [(row["latitude"], row["longitude"]) for row in positions.select("latitude", "longitude").limit(n_sites + 1).collect()]
    if len(places) > n_sites:
        sites = positions.orderBy("latitude", "longitude").select("x", "y", "z").limit(1).toPandas().to_numpy()
        mean, gain = mean_distance(positions, sites), 1.0
        while gain >= LEAST_GAIN:
            proposed = place(*cells(positions, sites, mean), sites, n_sites)
            reached = mean_distance(positions, proposed)
            gain = 1 - reached / mean
            if gain > 0:
                sites, mean = proposed, reached
        north, east = np.arcsin(np.clip(sites[:, 2], -1, 1)), np.arctan2(sites[:, 1], sites[:, 0])
        places = list(zip(np.degrees(north).tolist(), np.degrees(east).tolist()))
    described = spark.createDataFrame(
        [(n, *place) for n, place in enumerate(sorted(places))], "site int, latitude double, longitude double"
    )
    if not places:
        return described.selectExpr("site AS site_nbr", "latitude", "longitude", "0L AS crashes", "CAST(NULL AS double) AS mean_km")
    north, east = np.radians(sorted(places)).T
    exact = np.stack([np.cos(north) * np.cos(east), np.cos(north) * np.sin(east), np.sin(north)], axis=1)
    served = with_nearest(positions, exact).groupBy("site").agg(
        F.sum("crashes").alias("crashes"),
        (F.sum(F.col("crashes") * F.col("distance")) / F.sum("crashes") * EARTH_RADIUS_KM).alias("mean_km"),
    )
    return described.join(served, "site", "left").select(
        (F.col("site") + 1).alias("site_nbr"), "latitude", "longitude", F.coalesce("crashes", F.lit(0)).cast("long").alias("crashes"), "mean_km"
    )
