"""Ambulance sites on crashes made up for the tests, and their counts and distances against plain formulas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from crashlens.plans.stations import EARTH_RADIUS_KM, ambulance_station_sites, injury_positions

COLUMNS = "CRASH_ID long, LAST_UPDT_TS timestamp, LATITUDE double, LONGITUDE double, TOT_INJRY_CNT int, DEATH_CNT int"
FIRST, LATER = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def kilometres(places: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Great-circle distances by the haversine formula."""
    north, east = np.radians(places).T[:, :, None]
    site_north, site_east = np.radians(sites).T[:, None, :]
    part = np.sin((north - site_north) / 2) ** 2 + np.cos(north) * np.cos(site_north) * np.sin((east - site_east) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(part))


def test_known_towns_get_a_site_each(spark):
    random = np.random.default_rng(1)
    towns = np.stack([random.permutation(np.linspace(-80, 80, 12)), np.linspace(-179.9, 170, 12)], axis=1)
    # The first town has a third of all crashes; its crashes lie on both sides of the date line.
    town = np.concatenate([np.zeros(300, int), random.integers(0, 12, 600)])
    places = towns[town] + random.normal(0, 0.05, (900, 2))
    places[:, 1] = (places[:, 1] + 180) % 360 - 180
    rows = [(n, FIRST, *place, 1, None) for n, place in enumerate(places.tolist())]
    found = ambulance_station_sites(spark.createDataFrame(rows, COLUMNS), n_sites=12).toPandas().sort_values("site_nbr")
    assert found["site_nbr"].tolist() == list(range(1, 13))
    distances = kilometres(places, found[["latitude", "longitude"]].to_numpy())
    assert distances.min(1).mean() <= kilometres(places, towns).min(1).mean() * 1.01
    assert found["crashes"].tolist() == np.bincount(distances.argmin(1), minlength=12).tolist()
    for site, mean in enumerate(found["mean_km"]):
        assert mean == pytest.approx(distances[distances.argmin(1) == site, site].mean(), rel=1e-6)


def test_few_positions_get_a_site_each(spark):
    rows = [
        (1, FIRST, 30.0, -97.0, 1, 0), (1, FIRST, 30.0, -97.0, 1, 0), (2, FIRST, 30.0, -97.0, None, 2),
        (3, FIRST, 10.0, 10.0, 1, 0), (3, LATER, 31.0, -98.0, 1, 0), (4, FIRST, 32.0, -99.0, 1, 0), (4, LATER, 32.0, -99.0, 0, 0),
        (5, FIRST, 0.0, 0.0, 1, 0), (6, FIRST, 91.0, 5.0, 1, 0), (7, FIRST, None, 5.0, 1, 0), (8, FIRST, float("nan"), 5.0, 1, 0),
        (9, FIRST, 90.0, 5.0, 1, 0), (10, FIRST, 90.0, -7.0, 1, 0), (11, FIRST, 5.0, 180.0, 1, 0), (12, FIRST, 5.0, -180.0, 1, 0),
    ]
    crashes = spark.createDataFrame(rows, COLUMNS)
    found = {(round(r["latitude"], 6), round(r["longitude"], 6)): (r["crashes"], r["mean_km"]) for r in ambulance_station_sites(crashes).collect()}
    assert found == {(30.0, -97.0): (2, 0.0), (31.0, -98.0): (1, 0.0), (90.0, 0.0): (2, 0.0), (5.0, 180.0): (2, 0.0)}
    assert ambulance_station_sites(crashes.limit(0)).count() == 0


def test_repeated_rows_change_nothing(odd):
    once, twice = (injury_positions(crashes) for crashes in (odd["crashes"], odd["crashes"].unionAll(odd["crashes"])))
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0
