"""Jobs on managed areas against brute-force versions, on made-up polygons and records."""

import math
import random
from collections import defaultdict

import pytest

from sightline.operators import cells
from sightline.plans import areas
from sightline.schema import BOUNDARIES
from test_spatial_and_sampling import _inside, _occ

# Borders on cell lines and through cell middles, a spike thinner than a cell, and a ring far from the others.
RINGS = {
    "square": [(149.0, -36.0), (149.07, -36.0), (149.07, -35.94), (149.0, -35.94), (149.0, -36.0)],
    "middles": [(149.035, -35.985), (149.115, -35.985), (149.115, -35.955), (149.035, -35.955), (149.035, -35.985)],
    "spike": [(149.02, -35.99), (149.2, -35.987), (149.02, -35.984), (149.06, -35.987), (149.02, -35.99)],
    "star": [(149.05 + 0.04 * (1 + k % 2) * math.cos(k * math.pi / 7), -35.9 + 0.03 * (1 + k % 2) * math.sin(k * math.pi / 7)) for k in range(14)],
    "empty": [(10.0, 5.0), (10.02, 5.0), (10.02, 5.02), (10.0, 5.0)],
}
RINGS["star"].append(RINGS["star"][0])
NAMES = ["Aus bus", "Aus bus (Group 1)", "Cus dus", "Eus fus minor", None]


@pytest.fixture(scope="module")
def boundaries(spark):
    return spark.createDataFrame([(k, k, [{"lon": x, "lat": y} for x, y in ring]) for k, ring in RINGS.items()], BOUNDARIES)


@pytest.fixture(scope="module")
def records():
    draw = random.Random(12)
    # Three decimals put many records on the lines that edges lie on.
    place = lambda low, high: round(draw.uniform(low, high), draw.choice([3, 7]))
    return [{
        "record_id": k, "scientificName": draw.choice(NAMES), "recordedBy": draw.choice(["A", "B | C", None]),
        "eventDate": draw.choice(["2024-03-01", "2024-03-01T23:30:00-01:00", "2024-03-04 10:00:00", "unknown", None]),
        "decimalLongitude": place(148.97, 149.22), "decimalLatitude": place(-36.02, -35.83), "sensitive": draw.choice([None, " AlreadyGeneralised "]),
    } for k in range(1500)] + [{"record_id": 9000, "decimalLatitude": None, "decimalLongitude": 149.0}, {"record_id": 9001, "decimalLatitude": float("nan"), "decimalLongitude": 149.0}]


def km_to_ring(r, ring):
    """Shortest distance to the ring's edges on a plane scaled at the record's latitude."""
    k = 6371 * math.pi / 180
    flat = [((x - r["decimalLongitude"]) * k * math.cos(math.radians(r["decimalLatitude"])), (y - r["decimalLatitude"]) * k) for x, y in ring]
    best = math.inf
    for (ax, ay), (bx, by) in zip(flat, flat[1:]):
        dx, dy = bx - ax, by - ay
        t = min(1, max(0, -(ax * dx + ay * dy) / (dx * dx + dy * dy)))
        best = min(best, math.hypot(ax + t * dx, ay + t * dy))
    return best


def inside(r, ring):
    return _inside(r["decimalLongitude"], r["decimalLatitude"], ring)


def mapped(records):
    return [r for r in records if r["decimalLatitude"] is not None and r["decimalLatitude"] == r["decimalLatitude"]]


def day_of(r):
    return {"2024-03-01": "2024-03-01", "2024-03-01T23:30:00-01:00": "2024-03-02", "2024-03-04 10:00:00": "2024-03-04"}.get(r.get("eventDate"))


def test_gap_cells_list_every_cell_with_its_effort(spark, boundaries, records):
    effort = defaultdict(list)
    for r in mapped(records):
        if day_of(r):
            effort[math.floor(r["decimalLatitude"] / 0.01), math.floor(r["decimalLongitude"] / 0.01)].append(r)
    expected = {}
    for name, ring in RINGS.items():
        for i in range(-3700, 600):
            for j in range(*((900, 1100) if name == "empty" else (14880, 14940))):
                middle = {"decimalLongitude": (j + 0.5) * 0.01, "decimalLatitude": (i + 0.5) * 0.01}
                if (i > 450 or i < -3500) and inside(middle, ring):
                    rows = effort[i, j]
                    days = {(r["recordedBy"], day_of(r)) for r in rows if r["recordedBy"]}
                    expected[name, i, j] = (len(rows), len(days), max(map(day_of, rows), default=None))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in areas.survey_gap_cells(_occ(spark, records), boundaries).collect()}
    # Middles on an edge may go either way.
    on_edge = {key for key in got.keys() ^ expected.keys() if km_to_ring({"decimalLongitude": (key[2] + 0.5) * 0.01, "decimalLatitude": (key[1] + 0.5) * 0.01}, RINGS[key[0]]) < 1e-6}
    assert {k: v for k, v in got.items() if k not in on_edge} == {k: v for k, v in expected.items() if k not in on_edge}
    assert any(v[0] == 0 for v in got.values()) and any(v[1] > 1 for v in got.values()) and {k[0] for k in got} >= set(RINGS) - {"spike"}


def test_inventory_completeness(spark, boundaries, records):
    got = {r.boundary_id: r for r in areas.area_inventory_completeness(_occ(spark, records), boundaries).collect()}
    clean = lambda name: name and name.split(" (")[0]
    assert set(got) == set(RINGS)
    for name, ring in RINGS.items():
        used = [r for r in mapped(records) if inside(r, ring) and day_of(r) and r["recordedBy"]]
        visits, seen = {(r["recordedBy"], day_of(r)) for r in used}, defaultdict(set)
        for r in used:
            if r["scientificName"]:
                seen[clean(r["scientificName"])].add((r["recordedBy"], day_of(r)))
        v, once, twice = len(visits), sum(len(s) == 1 for s in seen.values()), sum(len(s) == 2 for s in seen.values())
        expected = len(seen) + (v - 1) / v * once * (once - 1) / (2 * (twice + 1)) if v else 0.0
        r = got[name]
        assert (r.visits, r.taxa, r.once, r.twice) == (v, len(seen), once, twice) and r.expected == pytest.approx(expected)
        assert r.completeness == (pytest.approx(len(seen) / expected) if expected else None)


def test_chao_estimate_of_a_small_made_up_list(spark, boundaries):
    """Five visits; one taxon on all, two on one visit each, one on two: 4 + 4/5 * 2*1 / (2*2) = 4.4 expected."""
    seen = [("all", d) for d in range(1, 6)] + [("first", 1), ("second", 2), ("pair", 3), ("pair", 4), ("pair", 4)]
    rows = [{"record_id": k, "scientificName": n, "recordedBy": "A", "eventDate": f"2024-01-0{d}", "decimalLongitude": 149.011, "decimalLatitude": -35.951} for k, (n, d) in enumerate(seen)]
    got = {r.boundary_id: r for r in areas.area_inventory_completeness(_occ(spark, rows), boundaries).collect()}
    assert tuple(got["square"])[1:] == (5, 4, 2, 1, pytest.approx(4.4), pytest.approx(4 / 4.4)) and tuple(got["empty"])[1:] == (0, 0, 0, 0, 0.0, None)


@pytest.mark.parametrize("max_km", [0.4, 1.0, 5.0])
def test_threatened_records_near_areas(spark, boundaries, records, max_km):
    statuses = spark.createDataFrame([("Aus bus", "Endangered", None), ("Cus dus", "Not listed", None), ("Eus fus", None, "Vulnerable")], "scientific_name string, aus_status string, nsw_status string")
    got = {(r.record_id, r.boundary_id): r for r in areas.threatened_records_near_areas(_occ(spark, records), boundaries, statuses, max_km).collect()}
    expected = {}
    for r in mapped(records):
        if r["scientificName"] in NAMES[:2]:
            for name, ring in RINGS.items():
                km = 0.0 if inside(r, ring) else km_to_ring(r, ring)
                if km <= max_km:
                    expected[r["record_id"], name] = km
    assert set(got) == set(expected) and all(got[k].distance_km == pytest.approx(km, abs=1e-6) for k, km in expected.items())
    assert {r.generalised for r in got.values()} == {True, False}


def test_a_cover_marks_cells_that_edges_pass_through(spark, boundaries):
    rows = cells.cover(boundaries).filter("boundary_id = 'spike'").collect()
    assert all(r.edges for r in rows) and len({r.lon_cell for r in rows}) >= 18
