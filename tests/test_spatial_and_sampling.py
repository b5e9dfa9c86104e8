"""Jobs without a SQL statement, checked against brute-force versions on small built rows."""

import itertools
import random

from pyspark.sql import functions as F

from sightline.plans import approx, matching
from sightline.schema import OCCURRENCES


def _occ(spark, rows):
    cols = OCCURRENCES.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], OCCURRENCES)


def _inside(px, py, ring):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def _components(nodes, linked):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b):
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return groups


def test_sample_per_taxon_is_exact_and_repeatable(spark):
    rows = [{"record_id": i, "scientificName": "Hot one" if i < 500 else f"Rare {i % 7}"} for i in range(540)]
    rows.append({"record_id": 9999, "scientificName": None})
    occ = _occ(spark, rows)
    a = approx.sample_records_per_taxon(occ, k=5, seed=1).collect()
    b = approx.sample_records_per_taxon(occ, k=5, seed=1).collect()
    counts = {}
    for r in a:
        counts[r["clean_name"]] = counts.get(r["clean_name"], 0) + 1
    assert counts["Hot one"] == 5 and all(v == 5 for v in counts.values()) and sorted(a) == sorted(b)
    assert len({r["record_id"] for r in a}) == len(a)


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_match_equals_brute_force(spark):
    sheet = ["Aus bus", "Aus bux", "Aus bs", "Cus dus", "cus dus", "Ēus fus", "Zzz zzz"]
    seen = ["Aus buz", "Cus dux", "Eus fus", "Aus bus", "Qqq qqq"]
    occ = _occ(spark, [{"record_id": i, "class": "Aves", "species": s} for i, s in enumerate(seen)])
    traits = spark.createDataFrame([(s,) for s in sheet], "scientific_name string")
    got = {tuple(r) for r in matching.trait_name_fuzzy_match(occ, traits, 2).collect()}
    exp = set()
    for s in set(seen) - set(sheet):
        d = {c: _lev(s, c) for c in sheet}
        best = min(d.values())
        if 1 <= best <= 2:
            exp |= {(s, c, best) for c, v in d.items() if v == best}
    assert got == exp
