"""Terrace zones against a search over all pairs."""

from __future__ import annotations

import random

from civicstar.plans import zones
from tests.fixtures import terrace, write_tables


def at(id_terraza, x, y, line, area="1,5"):
    """A terrace at whole centimetres from a corner inside the city."""
    text = [f"{(corner + v) // 100},{(corner + v) % 100:02d}" for corner, v in ((44_000_000, x), (447_400_000, y))]
    return terrace(id_terraza, 1, "SOL", area, line, coordenada_x_local=text[0], coordenada_y_local=text[1])


def expected(points):
    zone = {i: i for i in points}
    changed = True
    while changed:
        changed = False
        for a, (ax, ay) in points.items():
            for b, (bx, by) in points.items():
                if zone[a] > zone[b] and (ax - bx) ** 2 + (ay - by) ** 2 <= 5000**2:
                    zone[a], changed = zone[b], True
    return zone


def test_zones_equal_a_search_over_all_pairs(spark, scratch):
    rng = random.Random(3)
    points = {i: (rng.randrange(0, 90_000), rng.randrange(0, 60_000)) for i in range(1, 260)}
    # Exactly 50 metres apart, along an axis and across, and one centimetre more.
    points |= {900: (200_000, 0), 901: (205_000, 0), 902: (208_000, 4_000), 903: (208_000, 9_001), 904: (208_000, 9_001)}
    rows = [at(i, *p, line=i) for i, p in points.items()]
    rows += [at(i, 0, 0, line=2_000 + i) for i in (900, 901)]  # later lines of known terraces
    rows += [
        terrace(990, 1, "SOL", "1", 990, coordenada_x_local=None),
        terrace(991, 1, "SOL", "1", 991, coordenada_x_local="0"),
        terrace(992, 1, "SOL", "1", 992, coordenada_y_local="unknown"),
    ]
    source = write_tables(spark, scratch, terrazas=rows)
    zone = expected(points)
    members = {z: [i for i in zone if zone[i] == z] for z in zone.values()}
    got = sorted(map(tuple, zones.terrace_zones(spark, source).collect()))
    assert got == [(i, zone[i], len(members[zone[i]]), 1.5 * len(members[zone[i]])) for i in sorted(zone)]
    assert {zone[901], zone[902]} == {900} and zone[904] == 903


def test_zones_without_area_or_terraces(spark, scratch):
    source = write_tables(spark, scratch, terrazas=[at(1, 0, 0, 1, None), at(2, 9, 9, 2, "NA")])
    assert sorted(map(tuple, zones.terrace_zones(spark, source).collect())) == [(1, 1, 2, 0.0), (2, 1, 2, 0.0)]
    empty = write_tables(spark, f"{scratch}/empty", terrazas=[])
    assert zones.terrace_zones(spark, empty).count() == 0
