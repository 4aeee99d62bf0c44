"""Nearest neighbours and prices of comparable listings against plain versions."""

import random

import pytest
from helpers import assert_same_rows, duck

from lumenstat.operators.nearest import nearest
from lumenstat.plans.comparables import LISTING_NEAREST_COMPARABLES_SQL, listing_nearest_comparables


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_comparables_match_sql(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    assert_same_rows(listing_nearest_comparables(spark, data_dir), duck(data_dir), LISTING_NEAREST_COMPARABLES_SQL)


def test_neighbours_across_small_cells(spark, scratch):
    """A crowd at one place, a line of equal x, many ties, far outliers and a kind with few points."""
    draw = random.Random(4)
    places = [("a", 5, 5)] * 80 + [("a", 7, draw.randrange(200)) for _ in range(80)]
    places += [("a", draw.randrange(40), draw.randrange(40)) for _ in range(200)]
    places += [("a", 10**7, -10**7), ("a", -10**7, 3), ("b", 0, 0), ("b", 9, 9), ("c", 1, 1)]
    ids = draw.sample(range(10_000), len(places))
    rows = [(*place, i, float(i % 7)) for place, i in zip(places, ids, strict=True)]
    points = spark.createDataFrame(rows, "kind string, x long, y long, id long, value double")
    found = {(r.kind, r.x, r.y): [tuple(f) for f in r.found]
             for r in nearest(spark, points, 6, f"{scratch}/near", cell_points=20).collect()}
    assert found == {(kind, x, y): sorted(((x - r[1]) ** 2 + (y - r[2]) ** 2, r[3], r[4]) for r in rows if r[0] == kind)[:6]
                     for kind, x, y in set(places)}


def test_no_points(spark, scratch):
    none = spark.createDataFrame([], "kind string, x long, y long, id long, value double")
    assert nearest(spark, none, 3, f"{scratch}/near").count() == 0
