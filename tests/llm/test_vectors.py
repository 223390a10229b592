"""Vector searches against a plain comparison with all rows, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fundops.llm.multi_index import approximate_top
from fundops.llm.pivots import exact_top
from fundops.llm.vectors import usable


def test_searches_equal_all_pairs(spark):
    r = random.Random(3)
    rows = [(i, [float(r.randint(-3, 3)) for _ in range(4)]) for i in range(120)] + [(i, [1.0, 1.0, 0.0, 2.0]) for i in range(200, 240)]
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [float("nan")] * 4), (None, [1.0] * 4), (303, [])]
    table = usable(spark.createDataFrame(rows + odd, "vec_id long, v array<double>"), "vec_id", F.col("v"))
    expected = set()
    for q, x in rows:
        if q % 20 == 0:
            best = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q)[:5]
            expected |= {(q, n, i, -s) for n, (s, i) in enumerate(best, start=1)}
    for search in (exact_top, approximate_top):
        assert {tuple(x) for x in search(table, F.col("vec_id") % 20 == 0, 5).collect()} == expected


def test_repeated_rows_hide_no_neighbour(spark):
    same, other = [1.0, 2.0], [1.0, 1.0]
    rows = [(0, same), (0, same), (3, same), (3, same), (5, same), (6, same), (7, other), (8, other)]
    table = usable(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", F.col("v"))
    for search in (exact_top, approximate_top):
        for k, expected in ((3, [3, 3, 5]), (4, [3, 3, 5, 6]), (5, [3, 3, 5, 6, 7])):
            found = search(table, F.col("vec_id") == 0, k).orderBy("rank").collect()
            assert [x.vec_id for x in found] == expected
