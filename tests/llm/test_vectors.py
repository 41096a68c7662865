import numpy as np
import pytest

from starmart.llm.lattice import near_vectors, nearest_e8
from starmart.llm.nearest import nearest

ODD = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] + [1.0] * 15, 1), (9004, [1.0, None] + [1.0] * 14, 1),
       (9005, [1.0, 2.0], 1), (9006, [float("inf")] + [1.0] * 15, 1), (9007, [], 1)]
SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def points():
    """Made-up vectors: a cloud, a large group of equal ones, groups of near ones, and labels with gaps."""
    rng = np.random.default_rng(1)
    cloud = rng.standard_normal((700, 16))
    same = np.repeat(rng.standard_normal((1, 16)), 150, axis=0)
    near = np.concatenate([c + s * rng.standard_normal((60, 16)) for c, s in zip(cloud[:4], (0.02, 0.1, 0.17, 0.3))])
    x = np.concatenate([cloud, same, near, 3 * near[:5]]).astype(np.float32)
    labels = [None if i % 50 == 7 else int(i % 3 == 0) for i in range(len(x))]
    return x, labels


def test_decoding_finds_the_nearest_lattice_point():
    rng = np.random.default_rng(0)
    x = 3 * rng.standard_normal((300, 8))
    found = nearest_e8(x)
    whole = (found == np.rint(found)).all(axis=1)
    halves = (found + 0.5 == np.rint(found + 0.5)).all(axis=1)
    assert (whole | halves).all() and (found.sum(axis=1) % 2 == 0).all()
    from starmart.llm.lattice import NEIGHBOURS
    own = ((x - found) ** 2).sum(axis=1)
    assert len(NEIGHBOURS) == 240
    assert (((x[:, None] - found[:, None] - NEIGHBOURS) ** 2).sum(axis=2).min(axis=1) >= own - 1e-9).all()


def test_links_and_components_equal_all_pairs(spark, points, monkeypatch):
    from starmart.llm import lattice
    monkeypatch.setattr(lattice, "BLOCK", 40)  # so that groups are split
    x, labels = points
    rows = [(i, v.tolist(), l) for i, (v, l) in enumerate(zip(x, labels))]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    mark = np.array([-1 if l is None else l for l in labels])
    linked = (unit @ unit.T >= 0.93) & (mark[:, None] == mark) & (mark >= 0)
    np.fill_diagonal(linked, False)
    least = np.arange(len(x))
    while True:
        lower = np.minimum(least, np.where(linked, least, len(x)).min(axis=1))
        if (lower == least).all():
            break
        least = lower
    expected = [(i, int(linked[i].sum()), int(least[i]), bool(least[i] == i)) for i in range(len(x))]
    expected += [(i, 0, i, True) for i, _, _ in ODD]
    out = near_vectors(spark.createDataFrame(rows + ODD, SCHEMA))
    assert sorted(tuple(r) for r in out.collect()) == expected


def test_search_finds_the_nearest(spark, points, monkeypatch):
    from starmart.llm import nearest as module
    monkeypatch.setattr(module, "BLOCK", 100)
    x = points[0].astype(float)
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(points[0])] + ODD, SCHEMA)
    for per_part, least in ((10_000, 1.0), (120, 0.9)):
        out = nearest(frame, frame.where("vec_id % 20 = 0"), k=20, rows_per_part=per_part).collect()
        found = {}
        for r in sorted(out, key=lambda r: (r.query_id, r["rank"])):
            found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert set(found) == set(range(0, len(x), 20)) and all(len(f) == 20 for f in found.values())
        hits = 0
        for q, near in found.items():
            score = (x * x[q]).sum(axis=1)
            order = [i for i in np.lexsort((np.arange(len(x)), -score)) if i != q][:20]
            hits += len({i for i, _ in near} & set(order))
            assert all(s == pytest.approx(score[i], abs=1e-12) for i, s in near)
            assert near == sorted(near, key=lambda p: (-p[1], p[0]))
            if least == 1.0:
                assert [i for i, _ in near] == order
        assert hits >= least * 20 * len(found)


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_vectors(none).count() == 0 and nearest(none, none).count() == 0
    assert near_vectors(spark.createDataFrame(ODD[:3], SCHEMA)).count() == 3


def test_queries_of_a_small_group_find_all_their_neighbours(spark):
    """Few vectors beside many equal ones: a part may hold fewer rows than a query wants."""
    rng = np.random.default_rng(2)
    few = [(i, (rng.normal(size=16) - np.eye(16)[0] * 9).tolist()) for i in range(10)]
    rows = spark.createDataFrame(few + [(i, np.eye(16)[0].tolist()) for i in range(10, 4100)], "vec_id long, embedding array<double>")
    found = nearest(rows, rows.where("vec_id < 12")).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(12), 20)
