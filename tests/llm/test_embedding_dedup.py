"""Near-duplicate vectors, against comparing all pairs."""

import numpy as np
import pytest

from martwright.llm import embedding_dedup
from martwright.llm.embedding_dedup import near_duplicate_vectors


def _brute(rows, limit=0.98):
    ids = [r[0] for r in rows]
    ok = [r[2] is not None and bool(r[1]) and all(v is not None and np.isfinite(v) for v in r[1]) and any(r[1]) for r in rows]
    links, root = [0] * len(rows), list(ids)
    for a in range(len(rows)):
        for b in range(a):
            if ok[a] and ok[b] and rows[a][2] == rows[b][2] and len(rows[a][1]) == len(rows[b][1]):
                x, y = np.array(rows[a][1]), np.array(rows[b][1])
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= limit:
                    links[a] += 1
                    links[b] += 1
                    low, high = sorted((root[a], root[b]))
                    root = [low if r == high else r for r in root]
    return [(i, n, r, i == r) for i, n, r in zip(ids, links, root)]


@pytest.mark.parametrize("page", [1000, 20])
def test_same_as_all_pairs(spark, tmp_path, monkeypatch, page):
    monkeypatch.setattr(embedding_dedup, "PAGE", page)
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(25):
        base = rng.normal(size=48)
        for _ in range(rng.choice([1, 3, 40])):
            rows.append(((base + rng.normal(size=48) * rng.choice([0, 0.1, 0.16])).astype(np.float32).tolist(), int(rng.integers(0, 2))))
    rows += [(rows[0][0], rows[0][1])] * 5 + [([2.0 * v for v in rows[0][0]], rows[0][1]), (rows[0][0], None), (rows[0][0][:5], 1)]
    rows += [(None, 1), ([], 1), ([0.0] * 48, 1), ([0.0] * 48, 1), ([float("nan")] * 48, 1), ([None] + [1.0] * 47, 1), ([float("inf")] * 48, 1)]
    rows = [(i, *rows[k]) for i, k in enumerate(rng.permutation(len(rows)))]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<float>, label int, id int")
    found = near_duplicate_vectors(frame.repartition(3), str(tmp_path / "w")).collect()
    assert sorted(tuple(r) for r in found) == _brute(rows)


def test_no_vectors(spark, tmp_path):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert near_duplicate_vectors(none, str(tmp_path / "w")).count() == 0
