"""Near-duplicate embeddings against all pairs of vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fleetrisk.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, node long, cells string"


def expected(rows: list[tuple], cosine: float) -> list[tuple]:
    """Links and components from all pairs, in double precision."""

    def unit(v):
        if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(np.array(v, np.float32), float)
        return v / np.linalg.norm(v)

    units = [unit(v) for _, v in rows]
    fit = [i for i, u in enumerate(units) if u is not None]
    wide = np.zeros((len(fit), max((len(units[i]) for i in fit), default=0)))
    for at, i in enumerate(fit):
        wide[at, : len(units[i])] = units[i]
    close = wide @ wide.T >= cosine
    np.fill_diagonal(close, True)
    reach = close
    while (further := reach @ reach).sum() != reach.sum():
        reach = further
    out = []
    for i, (key, _) in enumerate(rows):
        if units[i] is None:
            out.append((key, 0, key, True))
            continue
        at = fit.index(i)
        component = min((rows[fit[j]][0] for j in np.flatnonzero(reach[at]) if rows[fit[j]][0] is not None), default=None)
        out.append((key, int(close[at].sum()) - 1, component, key == component))
    return sorted(out, key=repr)


def made_up(seed: int, groups: int, size: int, dims: int = 12) -> list[tuple]:
    """Groups of vectors, some closer than others, and chains in which only neighbours are close."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(groups, dims))
    rows = [c + draw.normal(scale=0.04 * (g % 6), size=dims) for g, c in enumerate(centres) for _ in range(size)]
    turn = np.linspace(0, 2.5, 12)
    rows += [np.r_[math.cos(t), math.sin(t), np.zeros(dims - 2)] for t in turn]
    return [(7 * i + 2**60, [float(x) for x in v]) for i, v in enumerate(draw.permutation(np.array(rows)))]


@pytest.mark.parametrize("tile", [8, 1 << 10])
def test_links_and_components_equal_those_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(embeddings, "INTERVAL", 10 * tile)
    monkeypatch.setattr(embeddings, "TILE", tile)
    rows = made_up(1, 40, 6)
    odd = [None, [], [0.0] * 12, [None, 1.0], [math.nan] * 12, [math.inf, 1.0], [1e-30] * 12, [3e38] * 12, [1.0], rows[5][1], rows[5][1]]
    rows += [(i, v) for i, v in enumerate(odd)] + [(None, rows[9][1]), (None, [-5.0, 1.0, 40.0]), rows[20], (rows[30][0], rows[40][1])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    for cosine in (0.95, 0.99):
        want = expected(rows, cosine)
        assert sum(r[1] for r in want) > 300
        assert sorted(map(tuple, embeddings.near_embeddings(table, cosine).collect()), key=repr) == want


def test_tables_without_two_vectors(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(4, [1.0]), (3, [1.0])]):
        got = embeddings.near_embeddings(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA))
        assert sorted(map(tuple, got.collect()), key=repr) == expected(rows, 0.95)


def test_runs_of_distant_cells_are_not_compared():
    cells = np.repeat(np.array([[0, 0], [0, 5], [3, 0], [4, 0]]), embeddings.TILE, axis=0)
    tiles = [(r.start // embeddings.TILE, c.start // embeddings.TILE) for r, c in embeddings.join_runs(cells, cells, True)]
    assert sorted(tiles) == [(0, 0), (1, 1), (2, 2), (2, 3), (3, 3)]
