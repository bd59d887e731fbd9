"""Dense power-iteration PageRank over co-credit weights, for checking the Spark job."""

from __future__ import annotations

import numpy as np

from compare import duck

MEMBERS_SQL = """
WITH docs AS (SELECT * FROM playlist_snapshots WHERE payload IS NOT NULL),
m AS (SELECT DISTINCT u.i.track.id AS track_id, unnest(list_transform(u.i.track.artists, lambda a: a.id)) AS v
      FROM docs, unnest(payload.tracks.items) AS u(i) WHERE u.i.track.id IS NOT NULL)
SELECT DISTINCT track_id, v FROM m WHERE v IS NOT NULL
"""


def dense_rank(root: str, d: float = 0.85) -> dict[str, float]:
    rows = duck(root).sql(MEMBERS_SQL).fetchall()
    artists = sorted({v for _, v in rows})
    idx = {a: i for i, a in enumerate(artists)}
    groups: dict[str, list[int]] = {}
    for t, v in rows:
        groups.setdefault(t, []).append(idx[v])
    n = len(artists)
    w = np.zeros((n, n))
    for members in groups.values():
        for a in members:
            for b in members:
                if a != b:
                    w[a, b] += 1
    total = w.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        dangling = r[total == 0].sum()
        spread = w @ np.where(total > 0, r / np.where(total > 0, total, 1), 0.0)
        nxt = (1 - d) / n + d * (spread + dangling / n)
        if np.abs(nxt - r).max() < 1e-15:
            r = nxt
            break
        r = nxt
    return {a: float(r[i]) for a, i in idx.items()}
