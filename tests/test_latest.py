"""Latest rows do not depend on the order, repetition or split of the changes."""

from __future__ import annotations

import random

from clickvault.operators import latest
from clickvault.operators.latest import LatestRows

CHANGES = "k string, sequence long, deleted boolean, row struct<v: string>"


def test_any_order_gives_the_same_table(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(latest, "MAX_PARTS", 3)
    draw = random.Random(2)
    changes = []
    for key in "abcdefgh":
        for sequence in range(draw.randint(1, 4)):
            deleted = draw.random() < 0.3
            changes.append((key, sequence, deleted, None if deleted else (f"{key}{sequence}",)))
    want = {}
    for key, sequence, deleted, row in changes:  # in order: the last change of a key counts
        want[key] = None if deleted else (key, row[0], sequence)
    want = sorted(filter(None, want.values()))
    for attempt in range(2):
        dealt = changes + draw.sample(changes, 5)
        draw.shuffle(dealt)
        table = LatestRows(spark, f"{scratch_dir}/{attempt}", "k")
        cuts = [0, 4, 9, 15, len(dealt)]
        for batch, (first, last) in enumerate(zip(cuts, cuts[1:])):
            for _ in range(1 + batch % 2):  # every other batch is taken in twice
                table.apply(spark.createDataFrame(dealt[first:last], CHANGES), batch)
        assert sorted(map(tuple, table.read().collect())) == want
        assert len(table.parts.covering(99)) < 3
