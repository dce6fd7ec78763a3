"""Connected components: any order of ids, long chains, one large hub."""

import random

from plenum.operators import graph


def test_shuffled_chain_hub_and_pairs(spark, monkeypatch):
    # Made-up graph: a chain of 1,000 nodes whose ids are in random order, a hub of 3,000 nodes, one pair, one loner.
    ids = list(range(1000))
    random.Random(3).shuffle(ids)
    rows = [(a, i) for i, a in enumerate(ids)] + [(b, i) for i, b in enumerate(ids[1:])]
    rows += [(10_000 + i, -1) for i in range(3000)] + [(20_001, -2), (20_000, -2), (30_000, -3)]
    contractions = []
    follow = graph._roots
    monkeypatch.setattr(graph, "_roots", lambda edges: contractions.append(1) or follow(edges))
    members = spark.createDataFrame(rows, "node long, hub long")
    got = {r["node"]: r["component"] for r in graph.connected_components(members).collect()}
    assert all(got[i] == 0 for i in range(1000))
    assert all(got[10_000 + i] == 10_000 for i in range(3000))
    assert (got[20_000], got[20_001], got[30_000]) == (20_000, 20_000, 30_000)
    assert len(got) == 4003
    assert len(contractions) <= 20  # two rounds at least halve 1,000 nodes
