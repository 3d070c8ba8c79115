"""Connected components of small made-up links."""

import random

from starforge.llm import components


def by_walking(links):
    """Smallest reachable node of every node, by walking all links."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    least = {}
    for start in sorted(near):
        waiting = [start] if start not in least else []
        while waiting:
            node = waiting.pop()
            if node not in least:
                least[node] = start
                waiting += near[node]
    return least


def test_components_equal_a_walk_over_all_links(spark):
    draw = random.Random(11)
    links = [(draw.randrange(400), draw.randrange(400)) for _ in range(250)] + [(n, n + 1) for n in range(500, 540)]
    links = [(a, b) for a, b in links if a != b]
    found = components.connected_components(spark.createDataFrame(links * 2, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == by_walking(links)
    assert len(found) == len({n for link in links for n in link})


def test_search_ends_one_pass_after_the_links_are_final(spark, monkeypatch):
    written = []
    keep = components.materialize
    monkeypatch.setattr(components, "materialize", lambda links, name: written.append(keep(links, name)) or written[-1])
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        links = spark.createDataFrame([(n, n - n % 10) for n in range(1, 500)], "a long, b long")
        components.connected_components(links).collect()
        states = [sorted(map(tuple, links.collect())) for links in written]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(states) - states.index(states[-1]) <= 2
