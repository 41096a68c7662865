import random

from starmart.llm.components import connected_components


def test_chains_stars_and_self_links(spark):
    rng = random.Random(2)
    names = list(range(200))
    rng.shuffle(names)
    links = [(names[i], names[i + 1]) for i in range(99)] + [(names[100], names[i]) for i in range(101, 160)]
    links += [(7, 7), (None, 5), links[0], links[0][::-1]]
    out = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert out == {n: min(names[:100]) for n in names[:100]} | {n: min(names[100:160]) for n in names[100:160]}
    assert connected_components(spark.createDataFrame([], "a int, b int")).count() == 0
