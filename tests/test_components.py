"""Connected components of small made-up links."""

import random

from martwright.operators.components import connected_components
from martwright.session import fresh_dir


def _found(spark, links, kind):
    df = spark.createDataFrame(links, f"a {kind}, b {kind}")
    return {r.id: r.component for r in connected_components(df, fresh_dir(spark, "components")).collect()}


def test_long_chain_hub_and_pairs(spark):
    chain = list(range(200))
    random.Random(1).shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(500, k) for k in range(501, 600)] + [(700, 701), (701, 700), (800, 800)]
    want = {**{k: 0 for k in range(200)}, **{k: 500 for k in range(500, 600)}, 700: 700, 701: 700}
    assert _found(spark, links, "bigint") == want


def test_text_ids_and_no_links(spark):
    assert _found(spark, [("b", "a"), ("c", "b")], "string") == {"a": "a", "b": "a", "c": "a"}
    assert _found(spark, [], "string") == {}
