import random

from cadenza.operators.components import connected_components
from helpers import rows_of


def test_long_chain_hub_and_odd_edges(spark):
    random.seed(1)
    chain = random.sample(range(1000), 1000)
    edges = [*zip(chain, chain[1:]), *((2000, i) for i in range(2001, 2300)), (5000, 5000), (None, 1), (3001, 3000), (3000, 3001)]
    got = dict(rows_of(connected_components(spark.createDataFrame(edges, "a long, b long"))))
    want = {i: 0 for i in range(1000)} | {i: 2000 for i in range(2000, 2300)} | {3000: 3000, 3001: 3000}
    assert got == want


def test_no_edges(spark):
    assert rows_of(connected_components(spark.createDataFrame([], "a long, b long"))) == []
