"""How many neighbours a node of the graph introduces to one another.  The vectors are made up."""

from __future__ import annotations

import numpy as np

from kassa.llm import neighbours


def test_a_node_introduces_a_bounded_number_of_neighbours(spark, monkeypatch):
    parties, stored = [], neighbours.stored

    def watched(df, name):
        table = stored(df, name)
        if name == "parties":
            parties.append(table)
        return table

    monkeypatch.setattr(neighbours, "stored", watched)
    vectors = np.random.default_rng(4).normal(size=(400, 8))
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, vector array<double>")
    assert neighbours.neighbour_graph(nodes).count() == 400 * neighbours.DEGREE
    assert parties and all(len(row["ids"]) <= 24 for table in parties for row in table.collect())
