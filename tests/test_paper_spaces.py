"""Saved embedding spaces: new papers are placed without fitting, and each on its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kiln.plans import membership
from kiln.sources.tables import read_table


def test_vector_distances_and_centroids(spark):
    pairs = spark.createDataFrame([("a", "p"), ("a", "q"), ("a", "q"), ("b", "r")], "author_id string, paper_id string")
    vecs = spark.createDataFrame([("p", [3.0, 0.0]), ("q", [0.0, 3.0])], "paper_id string, vec array<float>")
    found = membership.vector_centroids(pairs, vecs, "v", 2).withColumn("d", membership.vector_distance(F.col("v"), F.col("v_centroid")))
    got = {(r.author_id, r.paper_id): (list(r.v_centroid), round(r.d, 6)) for r in found.collect()}
    assert got == {("a", "p"): ([1.0, 2.0], round(1 - 1 / 5**0.5, 6)), ("a", "q"): ([1.0, 2.0], round(1 - 2 / 5**0.5, 6)), ("b", "r"): ([0.0, 0.0], 0.0)}
