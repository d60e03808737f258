"""Duplicate groups: connected components against union-find brute force, on a
long chain, odd shapes, and the keys built from the firm tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sourcemill.operators import identity
from sourcemill.operators.search import live


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in edges:
        find(node)
        if key in by_key:
            a, b = find(node), find(by_key[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_key[key] = node
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    return {node: min(group) for group in members.values() for node in group}


def components(spark, edges):
    df = spark.createDataFrame(edges, "node bigint, key string")
    return {r.node: r.component for r in identity.connected_components(df).collect()}


def test_long_chain_and_odd_shapes(spark):
    # A chain 100 - 99 - ... - 1 through alternating keys needs many plain
    # propagation rounds; a star, a repeated edge and a lone node are added.
    chain = [(n, f"k{n}") for n in range(1, 101)] + [(n + 1, f"k{n}") for n in range(1, 100)]
    star = [(200 + i, "hub") for i in range(6)]
    odd = [(300, "solo"), (301, "pair"), (302, "pair"), (302, "pair")]
    edges = chain + star + odd
    assert components(spark, edges) == union_find(edges)


def test_rounds_limit_fails_loudly(spark):
    edges = [(n, f"k{n}") for n in range(1, 40)] + [(n + 1, f"k{n}") for n in range(1, 39)]
    df = spark.createDataFrame(edges, "node bigint, key string")
    with pytest.raises(RuntimeError):
        identity.connected_components(df, max_rounds=1).collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_firm_keys_match_union_find(spark, data_dir, folder):
    firms = live(spark.read.parquet(f"{data_dir}/{folder}/firms.parquet"))
    keyed = firms.select(
        F.col("id").alias("node"),
        F.concat_ws("|", F.lit("r"), "country", "registration_number").alias("reg"),
        identity.website_domain(F.col("website")).alias("domain"),
        F.col("registration_number").isNotNull().alias("has_reg"),
    )
    edges = keyed.filter("has_reg").select("node", F.col("reg").alias("key")).unionByName(
        keyed.filter(F.col("domain").isNotNull()).select("node", F.concat(F.lit("d|"), "domain").alias("key"))
    )
    rows = [(r.node, r.key) for r in edges.collect()]
    assert components(spark, rows) == union_find(rows)
