"""Trade networks per year: connected components and value-weighted PageRank.

Edges come from mirror flows summed to one row per (period, exporter,
importer), so every per-year graph is bounded by the number of countries
squared whatever the size of the report table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberflow.storage import shared_dir

DAMPING = 0.85


def connected_components(edges: DataFrame) -> DataFrame:
    """Per period, label every node with the smallest ISO of its component.

    Min-label propagation over the undirected edge list: each round every node
    takes the smallest label among itself and its neighbours. Rounds stop when
    no label changes; lineage is cut with a checkpoint each round.
    """
    shared_dir(edges.sparkSession)
    und = edges.select("period", F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        edges.select("period", F.col("dst").alias("a"), F.col("src").alias("b"))
    ).distinct().checkpoint()
    labels = und.select("period", F.col("a").alias("iso")).distinct().withColumn("component", F.col("iso")).checkpoint()
    while True:
        offered = und.join(labels.select("period", F.col("iso").alias("b"), F.col("component").alias("_l")), ["period", "b"])
        best = offered.groupBy("period", F.col("a").alias("iso")).agg(F.min("_l").alias("_best"))
        updated = labels.join(best, ["period", "iso"], "left").select(
            "period", "iso", F.least("component", F.coalesce("_best", "component")).alias("component"),
            (F.coalesce("_best", F.col("component")) < F.col("component")).alias("_changed"),
        ).checkpoint()
        labels = updated.drop("_changed")
        if updated.where("_changed").limit(1).count() == 0:
            break
    sizes = labels.groupBy("period", "component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, ["period", "component"]).select("period", "iso", "component", "size")


def _pagerank_one_period(pdf: pd.DataFrame) -> pd.DataFrame:
    """Exact PageRank of one year's graph by a dense linear solve (N <= countries)."""
    nodes = np.array(sorted(set(pdf["src"]).union(pdf["dst"])))
    n = len(nodes)
    pos = {iso: i for i, iso in enumerate(nodes)}
    src = pdf["src"].map(pos).to_numpy()
    dst = pdf["dst"].map(pos).to_numpy()
    w = pdf["weight"].to_numpy(dtype=float)
    out = np.zeros(n)
    np.add.at(out, src, w)
    m = np.zeros((n, n))
    np.add.at(m, (dst, src), w / out[src])
    dangling = (out == 0).astype(float)
    # rank = (1 - d) / N + d * (M rank + (dangling . rank) / N), with sum(rank) = 1
    a = np.eye(n) - DAMPING * (m + np.outer(np.ones(n), dangling) / n)
    rank = np.linalg.solve(a, np.full(n, (1 - DAMPING) / n))
    rank = rank / rank.sum()
    return pd.DataFrame({"period": pdf["period"].iloc[0], "iso": nodes, "rank": rank})


def pagerank(edges: DataFrame) -> DataFrame:
    """PageRank per period over weighted directed edges (src, dst, weight > 0).

    One group per period; a group holds that year's edge list, which is
    bounded by the number of countries squared.
    """
    kept = edges.where(F.col("weight") > 0).select("period", "src", "dst", "weight")
    return kept.groupBy("period").applyInPandas(_pagerank_one_period, "period string, iso string, rank double")
