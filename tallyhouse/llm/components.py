"""Connected components of a graph of links, as DataFrames and as numpy arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.work_tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked vertex the smallest vertex of its component.

    ``links`` has long columns ``a`` and ``b``; a vertex is in the result
    (``vertex``, ``component``) if it has a link to another one. Each step
    links all larger neighbours of a vertex to its smallest neighbour, then
    all smaller ones, until every component is a star (Kiveris et al., 2014).
    Neighbourhoods are only ever reduced to their minimum, so a vertex with a
    large share of all links is split like any skewed join key. Links with a
    null end are left out.
    """
    links = saved(_directed(links.select("a", "b")), "links")
    shape = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        # every larger neighbour of a vertex goes to the vertex's least neighbour
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = _directed(large)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        links = saved(
            _directed(
                small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
                    least.select("a", F.col("least").alias("b"))
                )
            ),
            "links",
        )
        now = _fingerprint(links)
        if now == shape:
            return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
            )
        shape = now


def _fingerprint(links: DataFrame) -> tuple:
    """What tells whether a step has changed the links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def component_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For items 0 to n - 1 linked pairwise, the least item of each one's component."""
    labels = np.arange(n)
    while True:
        low = np.minimum(labels[left], labels[right])
        following = labels.copy()
        np.minimum.at(following, labels[left], low)
        np.minimum.at(following, labels[right], low)
        np.minimum.at(following, left, low)
        np.minimum.at(following, right, low)
        following = following[following]
        if np.array_equal(following, labels):
            return labels
        labels = following
