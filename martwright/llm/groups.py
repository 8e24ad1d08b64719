"""Group near duplicates into connected components from their pairwise links."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from martwright.llm.arrays import numbers
from martwright.operators.components import connected_components
from martwright.operators.joins import join_dimension

_MAX_BUFFERED_BATCHES = 100


def find_link_components(links: DataFrame) -> DataFrame:
    """Run ``connected_components`` on the links from ``left`` to ``right``.

    Near duplicates form dense clusters, so each task first contracts its links to one per node,
    which leaves little work for the distributed iterations. Partitions are sorted so that a retried
    task produces the same links as the original attempt.
    """
    rebalanced = links.select("left", "right").hint("rebalance", "left")
    star_links = rebalanced.sortWithinPartitions(rebalanced.columns).mapInArrow(
        _contract_to_stars, rebalanced.schema
    )
    return connected_components(star_links, "left", "right")


def relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with the smallest node id connected to it."""
    joined = join_dimension(
        df, components.toDF("component", "_lowest"), "component", "left"
    )
    return joined.withColumn("component", coalesce("_lowest", "component")).drop(
        "_lowest"
    )


def _contract_to_stars(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while batches := list(islice(parts, _MAX_BUFFERED_BATCHES)):
        links = pa.Table.from_batches(batches)
        endpoint_ids = np.concatenate([numbers(links["left"]), numbers(links["right"])])
        nodes, endpoints = np.unique(endpoint_ids, return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        yield pa.record_batch({"left": nodes[roots], "right": nodes})
