"""Cluster a group of near-duplicates with one comparison per set instead of one per pair.

Each set in a candidate group is compared with a single pivot. Sets similar enough to the pivot form
a cluster, and the results within it follow from that similarity without pairwise comparisons. The
pivot comes from a sample; a poor pivot leaves more sets unclustered but never changes a result.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, xxhash64

from tokentrail.llm.arrays import Batches, rebatch_by_group
from tokentrail.llm.rows import lane
from tokentrail.llm.runtime import map_batches
from tokentrail.llm.set_skipping import min_required_overlap
from tokentrail.operators.ranking import top

# Maximum number of sets sampled from each candidate group to select its pivot.
CONSENSUS_SAMPLE_SIZE = 31


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))


def _compute_consensus_set(token_sets: list[np.ndarray]) -> np.ndarray:
    """Return the tokens found in a majority of the sets, approximating their unedited source."""
    tokens, counts = np.unique(np.concatenate(token_sets), return_counts=True)
    return tokens[2 * counts > len(token_sets)]


@dataclass(frozen=True)
class CliqueTopology:
    """Clusters in which every pair of sets matches, so edges can be counted without comparison."""

    percent: int

    def pivot(self, sample_sets: list[np.ndarray]) -> np.ndarray:
        return _compute_consensus_set(sample_sets)

    def admits(self, tokens: np.ndarray, pivot: np.ndarray) -> bool:
        """Return whether the set uses at most half of the difference the threshold allows a pair.

        The intersection of two sets is at least the pivot minus the tokens missing from either, and
        their union is at most the pivot plus the extra tokens in either.
        """
        overlap = _intersection_size(tokens, pivot)
        missing = len(pivot) - overlap
        extra = len(tokens) - overlap
        return 2 * (100 * missing + self.percent * extra) <= (100 - self.percent) * len(
            pivot
        )


@dataclass(frozen=True)
class StarTopology:
    """Looser clusters that only guarantee connectivity: all sets match one member, the pivot."""

    percent: int

    def pivot(self, sample_sets: list[np.ndarray]) -> np.ndarray:
        consensus = _compute_consensus_set(sample_sets)
        return min(
            sample_sets,
            key=lambda tokens: len(tokens) - 2 * _intersection_size(tokens, consensus),
        )

    def admits(self, tokens: np.ndarray, pivot: np.ndarray) -> bool:
        return _intersection_size(tokens, pivot) >= min_required_overlap(
            len(tokens), len(pivot), self.percent
        )


type Shape = CliqueTopology | StarTopology


def _select_pivots(
    candidates: DataFrame, topology: Shape, shingler: Broadcast
) -> DataFrame:
    def compute_pivots(batches: Batches) -> Batches:
        for batch, offsets in rebatch_by_group(batches, "crowd"):
            token_sets = shingler.value.sets(batch["text"])
            pivots = [
                topology.pivot(token_sets[start:end])
                for start, end in pairwise(offsets)
            ]
            pivot_array = pa.array(pivots, pa.list_(pa.int64()))
            yield pa.record_batch(
                {"crowd": batch["crowd"].take(offsets[:-1]), "pivot": pivot_array}
            )

    # Use a total ordering so that a retried task selects the same pivot.
    sample = top(candidates, ["crowd"], [xxhash64("row"), "row"], CONSENSUS_SAMPLE_SIZE)
    partitioned = sample.repartition("crowd").sortWithinPartitions("crowd", "place")
    return map_batches(
        partitioned.select("crowd", "text"),
        compute_pivots,
        "crowd long, pivot array<long>",
    )


def assign_pivot_clusters(
    candidates: DataFrame, topology: Shape, shingler: Broadcast
) -> DataFrame:
    """Return the rows that belong to their group's pivot cluster, without the `text` column.

    Each input row needs a unique `row`, a group ID `crowd` and a `text`. Groups of any size are
    salted across partitions, with the pivot replicated to each salt value.
    """
    output_schema = candidates.drop("text").schema

    def filter_members(batches: Batches) -> Batches:
        for batch in batches:
            pivots = batch["pivot"].to_numpy(zero_copy_only=False)
            is_member = map(topology.admits, shingler.value.sets(batch["text"]), pivots)
            yield batch.select(output_schema.names).filter(np.fromiter(is_member, bool))

    salted = candidates.withColumn("lane", lane(candidates, "row"))
    group_salts = salted.groupBy("crowd").agg(collect_set("lane").alias("lanes"))
    pivots = _select_pivots(candidates, topology, shingler).join(group_salts, "crowd")
    salted_pivots = pivots.select(
        "crowd", explode("lanes").alias("lane"), "pivot"
    ).hint("merge")
    return map_batches(
        salted.join(salted_pivots, ["crowd", "lane"]), filter_members, output_schema
    )
