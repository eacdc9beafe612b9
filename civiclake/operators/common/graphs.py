"""Iterative graph algorithms implemented with joins and aggregations.

Intermediate state is staged in shared storage, which truncates lineage and limits recomputation
after an executor failure to one pass.
"""

import itertools
import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.expressions import alias_columns, named_struct
from civiclake.operators.common.skew import adaptive_lookup, with_group_aggregates
from civiclake.session import get_shuffle_partitions
from civiclake.storage import checkpoint, release, stage

_MIN_ROWS_PER_TASK = 20_000
_ITERATIONS_BEFORE_EXTRAPOLATION = 3


class Graph:
    """A directed graph of `nodes` (column `node`) and distinct `links` (`source`, `target`).

    Both DataFrames are read several times, so they should be checkpointed. The edges of a node with
    more than `chunk_size` targets are split into chunks and distributed across tasks.
    """

    def __init__(self, nodes: DataFrame, links: DataFrame, chunk_size: int = 10_000):
        self.nodes = nodes
        self.links = links
        self.chunk_size = chunk_size

    def degrees(self) -> DataFrame:
        """Return the `out_degree` and `in_degree` of every node."""
        endpoints = self.links.unpivot([], ["source", "target"], "end", "node")
        return (
            self.nodes.unionByName(endpoints, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.count_if(F.col("end") == "source").alias("out_degree"),
                F.count_if(F.col("end") == "target").alias("in_degree"),
            )
        )

    def page_rank(
        self, damping: float = 0.85, tolerance: float = 1e-9, steps_per_pass: int = 10
    ) -> DataFrame:
        """Compute each node's PageRank `score` to a relative error of about `tolerance`.

        Dangling nodes distribute their score across all nodes. That only rescales the solution of
        weight = 1 + damping * incoming_weight, so the weights are normalised once at the end.
        The largest change in one step bounds the relative error of every weight.

        Closed citation cycles converge slowly, so each pass starts from the combination of the
        previous pass's iterates with the smallest residual, as long as that beats plain iteration.
        """
        if not 0 <= damping < 1:
            raise ValueError("damping must be at least 0 and less than 1")
        weight = F.col("weight")
        is_message = F.col("hop") > 0
        # Track each node's weight history for the current pass, oldest first.
        names = [*(f"weight_{step}" for step in range(steps_per_pass)), "weight"]
        history = list(map(F.col, names))
        incoming_weight = F.sum(
            F.when(is_message, weight / F.col("out_degree")).otherwise(0.0)
        )
        updates = {
            older: F.max(F.when(~is_message, newer))
            for older, newer in zip(names, history[1:])
        }
        updates["weight"] = 1 + damping * incoming_weight
        deltas = [after - before for before, after in zip(history, history[1:])]
        stat_exprs = {
            # Allow for floating-point error, which limits how far very large weights can converge.
            "largest_change": F.max(F.abs(deltas[-1]) - 1e-12 * weight),
            "total_change": F.sum(F.abs(deltas[-1])),
            "total_weight": F.sum(weight),
            "products": F.array(*(F.sum(a * b) for a in deltas for b in deltas)),
        }

        state = self.nodes
        initial_weight = F.lit(1.0)
        change_threshold = math.inf
        while True:
            initial_state = state.withColumns(
                dict.fromkeys(names, F.lit(0.0)) | {"weight": initial_weight}
            )
            previous_state = state
            state = self._propagate(initial_state, updates, steps_per_pass)
            if previous_state is not self.nodes:
                release(previous_state)
            stats = state.agg(*alias_columns(stat_exprs)).first()
            if stats.total_weight is None or stats.largest_change <= tolerance:
                return state.select(
                    "node", (weight / (stats.total_weight or 1.0)).alias("score")
                )
            if stats.total_change <= change_threshold:
                coeffs = _extrapolation_weights(
                    np.reshape(stats.products, (steps_per_pass, -1))
                )
                initial_weight = sum(
                    values * coeff for values, coeff in zip(history[1:], coeffs)
                )
                change_threshold = stats.total_change * damping**steps_per_pass
            else:
                initial_weight, change_threshold = weight, -1

    def depths_from(self, start_nodes: DataFrame, steps_per_pass: int = 5) -> DataFrame:
        """Return the shortest-path `depth` of every node reachable from any of `start_nodes`.

        A node propagates its depth whenever it decreases. A search that has not converged after a
        few passes is traversing long chains, so it also uses pointer jumping. Jumps follow real
        paths, so they speed up convergence without changing the result.
        """
        depth, hop = F.col("depth"), F.col("hop")
        updates = {
            "depth": F.min(depth + F.least(hop, F.lit(1))),
            "passed_on": F.min(F.when(hop == 0, depth)),
        }
        visited = start_nodes.selectExpr(
            "node", "0 AS depth", "CAST(NULL AS int) AS passed_on"
        )
        jump_tables = iter(())
        for pass_index in itertools.count():
            frontier = visited.where(~depth.eqNullSafe(F.col("passed_on")))
            if frontier.isEmpty():
                return visited.drop("passed_on")
            if pass_index == _ITERATIONS_BEFORE_EXTRAPOLATION:
                jump_tables = self._leaps(avoiding=visited)
            previous = visited
            explored = self._propagate(frontier, updates, steps_per_pass)
            candidates = previous.union(explored)
            if (jumps := next(jump_tables, None)) is not None:
                jump_depths = candidates.join(jumps, "node").select(
                    "landing", depth + F.col("length")
                )
                candidates = candidates.unionByName(
                    jump_depths.toDF("node", "depth"), allowMissingColumns=True
                )
            visited = stage(
                candidates.groupBy("node").min(*updates).toDF("node", *updates)
            )
            release(previous, explored)

    def estimate_reach(self, steps: int, precision: int = 11) -> DataFrame:
        """Estimate each node's `reach`: the number of nodes within `steps` hops, including itself.

        Each node holds a HyperLogLog sketch of 2**precision registers and propagates it to its
        predecessors (Boldi, Rosa and Vigna, "HyperANF", 2011). Paths are never enumerated.
        """
        reversed_edges = self.links.select("target", "source").toDF("source", "target")
        initial_sketch = F.hll_sketch_agg(F.xxhash64("node"), precision).alias("seen")
        sketches = Graph(self.nodes, reversed_edges, self.chunk_size)._propagate(
            self.nodes.groupBy("node").agg(initial_sketch),
            {"seen": F.hll_union_agg("seen")},
            steps,
        )
        return sketches.select("node", F.hll_sketch_estimate("seen").alias("reach"))

    def _leaps(self, avoiding: DataFrame) -> Iterator[DataFrame]:
        """Yield jump tables mapping each node to its `landing` node after 1, 2, 4, ... hops.

        Jumps follow one outgoing edge per node and exclude edges into the nodes in `avoiding`.
        """
        excluded_targets = avoiding.select(F.col("node").alias("target"))
        jumps = (
            adaptive_lookup(
                self.links, excluded_targets, ["target"], ["source"], "left_anti"
            )
            .groupBy(F.col("source").alias("node"))
            .agg(F.min("target").alias("landing"))
        )
        for power in range(self.nodes.count().bit_length()):
            jumps = stage(jumps)
            yield jumps.withColumn("length", F.lit(2**power))
            first = jumps.toDF("node", "halfway")
            second = jumps.toDF("halfway", "landing")
            jumps = adaptive_lookup(first, second, ["halfway"], ["node"], "inner").drop(
                "halfway"
            )

    @cached_property
    def _loop_session(self) -> SparkSession:
        """A session configured to run each pass as a single job that shuffles the edges once.

        Adaptive query execution is disabled. It would re-plan after every step for no benefit,
        since sizes are known and high-degree nodes are already split.
        """
        spark = self.links.sparkSession
        num_tasks = 1 + (self.nodes.count() + self.links.count()) // _MIN_ROWS_PER_TASK
        broadcast_threshold_key = "spark.sql.autoBroadcastJoinThreshold"
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.enabled", False)
        session.conf.set(
            "spark.sql.shuffle.partitions",
            min(num_tasks, get_shuffle_partitions(self.links)),
        )
        session.conf.set(
            broadcast_threshold_key, spark.conf.get(broadcast_threshold_key)
        )
        return session

    @cached_property
    def _hubs(self) -> DataFrame | None:
        """The nodes whose out-degree exceeds `chunk_size`, or None if there are none."""
        hubs = (
            self.links.groupBy(F.col("source").alias("node"))
            .agg(F.count("*").alias("hub_degree"))
            .where(F.col("hub_degree") > self.chunk_size)
            .withColumn("chunks", F.ceil(F.col("hub_degree") / self.chunk_size))
        )
        return None if hubs.isEmpty() else stage(hubs, self._loop_session)

    @cached_property
    def _chunks(self) -> DataFrame:
        """One adjacency list (`targets`) per node and chunk, with the node's total `out_degree`."""
        edges = self.links.withColumnRenamed("source", "node")
        if self._hubs is None:
            chunked_edges = edges.withColumns(
                {"chunk": F.lit(0), "hub_degree": F.lit(None)}
            )
        else:
            chunk = F.coalesce(F.pmod(F.xxhash64("target"), "chunks"), F.lit(0))
            chunked_edges = adaptive_lookup(
                edges, self._hubs, ["node"], ["target"]
            ).withColumn("chunk", chunk)
        chunks = (
            chunked_edges.groupBy("node", "chunk", "hub_degree")
            .agg(F.collect_list("target").alias("targets"))
            .withColumn("out_degree", F.coalesce("hub_degree", F.size("targets")))
        )
        return stage(chunks.drop("hub_degree"), self._loop_session)

    def _propagate(
        self, state: DataFrame, updates: dict[str, Column], steps: int
    ) -> DataFrame:
        """Run `steps` rounds of message passing, sending each node's state along its edges.

        `updates` aggregate over the node's own row (`hop` = 0) and its incoming messages, each of
        which carries the sender's `out_degree`.
        """
        chunk_ids = F.explode(F.sequence(F.lit(0), F.coalesce("chunks", F.lit(1)) - 1))
        recipients = F.concat(F.array("node"), F.coalesce("targets", F.array()))
        message_cols = [
            *map(F.col, (*updates, "out_degree")),
            F.posexplode(recipients).alias("hop", "node"),
        ]
        aggregates = alias_columns(updates)
        for _ in range(steps):
            if self._hubs is None:
                messages = self._chunks.join(state, "node", "right").select(
                    *message_cols
                )
            else:
                replicated = state.join(self._hubs, "node", "left").withColumn(
                    "chunk", chunk_ids
                )
                joined = self._chunks.join(replicated, ["node", "chunk"], "right")
                messages = joined.select("chunk", *message_cols).where(
                    "hop > 0 OR chunk = 0"
                )
            state = messages.groupBy("node").agg(*aggregates)
        return stage(state, self.links.sparkSession)


def _extrapolation_weights(gram_matrix: np.ndarray) -> list[float]:
    """Compute reduced-rank extrapolation coefficients from the Gram matrix of a set of vectors.

    The coefficients sum to one and minimise the norm of the vectors' linear combination. A small
    ridge term keeps the system solvable when the vectors are nearly collinear.
    """
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    coeffs = np.linalg.solve(cosines, 1 / norms) / norms
    return (coeffs / coeffs.sum()).tolist()


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked `node` with its `component`, identified by the component's smallest node.

    The smallest node itself is omitted. Alternates large-star and small-star steps (Kiveris et al.,
    "Connected components in MapReduce and beyond", 2014). The number of passes is logarithmic in
    the length of the longest chain, and the number of edges never grows.
    """
    node = F.col("node")
    neighbour = F.col("other")
    min_neighbour = F.col("least")

    def with_min_neighbour(pairs: DataFrame) -> DataFrame:
        return with_group_aggregates(
            pairs, ["node"], ["other"], F.min, {"least": neighbour}
        )

    def canonicalize_edges(pairs: DataFrame) -> DataFrame:
        ordered = pairs.where(node != neighbour).select(
            F.greatest(node, neighbour), F.least(node, neighbour)
        )
        return stage(ordered.toDF("node", "other").distinct())

    def add_reverse_edges(pairs: DataFrame) -> DataFrame:
        reversed_edge = named_struct(node=neighbour, other=node)
        return pairs.select(F.inline(F.array(F.struct(node, neighbour), reversed_edge)))

    def is_star_forest(pairs: DataFrame) -> bool:
        violates_star = (F.count("*") > 1) & (F.min(neighbour) < node)
        return (
            add_reverse_edges(pairs)
            .groupBy(node)
            .agg(violates_star.alias("it"))
            .where("it")
            .isEmpty()
        )

    edges = canonicalize_edges(links.select("source", "target").toDF("node", "other"))
    while not is_star_forest(edges):
        larger_neighbours = with_min_neighbour(add_reverse_edges(edges)).where(
            neighbour > node
        )
        large_star = checkpoint(
            larger_neighbours.select(neighbour, F.least(min_neighbour, node)).toDF(
                "node", "other"
            )
        )
        child = F.when(neighbour == min_neighbour, node).otherwise(neighbour)
        release(edges)
        edges = canonicalize_edges(
            with_min_neighbour(large_star)
            .select(child, min_neighbour)
            .toDF("node", "other")
        )
        release(large_star)
    return edges.toDF("node", "component")
