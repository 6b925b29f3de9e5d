"""A variable-order context tree per series, pruned to the contexts with enough support in training.

A *context* is the last few load levels, newest first, so its parent is the same context without its last element.
A context's support never exceeds its parent's. Training therefore grows the tree from the root and follows a history
only while it stays in the tree, and forecasting can find the longest matching context by binary search.

The tree grows deep where a series' load is regular and stays shallow where it is noisy. With ``n`` readings, each
tree level has at most ``n / min_support`` contexts.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    first,
    get,
    lit,
    log2,
    octet_length,
    posexplode,
    reverse,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from foreshock.functions.encoding import PERCENT_ENCODER, ScalarEncoder
from foreshock.functions.numeric import coalesce_zero
from foreshock.operators.joins import LookupTable, union_all
from foreshock.operators.ordering import OverlappingBlocks, running, tally
from foreshock.operators.readings import RECORDING_KEYS, cpu_buckets
from foreshock.sources.storage import SnapshotTable
from foreshock.sources.workspace import materialize

MAX_ORDER = 8
MIN_SUPPORT = 5

# A reading raises an alarm if its probability is below 2 ** -SURPRISE_THRESHOLD_BITS.
SURPRISE_THRESHOLD_BITS = 14.0

# Number of tree levels counted in the first pass. Each later pass counts twice as many as the previous one.
INITIAL_LEVELS = 3

NODE_KEYS = ["series_id", "context"]
NODES_SCHEMA = "series_id string, context array<int>, support bigint, successors array<struct<bucket: int, count: bigint>>"
MATCH_TYPE = "struct<order: int, support: bigint, bucket: int, count: bigint>"


@dataclass(frozen=True)
class ContextTree:
    """The retained contexts, each with its ``successors`` (most frequent first) and their total count, ``support``."""

    nodes: DataFrame
    encoder: ScalarEncoder = PERCENT_ENCODER

    @cached_property
    def _measured(self) -> LookupTable:
        return LookupTable(
            self.nodes,
            _estimate_node_bytes() + 32 * size("successors"),
            depth=F.max(size("context")),
        )

    @property
    def depth(self) -> int:
        """The order of the longest context in the tree."""
        return self._measured.figures["depth"] or 0

    @classmethod
    def fit(
        cls,
        readings: DataFrame,
        max_order: int = MAX_ORDER,
        min_support: int = MIN_SUPPORT,
        encoder: ScalarEncoder = PERCENT_ENCODER,
    ) -> ContextTree:
        """Fit a tree of the contexts up to ``max_order`` that meet ``min_support``. The root is always retained."""
        if max_order < 0:
            raise ValueError(f"max_order must not be negative, got {max_order}")
        prior_history = F.slice("history", 2, max_order).alias("history")
        paths = (
            _build_histories(readings, max_order + 1, encoder)
            .groupBy("series_id", prior_history, "bucket")
            .count()
        )
        levels, first_order = [], 0
        while True:
            paths = materialize(paths)
            last_order = min(2 * first_order + INITIAL_LEVELS - 1, max_order)
            frequent_nodes = _count(paths, first_order, last_order).filter(
                f"support >= {min_support} OR size(context) = 0"
            )
            levels.append(materialize(frequent_nodes))
            if last_order == max_order:
                break
            frontier = LookupTable(
                levels[-1].filter(size("context") == last_order).select(*NODE_KEYS),
                _estimate_node_bytes(),
            )
            if not frontier.count:
                break
            paths = frontier.join_to(
                paths.withColumn("context", F.slice("history", 1, last_order)),
                NODE_KEYS,
                ["history"],
                "semi",
            )
            first_order = last_order + 1
        return cls(union_all(*levels), encoder)

    def save(self, store_dir: str) -> None:
        """Save the tree together with the encoder settings, replacing any previously saved model."""
        SnapshotTable(self.nodes.sparkSession, store_dir, NODES_SCHEMA).write(
            self.nodes, encoder=asdict(self.encoder)
        )

    @classmethod
    def load(cls, spark: SparkSession, store_dir: str) -> ContextTree:
        store = SnapshotTable(spark, store_dir, NODES_SCHEMA)
        if (latest_commit := store.last_before(None)) is None:
            raise FileNotFoundError(f"No model has been saved in {store_dir}")
        return cls(
            store.read_commits(latest_commit),
            ScalarEncoder(**store.notes(latest_commit)["encoder"]),
        )

    def forecast(self, readings: DataFrame) -> DataFrame:
        """For each reading, predict the most frequent successor of the longest matching context that ends with it.

        A series without a tree gets order and support 0, and a null forecast.
        """
        top_successor = col("successors")[0]
        summary = struct(
            size("context"), "support", top_successor["bucket"], top_successor["count"]
        ).cast(MATCH_TYPE)
        tree = LookupTable(
            self.nodes.select(*NODE_KEYS, summary.alias("node")),
            _estimate_node_bytes(),
            depth=F.max("node.order"),
        )
        depth = tree.figures["depth"] or 0

        matches = _build_histories(readings, max(depth, 1), self.encoder).withColumn(
            "found", lit(None).cast(MATCH_TYPE)
        )
        for stride in (2**power for power in reversed(range((depth + 1).bit_length()))):
            candidates = matches.withColumn(
                "context",
                F.slice("history", 1, coalesce("found.order", lit(-1)) + stride),
            )
            # A salted join scans its input twice, so materialize it first.
            joined = tree.join_to(
                candidates if tree.is_small else materialize(candidates),
                NODE_KEYS,
                ["reading_id"],
            )
            matches = joined.withColumn("found", coalesce("node", "found")).drop(
                "node", "context"
            )
        return matches.select(
            "reading_id",
            "series_id",
            coalesce_zero("found.order").alias("context_order"),
            coalesce_zero("found.support").alias("support"),
            col("found.bucket").alias("forecast_bucket"),
            (col("found.count") / col("found.support")).alias("confidence"),
        )

    def chances(self, readings: DataFrame) -> DataFrame:
        """Return the probability of each reading's ``bucket`` given each matching context before it, as ``chances``.

        The array lists the shortest context first. Each context interpolates its counts with its parent's probability,
        weighting the counts less the more distinct successors it has (Witten and Bell, 1991). The root interpolates
        with a uniform distribution over all buckets, so no probability is 0 and each context's probabilities sum to 1.
        Readings of a series without a tree are dropped.
        """
        return self._blend(_number_readings(readings, self.encoder)).drop("phase", "r")

    def _blend(self, numbered: DataFrame) -> DataFrame:
        tree = self._measured
        histories = _with_history(numbered, self.depth + 1)
        orders = histories.withColumn(
            "order", explode(sequence(lit(0), size("history") - 1))
        )
        candidates = orders.withColumn("context", F.slice("history", 2, "order")).drop(
            "history"
        )
        matches = tree.join_to(
            candidates if tree.is_small else materialize(candidates),
            NODE_KEYS,
            ["reading_id"],
            "inner",
        )

        count = coalesce_zero(
            get(
                F.filter(
                    "successors", lambda successor: successor["bucket"] == col("bucket")
                ),
                0,
            )["count"]
        )
        node_stats = struct(
            "order", count.alias("count"), "support", size("successors").alias("kinds")
        )
        paths = matches.groupBy(*numbered.columns).agg(
            collect_list(node_stats).alias("path")
        )

        def interpolate(acc: Column, node: Column) -> Column:
            pseudo_count = node["kinds"] * element_at(acc, -1)
            return array_append(
                acc, (node["count"] + pseudo_count) / (node["support"] + node["kinds"])
            )

        uniform_prior = lit([1 / (self.encoder.last_bucket + 1)]).cast("array<double>")
        probs = F.slice(
            aggregate(sort_array("path"), uniform_prior, interpolate), 2, size("path")
        )
        return paths.select(*numbered.columns, probs.alias("chances"))

    def score(self, readings: DataFrame) -> DataFrame:
        """Return each reading's ``probability`` given its longest matching context, and its ``surprise_bits``."""
        return self.score_numbered(_number_readings(readings, self.encoder)).drop(
            "phase", "r"
        )

    def score_numbered(self, numbered: DataFrame) -> DataFrame:
        """Like :meth:`score`, for readings that already have a ``bucket`` and row number ``r``. Keeps all columns."""
        probability = element_at("chances", -1)
        score_columns = {
            "context_order": size("chances") - 1,
            "probability": probability,
        }
        return (
            self._blend(numbered)
            .withColumns({**score_columns, "surprise_bits": -log2(probability)})
            .drop("chances")
        )

    def losses_by_order(self, readings: DataFrame) -> DataFrame:
        """Compute the mean log loss in bits per series and ``max_order``, as if the tree were truncated at that order.

        One pass covers all orders: at each order, a reading contributes its change in loss from the previous order.
        Only orders reached by some reading are listed. The lowest order with the minimum loss is flagged ``chosen``.
        """
        order_probs = self.chances(readings).select(
            "series_id", "chances", posexplode("chances").alias("max_order", "own")
        )
        parent_prob = coalesce(get("chances", col("max_order") - 1), lit(1.0))
        loss_deltas = order_probs.groupBy("series_id", "max_order").agg(
            F.count("*").alias("reached"),
            F.sum(log2(parent_prob / col("own"))).alias("change"),
        )
        series_window = Window.partitionBy("series_id")
        cumulative_window = series_window.orderBy("max_order")
        losses = loss_deltas.withColumn(
            "loss_bits",
            F.sum("change").over(cumulative_window)
            / first("reached").over(cumulative_window),
        )
        is_chosen = (
            row_number().over(
                series_window.orderBy(F.round("loss_bits", 9), "max_order")
            )
            == 1
        )
        return losses.select(
            "series_id", "max_order", "reached", "loss_bits", is_chosen.alias("chosen")
        )


def _build_histories(
    readings: DataFrame, length: int, encoder: ScalarEncoder
) -> DataFrame:
    """Return each valid reading's ``bucket`` and its ``history``: up to ``length`` buckets, from its own backwards."""
    return _with_history(_number_readings(readings, encoder), length).select(
        "reading_id", "series_id", "bucket", "history"
    )


def _number_readings(readings: DataFrame, encoder: ScalarEncoder) -> DataFrame:
    buckets = cpu_buckets(readings, encoder).select(
        "reading_id", *RECORDING_KEYS, "bucket"
    )
    return running(buckets, RECORDING_KEYS, "reading_id", r=tally()).select(
        *buckets.columns, "r"
    )


def _with_history(numbered: DataFrame, length: int) -> DataFrame:
    blocks = OverlappingBlocks(numbered, RECORDING_KEYS, before=length - 1)
    history = reverse(
        collect_list("bucket").over(blocks.window().rowsBetween(1 - length, 0))
    )
    return blocks.with_columns(history=history)


def _count(paths: DataFrame, first_order: int, last_order: int) -> DataFrame:
    """Count the successors of each context from ``first_order`` to ``last_order``.

    The size of each successor list is bounded by the encoder's number of buckets.
    """
    orders = paths.withColumn(
        "order", explode(sequence(lit(first_order), lit(last_order)))
    ).filter("order <= size(history)")
    contexts = orders.withColumn("context", F.slice("history", 1, "order"))
    successor_counts = contexts.groupBy(*NODE_KEYS, "bucket").agg(
        F.sum("count").alias("count")
    )
    ranked = sort_array(
        collect_list(
            struct(-col("count"), struct("bucket", "count").alias("successor"))
        )
    )
    return successor_counts.groupBy(*NODE_KEYS).agg(
        F.sum("count").alias("support"), ranked["successor"].alias("successors")
    )


def _estimate_node_bytes() -> Column:
    return 96 + octet_length("series_id") + 4 * size("context")
