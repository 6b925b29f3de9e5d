"""Resample whole documents to target source weights using pivotal sampling (Deville and Tillé, 1998).

Upsampling a source by 1.4 includes each document once, plus a second time with probability 0.4. Sampling the extra
copies independently would miss the target by a random amount. Instead, pairs of documents with fractional inclusion
probabilities randomly exchange mass, measured in words, until one probability reaches 0 or 1. This preserves each
document's expected copy count and the total word count, and leaves at most one fractional document per source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from foreshock.llm.frames import document_key, pack_rows
from foreshock.operators.joins import LookupTable, lookup, union_all
from foreshock.operators.ordering import running_sorted, tally
from foreshock.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
LEAF_DOCUMENTS = 2**10
FAN_IN = 2**10


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .selectExpr("source", "0 AS everything", "source IS NULL AS unnamed")
    )
    ranked = running_sorted(
        sources, ["everything"], ["unnamed", "source"], rank=tally()
    )
    weights = array(*[lit(float(weight)) for weight in cycle])
    return ranked.select(
        "source", weights[((col("rank") - 1) % len(cycle)).cast("int")].alias("weight")
    )


class Mixture:
    """Compute copy counts for ``documents`` (``doc_id``, ``text``, ``source``) from ``weights`` per ``source``.

    Sizes are word counts. A budget of ``volume`` times the corpus size is split across sources by weight. Each source's
    target is capped at ``max_copies`` times its size, and the excess is redistributed to the others by weight. A
    source's sampled size differs from its target by at most half of one of its documents.

    Each source's documents are hash-partitioned into leaves of about ``leaf_documents``. A leaf resolves all but at
    most one document, which moves up a reduction tree that merges ``fan_in`` nodes per level. The copy count left at
    the root is rounded to the nearest integer. The tree and all random draws depend only on the data and ``seed``, so
    results are deterministic regardless of input partitioning.

    A null or empty text has size 0 and is never sampled. Texts are never split or truncated. Null sources and null ids
    are treated as ordinary values. Sources without a positive weight are excluded, and multiple weights for a source
    are summed. Rows with the same id, text and source are rounded as one document and get identical results. Empty
    input produces empty output.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        volume: float = 1.0,
        max_copies: int = MAX_COPIES,
        seed: int = 0,
        leaf_documents: int = LEAF_DOCUMENTS,
        fan_in: int = FAN_IN,
    ) -> None:
        if fan_in < 2:
            raise ValueError("fan_in must be 2 or more")
        word_count = (
            coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
            .cast("bigint")
            .alias("size")
        )
        self._documents = documents
        self._sized = materialize(
            documents.select(
                _document_source_key().alias("key"), _source_join_key(), word_count
            )
        )
        self._units = materialize(
            self._sized.groupBy("key", "origin", "size").agg(count("*").alias("weight"))
        )
        targets = LookupTable(
            _compute_source_targets(
                self._units, weights, volume, max_copies
            ).withColumn("leaves", ceil(col("units") / leaf_documents)),
            row_bytes=128 + coalesce(octet_length("origin.source"), lit(0)),
            leaves=F.max("leaves"),
        )
        units_with_targets = targets.join_to(self._units, ["origin"], ["key"])
        self._decisions = _round_copy_counts(
            units_with_targets, targets.figures["leaves"] or 1, seed, fan_in
        )

    def plan(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` per row."""
        return self._decided(self._sized).selectExpr(
            "key.doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            "copies",
            "copies * size AS taken",
        )

    def documents(self) -> DataFrame:
        """Return the resampled corpus, with each row repeated by its copy count and all columns preserved."""
        with_copies = self._decided(
            pack_rows(self._documents, key=_document_source_key())
        )
        return with_copies.select(
            "row", explode(array_repeat(lit(True), "copies"))
        ).select("row.*")

    def _decided(self, df: DataFrame) -> DataFrame:
        with_part_id = df.withColumn("part", spark_partition_id())
        return lookup(
            with_part_id,
            self._decisions,
            ["key"],
            ["part"],
            self._units.select("key", "weight"),
            "inner",
        )


def _document_source_key() -> Column:
    return document_key().withField("source", xxhash64("source"))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``source_size``, number of ``units``, ``target`` size and sampling ``rate``."""
    sizes = units.groupBy("origin").agg(
        F.sum(col("size") * col("weight")).alias("source_size"),
        count("*").alias("units"),
    )
    shares = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").cast("double").alias("share"))
    )
    sources = materialize(sizes.join(shares, "origin", "left").fillna(0.0, ["share"]))
    share = col("share")
    cap = (max_copies * col("source_size")).cast("double")

    # Water-filling allocation: the level is words per unit of weight, and each capped source raises it for the others.
    level, next_level = -1.0, 0.0
    while next_level is not None and next_level > level:
        level = next_level
        is_capped = cap <= next_level * share
        remaining_budget = volume * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, share)))
        ).first()[0]
    targets = sources.withColumn("target", least(cap, level * share))
    return targets.withColumn(
        "rate", coalesce(try_divide("target", "source_size"), lit(0.0))
    )


def _round_copy_counts(
    units: DataFrame, tree_width: int, seed: int, fan_in: int
) -> DataFrame:
    """Compute integer ``copies`` per key, processing the reduction tree level by level."""

    def round_node(node: pa.Table) -> pa.Table:
        node = node.sort_by("order")
        probs = pivot(
            node["chance"].to_pylist(),
            node["mass"].to_pylist(),
            node["draw"].to_pylist(),
        )
        return node.set_column(
            node.column_names.index("chance"), "chance", pa.array(probs, pa.float64())
        )

    pending = units.select(
        "key",
        "origin",
        "source_size",
        "target",
        expr("if(size = 0, 0, floor(rate))").alias("sure"),
        expr("if(size = 0, 0, rate - floor(rate))").alias("chance"),
        (col("size") * col("weight")).alias("mass"),
        xxhash64(lit(seed), "key").alias("order"),
        pmod(xxhash64(lit(seed), lit("leaf"), "key"), col("leaves")).alias("node"),
    )
    is_fractional = expr("chance > 0 AND chance < 1")
    resolved = []
    while tree_width:
        draw = shiftrightunsigned(xxhash64("order", lit(len(resolved))), 11) / 2.0**53
        with_draws = pending.withColumn("draw", draw)
        level = materialize(
            with_draws.groupBy("origin", "node").applyInArrow(
                round_node, with_draws.schema
            )
        )
        resolved.append(level.filter(~is_fractional))
        pending = level.filter(is_fractional).withColumn(
            "node", expr(f"node div {fan_in}")
        )
        tree_width = math.ceil(tree_width / fan_in) if tree_width > 1 else 0
    return union_all(*resolved, pending).selectExpr(
        "key", "source_size", "target", "int(sure + round(chance)) AS copies"
    )


def pivot(
    probs: Sequence[float], masses: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one of ``probs`` to 0 or 1, preserving each expected value and the total mass."""
    probs, carry = list(probs), None
    for current in [index for index, prob in enumerate(probs) if 0 < prob < 1]:
        if carry is not None:
            to_carry = min(
                (1 - probs[carry]) * masses[carry], probs[current] * masses[current]
            )
            to_current = min(
                (1 - probs[current]) * masses[current], probs[carry] * masses[carry]
            )
            dst, src = (
                (carry, current)
                if draws[current] * (to_carry + to_current) < to_current
                else (current, carry)
            )
            pair_mass = probs[dst] * masses[dst] + probs[src] * masses[src]
            probs[dst] = min(pair_mass / masses[dst], 1.0)
            probs[src] = max((pair_mass - masses[dst]) / masses[src], 0.0)
        carry = next(
            (
                index
                for index in (current, carry)
                if index is not None and 0 < probs[index] < 1
            ),
            None,
        )
    return probs
