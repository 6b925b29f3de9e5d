"""Exact BM25 search for a set of queries, scoring each distinct bag of words once.

A document's scores depend only on its query term frequencies (its *bag*) and its length norm ``m``. Documents with
the same bag and norm form a *bag group*, whether or not their texts are identical. Groups are keyed by a hash and
verified against the bags themselves. Each group is scored once, and the top groups are exploded into their member
documents in ascending id order. Texts are read once and never shuffled.

Scores are integers, so they don't depend on summation order. With N documents that have at least one term, L terms in
the corpus, and n in the document:

    m     = 100 - b + (b * n * N) div L
    score = sum over the query's terms of floor(1000 * ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + k1 * m))

The BM25 parameter ``b`` is expressed in hundredths, and ``k1`` in tenths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    call_function,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    flatten,
    lit,
    octet_length,
    regexp_extract_all,
    row_number,
    sort_array,
    xxhash64,
)

from foreshock.llm.exact_duplicates import normalise_text
from foreshock.llm.tasks import utf8_bytes
from foreshock.llm.term_bags import QueryBlock, top_k_per_query, unpack_bags
from foreshock.operators.joins import union_all
from foreshock.operators.ordering import running_sorted, total
from foreshock.sources.workspace import materialize

TOP_K = 50
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Queries are sent to tasks in blocks of this many bytes of terms, or roughly 20,000 benchmark questions.
BLOCK_BYTES = 8 * 2**20
QUERY_OVERHEAD_BYTES = 128

BAG_GROUP_KEYS = ["digest", "m", "bag"]


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters for term frequency saturation (``k1``) and document length normalization (``b``)."""

    k1_tenths: int = 20
    b_percent: int = 50

    def length_norm(self, n_documents: int, n_terms: int) -> Column:
        """Return ``m`` for a document of ``n`` terms. Uses decimals to avoid 64-bit overflow on a large corpus."""
        numerator = col("n").cast("decimal(19, 0)") * (self.b_percent * n_documents)
        return (
            100 - self.b_percent + call_function("div", numerator, lit(max(n_terms, 1)))
        )

    @staticmethod
    def weights(n_documents: int, doc_freqs: np.ndarray) -> np.ndarray:
        ratios = (
            (2 * n_documents + 2) / (2 * doc_freq + 1)
            for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def saturation(self, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
        return 10**9 * tf // (1000 * tf + self.k1_tenths * m)


def search(
    documents: DataFrame,
    queries: DataFrame,
    top_k: int = TOP_K,
    bm25: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``top_k`` documents for each query's ``text`` as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with only A to Z lowercased. Only positive scores
    are returned, and ties are broken by ascending ``doc_id``. The documents are scanned once per ``block_bytes`` of
    the queries' distinct terms; the block size does not affect the results.

    A null or empty document or query has no terms. Texts are never truncated. Duplicate documents are counted and
    returned once per occurrence. Documents with a null id count toward corpus statistics but are not returned. Rows
    with the same ``item_id``, including null, are merged into one query. Extra columns are ignored. If either input is
    empty, so is the result.
    """
    if top_k < 1:
        raise ValueError(f"top must be 1 or more, got {top_k}")
    return union_all(
        *[
            _search_block(documents, block, queries, top_k, bm25)
            for block in _iter_query_blocks(queries, block_bytes)
        ]
    )


def group_identical_bags(bags: DataFrame, top_k: int) -> DataFrame:
    """Group ``bags`` (``m``, ``bag``, sorted ``members``) by norm and bag, keeping the ``top_k`` smallest ids of each.

    Members of a group always tie, so only these ids can appear in the results. They are all contained in the ``top_k``
    member arrays with the smallest first id.
    """
    valid_bags = bags.withColumn("members", array_compact("members")).filter(
        "size(members) > 0 AND length(bag) > 0"
    )
    hashed = valid_bags.withColumn("digest", xxhash64("m", "bag")).select(
        *BAG_GROUP_KEYS, "members"
    )
    members = F.slice(sort_array(flatten(collect_list("members"))), 1, top_k).alias(
        "members"
    )
    return (
        _top_n_per_group(hashed, BAG_GROUP_KEYS, top_k, col("members")[0])
        .groupBy(*BAG_GROUP_KEYS)
        .agg(members)
    )


def _iter_query_blocks(queries: DataFrame, block_bytes: int) -> Iterator[QueryBlock]:
    """Yield the queries in blocks. A block exceeds ``block_bytes`` by at most the size of its last query.

    Each query's terms are deduplicated before it is collected, so long texts and repeated rows don't inflate it.
    """
    terms = array_distinct(
        regexp_extract_all(normalise_text("text"), lit(TERM_PATTERN), 0)
    )
    query_terms = queries.select("item_id", explode(terms).alias("term"))
    merged_queries = query_terms.groupBy("item_id").agg(
        array_join(collect_set("term"), " ").alias("text")
    )
    with_sizes = merged_queries.withColumns(
        {"bytes": octet_length("text") + QUERY_OVERHEAD_BYTES, "all": lit(0)}
    )
    with_offsets = running_sorted(
        with_sizes, ["all"], ["item_id"], before=total("bytes").before()
    )
    blocks = materialize(
        with_offsets.selectExpr(
            "item_id", "binary(text) AS text", f"before div {block_bytes} AS block"
        )
    )
    for block_id in sorted(blocks.agg(collect_set("block")).first()[0]) or [0]:
        block = blocks.filter(col("block") == block_id).toArrow()
        yield QueryBlock(
            block["item_id"].combine_chunks(), block["text"].combine_chunks()
        )


def _search_block(
    documents: DataFrame, block: QueryBlock, queries: DataFrame, top_k: int, bm25: Bm25
) -> DataFrame:
    def build_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from block.tally(*batch.columns, top_k).to_batches()

    # Pre-aggregate duplicate texts so their bag is stored and shuffled only once per batch.
    texts = documents.select(
        col("doc_id").cast("bigint"), utf8_bytes("text").alias("text")
    )
    bags = materialize(
        texts.mapInArrow(
            build_bags, "n bigint, bag binary, documents bigint, members array<bigint>"
        )
    )
    n_documents, n_terms = (
        bags.filter("n > 0")
        .selectExpr("sum(documents)", "sum(n * documents)")
        .fillna(0)
        .first()
    )
    idf = bm25.weights(n_documents, _document_frequencies(bags, len(block.vocabulary)))

    bag_groups = group_identical_bags(
        bags.withColumn("m", bm25.length_norm(n_documents, n_terms)), top_k
    )
    scored = _score_bag_groups(
        bag_groups,
        block,
        idf,
        bm25,
        top_k,
        queries.schema["item_id"].dataType.simpleString(),
    )
    # Pruning is safe: if top_k groups outrank a group, their first members outrank all of its members.
    top_groups = _top_n_per_group(
        scored, ["item_id"], top_k, desc("score"), col("members")[0]
    )
    exploded = top_groups.select("item_id", "score", explode("members").alias("doc_id"))
    ranked = _top_n_per_group(
        exploded, ["item_id"], top_k, desc("score"), col("doc_id")
    )
    return materialize(ranked.select("item_id", "rank", "doc_id", "score"))


def _document_frequencies(bags: DataFrame, vocab_size: int) -> np.ndarray:
    """Count the documents containing each vocabulary term. Each task emits one partial count per term."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for rows, bag_indices, term_ids, _ in unpack_bags(batch["bag"]):
                np.add.at(
                    doc_counts,
                    term_ids,
                    batch["documents"][rows].to_numpy()[bag_indices],
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_counts), "holders": doc_counts[doc_counts > 0]}
        )

    partial_counts = bags.select("bag", "documents").mapInArrow(
        count_partition, "term bigint, holders bigint"
    )
    total_counts = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.zeros(vocab_size, np.int64)
    doc_freqs[total_counts["term"].to_numpy()] = total_counts["holders"].to_numpy()
    return doc_freqs


def _score_bag_groups(
    bag_groups: DataFrame,
    block: QueryBlock,
    idf: np.ndarray,
    bm25: Bm25,
    top_k: int,
    id_type: str,
) -> DataFrame:
    """Return each partition's ``top_k`` bag groups per query as ``item_id``, ``score`` and ``members``."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_score_matrices() -> Iterator[tuple[np.ndarray, pa.Array]]:
            for batch in batches:
                for rows, bag_indices, term_ids, tf in unpack_bags(batch["bag"]):
                    chunk = batch[rows]
                    term_scores = idf[term_ids] * bm25.saturation(
                        tf, chunk["m"].to_numpy()[bag_indices]
                    )
                    for scored_rows, scores in block.add_up(
                        len(chunk), bag_indices, term_ids, term_scores
                    ):
                        yield scores, chunk["members"][scored_rows]

        top_groups = top_k_per_query(iter_score_matrices(), len(block.ids), top_k)
        yield from top_groups.set_column(
            0, "item_id", block.ids.take(top_groups["query"])
        ).to_batches()

    schema = f"item_id {id_type}, score bigint, members array<bigint>"
    return bag_groups.select("m", "bag", "members").mapInArrow(score_partition, schema)


def _top_n_per_group(
    df: DataFrame, keys: list[str], n: int, *order_by: Column
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)
