"""Executor-side helpers for lexical search: count query terms in texts and accumulate scores.

A *bag* of words is serialised as (term id, term frequency) pairs of 32-bit integers, sorted by term id. Equal bags are
therefore byte-identical.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foreshock.llm.decontamination import WORD_TRANSLATION_TABLE
from foreshock.llm.tasks import slice_by_cost, iter_binary_chunks

TERM_FREQUENCY_DTYPE = np.dtype([("term", "<u4"), ("tf", "<u4")])

# Per-chunk limits: bytes of text to tokenise, and score matrix cells plus score updates to hold in memory.
TEXT_BYTES = 4 * 2**20
CELLS = 2**20


def split_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Tokenise concatenated texts, returning the terms and the index of the text each came from."""
    normalised = pa.py_buffer(data.tobytes().translate(WORD_TRANSLATION_TABLE))
    texts = pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), normalised]
    )
    trimmed = pc.ascii_trim(texts, " ")
    term_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return term_lists.flatten(), pc.list_parent_indices(term_lists).to_numpy()


class QueryBlock:
    """A batch of queries: their ``ids``, their ``vocabulary`` and an inverted index from terms to queries."""

    def __init__(self, ids: pa.Array, texts: pa.Array) -> None:
        tokenised = [
            (rows.start, *split_terms(*chunk))
            for rows, *chunk in iter_binary_chunks(texts, TEXT_BYTES)
        ]
        terms = pa.chunked_array(
            [terms for _, terms, _ in tokenised], pa.large_string()
        )
        query_indices = np.concatenate(
            [
                np.zeros(0, np.int64),
                *(start + indices for start, _, indices in tokenised),
            ]
        )
        self.ids, self.vocabulary = ids, terms.unique()
        term_ids = pc.index_in(terms, self.vocabulary).to_numpy()
        sorted_term_ids, self._askers = np.unique(
            np.stack([term_ids, query_indices]), axis=1
        )
        self._first_asker = np.searchsorted(
            sorted_term_ids, np.arange(len(self.vocabulary) + 1)
        )

    def tally(self, doc_ids: pa.Array, texts: pa.Array, k: int) -> pa.Table:
        """Group ``texts`` by length ``n`` and ``bag``, with a ``documents`` count and lowest ``k`` ids as ``members``."""
        doc_bags = pa.table(
            [doc_ids, *self._count(texts)], ["doc_id", "n", "bag"]
        ).sort_by("doc_id")
        groups = doc_bags.group_by(["n", "bag"], use_threads=False).aggregate(
            [([], "count_all"), ("doc_id", "list")]
        )
        members = pc.list_slice(groups["doc_id_list"], 0, k)
        return pa.table(
            [groups["n"], groups["bag"], groups["count_all"], members],
            ["n", "bag", "documents", "members"],
        )

    def _count(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's total term count and its bag of in-vocabulary terms."""
        lengths = np.zeros(len(texts), np.int64)
        bags = [pa.array([], pa.binary())]
        for rows, data, offsets in iter_binary_chunks(texts, TEXT_BYTES):
            (terms, text_indices), num_texts = (
                split_terms(data, offsets),
                len(offsets) - 1,
            )
            lengths[rows] = np.bincount(text_indices, minlength=num_texts)
            term_ids = pc.index_in(terms, self.vocabulary).fill_null(-1).to_numpy()
            keys, tf = np.unique(
                (text_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
            )
            pairs = np.rec.fromarrays([keys & 0xFFFFFFFF, tf], TERM_FREQUENCY_DTYPE)
            starts = (
                TERM_FREQUENCY_DTYPE.itemsize
                * np.searchsorted(keys, np.arange(num_texts + 1) << 32)
            ).astype(np.int32)
            bags.append(
                pa.Array.from_buffers(
                    pa.binary(), num_texts, [None, *map(pa.py_buffer, (starts, pairs))]
                )
            )
        return lengths, pa.concat_arrays(bags)

    def add_up(
        self,
        num_bags: int,
        bag_indices: np.ndarray,
        term_ids: np.ndarray,
        term_scores: np.ndarray,
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of bags, each with a bag-by-query matrix of ``term_scores`` summed over the query's terms."""
        starts = self._first_asker[term_ids]
        query_counts = self._first_asker[term_ids + 1] - self._first_asker[term_ids]
        bag_offsets = np.searchsorted(bag_indices, np.arange(num_bags + 1))
        update_offsets = np.concatenate([[0], query_counts.cumsum()])
        for rows in slice_by_cost(
            update_offsets[bag_offsets] + len(self.ids) * np.arange(num_bags + 1), CELLS
        ):
            entries = slice(bag_offsets[rows.start], bag_offsets[rows.stop])
            positions = np.arange(
                update_offsets[entries.start], update_offsets[entries.stop]
            )
            queries = self._askers[
                positions
                + np.repeat(
                    starts[entries] - update_offsets[entries], query_counts[entries]
                )
            ]
            cells = (
                np.repeat(
                    (bag_indices[entries] - rows.start) * len(self.ids),
                    query_counts[entries],
                )
                + queries
            )
            scores = np.zeros((rows.stop - rows.start, len(self.ids)), np.int64)
            np.add.at(
                scores.ravel(),
                cells,
                np.repeat(term_scores[entries], query_counts[entries]),
            )
            yield rows, scores


def unpack_bags(
    bags: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Decode ``bags`` in chunks, yielding (row slice, chunk-relative bag indices, term ids, term frequencies)."""
    for rows, data, offsets in iter_binary_chunks(bags):
        pairs, sizes = (
            data.view(TERM_FREQUENCY_DTYPE),
            np.diff(offsets) // TERM_FREQUENCY_DTYPE.itemsize,
        )
        yield rows, np.repeat(np.arange(len(sizes)), sizes), *(
            pairs[name].astype(np.int64) for name in TERM_FREQUENCY_DTYPE.names
        )


def top_k_per_query(
    batches: Iterable[tuple[np.ndarray, pa.Array]], num_queries: int, k: int
) -> pa.Table:
    """Return the top ``k`` document groups per ``query`` by positive ``score``, breaking ties by first member id.

    Each batch is a group-by-query score matrix and the ``members`` of those groups. Scores below a query's current
    k-th best are pruned.
    """
    schema = pa.schema(
        {"query": pa.int64(), "score": pa.int64(), "members": pa.list_(pa.int64())}
    )
    candidates = [schema.empty_table()]
    num_pending = 0
    thresholds = np.ones(num_queries, np.int64)
    for scores, members in batches:
        groups, queries = np.nonzero(scores >= thresholds)
        candidates.append(
            pa.table(
                [queries, scores[groups, queries], members.take(groups)], schema=schema
            )
        )
        if (num_pending := num_pending + len(queries)) >= k * num_queries:
            top_k, ranks = _select_top_k(pa.concat_tables(candidates), k)
            kth_best = top_k.filter(ranks == k - 1)
            thresholds[kth_best["query"].to_numpy()] = kth_best["score"].to_numpy()
            candidates, num_pending = [top_k], 0
    return _select_top_k(pa.concat_tables(candidates), k)[0]


def _select_top_k(candidates: pa.Table, k: int) -> tuple[pa.Table, np.ndarray]:
    queries = candidates["query"].to_numpy()
    scores = candidates["score"].to_numpy()
    order = np.lexsort(
        (pc.list_element(candidates["members"], 0).to_numpy(), -scores, queries)
    )
    ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
    return candidates.take(order[ranks < k]), ranks[ranks < k]
