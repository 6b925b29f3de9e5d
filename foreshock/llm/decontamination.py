"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each *window* of consecutive words contains several k-grams, and the one with the minimum hash is the window's
*fingerprint*. Adjacent windows usually select the same k-gram, so a text has far fewer fingerprints than words. The
selection depends only on the window's contents, so two texts that share a window also share its fingerprint. Joining
on fingerprints and extending the matches therefore finds every shared span that is at least one window long.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest

from foreshock.llm.frames import document_key, pack_rows
from foreshock.llm.tasks import apply_per_row, utf8_bytes
from foreshock.operators.joins import LookupTable
from foreshock.operators.ordering import up_to
from foreshock.sources.workspace import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 5

# The broadcast bitmap of benchmark fingerprints is capped at 32 MB. A denser bitmap only passes more false positives.
BITMAP_BITS_PER_FINGERPRINT = 1024
MAX_BITMAP_BITS = 2**28

FINGERPRINTS_SCHEMA = (
    "array<struct<hash: bigint, width: int, offset: int, context: array<binary>>>"
)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def split_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_TRANSLATION_TABLE).split()


def winnow(
    words: list[bytes],
    widths: Sequence[int],
    gram_words: int,
    bitmap: np.ndarray | None = None,
) -> list[tuple]:
    """Compute fingerprints for each window size in ``widths``, optionally prefiltered by ``bitmap``.

    Each fingerprint includes its ``context``: the words of the windows that selected it, starting at ``offset``.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    fingerprints = []
    for width in (width for width in widths if 0 < width <= len(words)):
        gram_length = min(gram_words, width)
        gram_hashes = word_hashes
        for length in range(1, gram_length):
            gram_hashes = gram_hashes[:-1] * HASH_MULTIPLIER + word_hashes[length:]
        min_indices = sliding_window_view(gram_hashes, width - gram_length + 1).argmin(
            axis=1
        )
        min_indices += np.arange(len(min_indices))
        run_bounds = np.flatnonzero(
            np.concatenate([[True], min_indices[1:] != min_indices[:-1], [True]])
        )
        min_hashes = gram_hashes[min_indices[run_bounds[:-1]]].view(np.int64)
        candidate_indices = (
            range(len(min_hashes))
            if bitmap is None
            else np.flatnonzero(_bitmap_contains(bitmap, min_hashes))
        )
        fingerprints += [
            (
                min_hashes[i],
                width,
                run_bounds[i],
                words[run_bounds[i] : run_bounds[i + 1] + width - 1],
            )
            for i in candidate_indices
        ]
    return fingerprints


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return one row per document describing its overlap with ``benchmark`` (``item_id``, ``text``).

    Columns: ``doc_id``, ``key``, ``n_words``, ``n_hit`` (number of words covered by a matching benchmark window),
    ``spans`` (maximal runs of those words, zero-based, ``end`` exclusive), ``item_ids`` (sorted) and
    ``contaminated``. An item shorter than ``window_words`` is treated as one window. Words are compared exactly,
    ignoring ASCII case, so neither ``gram_words`` nor hash collisions affect the result.

    Null or empty texts in either input have no words. Texts are never truncated. Ties for the minimum hash go to the
    leftmost k-gram. Duplicate documents get identical results, and duplicate items count once. An item with a null id
    still matches but is omitted from ``item_ids``. An empty benchmark flags nothing, and empty ``documents`` produces
    empty output.
    """
    scanned, findings = _scan_documents(documents, benchmark, window_words, gram_words)
    return findings.join_to(
        scanned.select("key", "n_words"), ["key"], ["key"]
    ).selectExpr(
        "key.doc_id",
        "key",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
        "n_hit IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags, preserving all columns."""
    contaminated = LookupTable(
        _scan_documents(documents, benchmark, window_words, gram_words)[1].rows.select(
            "key"
        )
    )
    return contaminated.join_to(
        pack_rows(documents, key=document_key()), ["key"], ["key"], "anti"
    ).select("row.*")


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, LookupTable]:
    """Scan the texts once, returning one row per document and a lookup table of findings for contaminated ones."""

    def scan_item(text: bytes) -> list[tuple]:
        words = split_words(text)
        return winnow(words, [min(window_words, len(words))], gram_words)

    benchmark_fingerprints = LookupTable(
        benchmark.select(
            "item_id",
            inline(apply_per_row(scan_item, FINGERPRINTS_SCHEMA, utf8_bytes("text"))),
        ),
        widths=collect_set("width"),
    )
    widths = benchmark_fingerprints.figures["widths"]
    bitmap = documents.sparkSession.sparkContext.broadcast(
        _build_bitmap(benchmark_fingerprints)
    )

    def scan_document(text: bytes) -> tuple:
        words = split_words(text)
        return len(words), winnow(words, widths, gram_words, bitmap.value)

    scan = apply_per_row(
        scan_document,
        f"n_words bigint, fingerprints {FINGERPRINTS_SCHEMA}",
        utf8_bytes("text"),
    )
    scanned = materialize(
        documents.select(document_key().alias("key"), scan.alias("scan")).select(
            "key", "scan.*"
        )
    )

    document_fingerprints = scanned.select("key", inline("fingerprints")).distinct()
    hash_matches = LookupTable(
        benchmark_fingerprints.rows.select("hash").distinct(), row_bytes=16
    ).join_to(document_fingerprints, ["hash"], ["key"], "semi")
    window_bytes = aggregate(
        "words", lit(64), lambda size, word: size + 16 + octet_length(word)
    )
    item_windows = LookupTable(
        _expand_to_windows(benchmark_fingerprints.rows)
        .select("hash", "words", "item_id")
        .distinct(),
        window_bytes,
    )
    matched_windows = item_windows.join_to(
        _expand_to_windows(hash_matches), ["hash", "words"], ["key"], "inner"
    )
    return scanned, LookupTable(
        _merge_spans(matched_windows), 128 + 32 * (F.size("spans") + F.size("item_ids"))
    )


def _build_bitmap(fingerprints: LookupTable) -> np.ndarray:
    """Build a bitmap with one bit per hash bucket, set if the bucket contains a benchmark fingerprint."""
    num_bits = min(
        MAX_BITMAP_BITS, BITMAP_BITS_PER_FINGERPRINT << fingerprints.count.bit_length()
    )
    bit_index = f"(hash & {num_bits - 1})"
    cells = fingerprints.rows.selectExpr(
        f"{bit_index} div 64 AS cell", f"shiftleft(1L, int({bit_index} % 64)) AS mark"
    )
    cell_masks = cells.groupBy("cell").agg(bit_or("mark").alias("marks")).toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[cell_masks["cell"].to_numpy()] = cell_masks["marks"].to_numpy()
    return bitmap


def _bitmap_contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63) & 1


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window that selected it."""
    exploded = fingerprints.selectExpr(
        "*", "explode(sequence(0, size(context) - width)) AS shift"
    )
    return exploded.selectExpr(
        "*",
        "slice(context, shift + 1, width) AS words",
        "offset + shift AS start",
        "offset + shift + width AS end",
    ).drop("context", "offset", "shift", "width")


def _merge_spans(matched_windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matched windows into maximal spans, and aggregate them per document."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    is_span_start = coalesce(
        col("start") > F.max("end").over(up_to(window_spec, -1)), lit(True)
    )
    with_span_ids = matched_windows.withColumn(
        "opens", is_span_start.cast("int")
    ).withColumn("span", F.sum("opens").over(window_spec))
    spans = with_span_ids.groupBy("key", "span").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        collect_set("item_id").alias("items"),
    )
    return spans.groupBy("key").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        sort_array(array_distinct(flatten(collect_list("items")))).alias("item_ids"),
    )
