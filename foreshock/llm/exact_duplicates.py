"""Exact deduplication by progressive refinement, implemented entirely in Spark SQL.

Texts are grouped by length, and groups with more than one text are split by prefix hash. Only texts that still share a
group are normalised and hashed in full. The first pass stores twelve bytes per text for these two cheap prefilters.

The second pass looks up candidate groups in a bounded-size broadcast bitmap, which avoids shuffling the texts.
A false positive in the bitmap causes an unnecessary full hash but does not affect the result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc_nulls_last,
    left,
    lit,
    lower,
    octet_length,
    pmod,
    row_number,
    sha2,
    shiftright,
    to_json,
    translate,
    unhex,
    when,
    xxhash64,
)

from foreshock.llm.frames import pack_rows, unpack_rows
from foreshock.operators.joins import LookupTable, lookup
from foreshock.sources.workspace import materialize

PREFIX_CHARS = 64

# Maximum number of 64-bit cells in the bitmap table: 16 MB including the cell indices.
BITMAP_CELLS = 2**20


def normalise_text(text: Column | str) -> Column:
    """Lowercase only the ASCII letters in ``text``, treating null as an empty string."""
    text = coalesce(text, lit(""))
    # Spark's lower is much faster than translate, but would also lowercase non-ASCII letters.
    can_use_lower = ~text.rlike(r"[^\x00-\xBF\xDF-\xFF]")
    ascii_lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(can_use_lower, lower(text)).otherwise(ascii_lowered)


def find_exact_duplicates(
    documents: DataFrame,
    prefix_chars: int = PREFIX_CHARS,
    bitmap_cells: int = BITMAP_CELLS,
) -> DataFrame:
    """Return every row of ``documents`` with ``text`` replaced by ``keep_id``, ``group_size``, ``kept`` and ``hashed``.

    Texts are compared by SHA-256 after :func:`normalise_text`. The highest ``doc_id`` in each group is kept.
    ``hashed`` indicates whether the full text was hashed, and is the only column affected by ``prefix_chars`` and
    ``bitmap_cells``.

    Null texts are treated as empty, and texts are never truncated. A row with a null id is kept only if all ids in its
    group are null, in which case ``keep_id`` is null. Duplicate rows are all counted and get identical results,
    including ``kept``. Other columns pass through unless an output column has the same name. Empty input produces
    empty output.
    """
    flagged = _flag_duplicate_candidates(documents, prefix_chars, bitmap_cells)
    digest = when(col("survived"), _text_digest()).alias("digest")
    with_digests = materialize(
        flagged.select(col("row").dropFields("text").alias("row"), digest)
    )
    candidates = with_digests.filter("digest IS NOT NULL")
    groups = candidates.groupBy("digest").agg(
        F.max("row.doc_id").alias("keep_id"), count("*").alias("weight")
    )
    duplicate_groups = materialize(groups.filter("weight > 1"))
    matched = lookup(
        candidates,
        duplicate_groups,
        ["digest"],
        ["row.doc_id"],
        duplicate_groups.select("digest", "weight"),
    )
    annotated = matched.unionByName(
        with_digests.filter("digest IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "row",
        "coalesce(keep_id, row.doc_id) AS keep_id",
        "coalesce(weight, 1) AS group_size",
        "keep_id IS NULL OR keep_id <=> row.doc_id AS kept",
        "digest IS NOT NULL AS hashed",
    )
    return unpack_rows(annotated)


def drop_exact_duplicates(
    documents: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Keep exactly one row per :func:`find_exact_duplicates` group, preserving all columns.

    Ties on the highest id go to the row that sorts first as JSON, with its text replaced by a hash. Only texts that
    pass the prefilters are hashed in full, once each, and each task shuffles only one of them per group.
    """
    flagged = _flag_duplicate_candidates(documents, prefix_chars, BITMAP_CELLS)
    tie_break = to_json(col("row").withField("text", xxhash64("row.text")))
    candidates = flagged.filter("survived").withColumns(
        {"digest": _text_digest(), "json": tie_break}
    )
    rank = row_number().over(
        Window.partitionBy("digest").orderBy(desc_nulls_last("row.doc_id"), "json")
    )
    deduplicated = candidates.withColumn("rank", rank).filter("rank = 1")
    return (
        flagged.filter("NOT survived")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _text_digest() -> Column:
    return unhex(sha2(normalise_text("row.text"), 256))


def _flag_duplicate_candidates(
    documents: DataFrame, prefix_chars: int, bitmap_cells: int
) -> DataFrame:
    """Flag each ``row`` that may be a duplicate as ``survived``. Unflagged rows are unique by length and prefix."""
    length = coalesce(octet_length("text"), lit(0))
    packed = pack_rows(
        documents,
        length=length,
        opening=xxhash64(normalise_text(left("text", lit(prefix_chars)))),
    )
    signatures = materialize(packed.drop("row"))

    duplicate_lengths = LookupTable(
        _find_duplicate_keys(signatures, "length"), row_bytes=16
    )
    candidate_keys = _find_duplicate_keys(
        duplicate_lengths.join_to(signatures, ["length"], ["opening"], "semi"),
        "length",
        "opening",
    )

    key_hash = xxhash64("length", "opening")
    cell_index = pmod(shiftright(key_hash, 6), lit(bitmap_cells))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = candidate_keys.groupBy(cell_index.alias("cell")).agg(
        bit_or(bit_mask).alias("marks")
    )
    joined = packed.withColumn("cell", cell_index).join(
        broadcast(bitmap), "cell", "left"
    )
    return joined.select(
        "row", bit_get("marks", bit_index).eqNullSafe(1).alias("survived")
    )


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the values of ``keys`` that occur in more than one row."""
    return df.groupBy(*keys).count().filter("count > 1").drop("count")
