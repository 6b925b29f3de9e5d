"""Near-duplicate detection with SimHash: group texts whose fingerprints are within a small Hamming distance."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct, to_json
from xxhash import xxh64_intdigest

from foreshock.llm.components import connected_components
from foreshock.llm.frames import document_key, named, pack_rows
from foreshock.llm.tasks import apply_per_row, utf8_bytes
from foreshock.llm.trie_join import (
    FINGERPRINT_BITS,
    FINGERPRINTS_PER_TASK,
    find_spanning_edges,
)
from foreshock.operators.joins import lookup
from foreshock.sources.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of column ``text`` as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 of over
    half the shingles, duplicates included. A text shorter than a shingle is one shingle; one with no words hashes to 0.
    """
    return apply_per_row(
        partial(_compute_simhash, shingle_words=shingle_words),
        "bigint",
        utf8_bytes(text),
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    fingerprints_per_task: int = FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``fingerprint``, ``component_id`` and ``representative`` for each document.

    Fingerprints that differ in at most ``max_distance`` bits share an edge, and each connected component is a group.
    Its ``component_id`` is its smallest ``doc_id``, and that document is its ``representative``. Only distinct
    fingerprints are searched, so exact duplicates add no search cost.

    Null and empty texts have fingerprint 0 and match like any other. Texts are never truncated. Duplicate rows get
    identical results. A row with a null id is grouped too, but is the representative only if all ids in its group are
    null; ``component_id`` is then null. Rows sharing an id are distinguished by text hash. Empty input returns no rows.
    """
    hashed = materialize(
        documents.select(
            document_key().alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("weight")
        )
    )

    edges = find_spanning_edges(fingerprints, max_distance, fingerprints_per_task)
    components = connected_components(edges).toDF("fingerprint", "component")
    roots = components.selectExpr("component AS fingerprint", "component").distinct()
    members = materialize(
        fingerprints.join(components.unionByName(roots), "fingerprint")
    )
    representatives = members.groupBy("component").agg(
        F.min("first")["key"].alias("leader")
    )
    resolved = lookup(members, representatives, ["component"], ["fingerprint"]).select(
        "fingerprint", "leader"
    )
    assignments = fingerprints.join(resolved, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(leader, first.key) AS leader"
    )

    return lookup(
        hashed,
        assignments,
        ["fingerprint"],
        ["key"],
        fingerprints.select("fingerprint", "weight"),
    ).selectExpr(
        "key.doc_id",
        "key",
        "fingerprint",
        "leader.doc_id AS component_id",
        "key = leader AS representative",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, preserving all columns.

    If several rows share the representative's id and text, keep the one whose other columns sort first as JSON.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    tiebreaker = to_json(
        struct(*[named(name) for name in documents.columns if name.lower() != "text"])
    )
    # Spark prunes duplicate rows before the shuffle, and the join reuses the same partitioning.
    rank = row_number().over(Window.partitionBy("key").orderBy("others"))
    deduped = (
        pack_rows(documents, key=document_key(), others=tiebreaker)
        .withColumn("rank", rank)
        .filter("rank = 1")
    )
    return deduped.join(
        groups.filter("representative").select("key").distinct(), "key"
    ).select("row.*")
