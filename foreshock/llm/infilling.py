"""Fill-in-the-middle (Bavarian et al., 2022): move the middle of a text to its end so that models learn infilling.

A Python UDF is used only to find the two split points, and returns five integers per text. Sampling, slicing and
concatenation are native Spark expressions, and no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    lit,
    octet_length,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from foreshock.llm.frames import pack_rows, unpack_rows
from foreshock.llm.tasks import iter_binary_chunks, utf8_bytes
from foreshock.llm.unit_marks import UnitIndex, as_words, character_ends, token_ends

PLAIN, PSM, SPM = "plain", "psm", "spm"
LAYOUTS = {PSM: ("prefix", "suffix", "middle"), SPM: ("suffix", "prefix", "middle")}
UNITS = {"token": token_ends, "character": character_ends}
SPLIT_FIELDS = ("n", "prefix_bytes", "middle_bytes", "prefix_chars", "middle_chars")

TRANSFORMED_PERCENT = 90
SPM_PERCENT = 20


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede each segment. Angle brackets prevent one from forming across a segment boundary."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        if len(set(tokens)) < len(tokens) or not all(
            re.fullmatch("<[^<>]+>", token) for token in tokens
        ):
            raise ValueError(
                f"Expected three different sentinels of the form <name>, got {tokens}"
            )


def fill_in_middle(
    documents: DataFrame,
    unit: str = "token",
    transformed_percent: int = TRANSFORMED_PERCENT,
    spm_percent: int = SPM_PERCENT,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add the FIM ``output`` text, its ``form``, the unit count ``n``, ``prefix_chars`` and ``middle_chars``.

    Each text is split at two of its ``n + 1`` unit boundaries. A ``character`` is a code point, and a ``token`` is a
    run of ASCII letters or any other single code point. The ``psm`` form emits prefix, suffix and middle in that order,
    each preceded by its sentinel; ``spm_percent`` of the transformed texts use ``spm`` instead. A ``plain`` text is
    unchanged and has null lengths. All sampling uses the SHA-256 of ``<seed>:<doc_id>``, so results are deterministic.

    Null texts are treated as empty. Empty texts and texts containing a sentinel stay plain, so :func:`restore_text` is
    always exact. Texts are never truncated. Equal split points give an empty middle. Duplicate rows get identical
    results, and a null id is hashed as an empty string. Other columns pass through unless an output column has the
    same name. Empty input produces empty output.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {list(UNITS)}, got {unit!r}")
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    random_values = [
        conv(substring("digest", 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)
    ]
    packed = pack_rows(documents, digest=digest)
    text_bytes = utf8_bytes("row.text")
    text = text_bytes.cast("string")

    is_ineligible = (octet_length(text_bytes) == 0) | greatest(
        *[text.contains(sentinel) for sentinel in astuple(sentinels)]
    )
    form = (
        when(is_ineligible | (random_values[2] % 100 >= transformed_percent), PLAIN)
        .when(random_values[3] % 100 < spm_percent, SPM)
        .otherwise(PSM)
    )
    with_splits = packed.select(
        "row",
        form.alias("form"),
        _compute_split_points(UNITS[unit], text_bytes, *random_values[:2]).alias(
            "cuts"
        ),
    )

    prefix_bytes = col("cuts.prefix_bytes").cast("int")
    middle_bytes = col("cuts.middle_bytes").cast("int")
    segments = {
        "prefix": substr(text_bytes, lit(1), prefix_bytes),
        "middle": substr(text_bytes, prefix_bytes + 1, middle_bytes),
        "suffix": substr(text_bytes, prefix_bytes + middle_bytes + 1),
    }

    def apply_layout(layout: tuple[str, ...]) -> Column:
        tagged_segments = [
            (lit(getattr(sentinels, name)), segments[name].cast("string"))
            for name in layout
        ]
        return concat(*[part for pair in tagged_segments for part in pair])

    lengths = [
        when(col("form") != PLAIN, col("cuts")[name]).alias(name)
        for name in SPLIT_FIELDS[-2:]
    ]
    output = _dispatch_by_form(col("form"), apply_layout, text).alias("output")
    return unpack_rows(with_splits.select("row", "cuts.n", "form", *lengths, output))


def restore_text(
    output_col: str = "output",
    form_col: str = "form",
    sentinels: Sentinels = Sentinels(),
) -> Column:
    """Reconstruct the input text of :func:`fill_in_middle` using only ``output_col`` and ``form_col``."""

    def invert_layout(layout: tuple[str, ...]) -> Column:
        first, second, third = (getattr(sentinels, name) for name in layout)
        before_third = substring_index(output_col, third, 1)
        before_second = substring_index(before_third, second, 1)
        segments = dict(
            zip(
                layout,
                (
                    _text_after_sentinel(before_second, lit(""), first),
                    _text_after_sentinel(before_third, before_second, second),
                ),
            )
        )
        return concat(
            segments["prefix"],
            _text_after_sentinel(col(output_col), before_third, third),
            segments["suffix"],
        )

    return _dispatch_by_form(col(form_col), invert_layout, col(output_col))


def _text_after_sentinel(text: Column, leading_text: Column, sentinel: str) -> Column:
    """Strip ``leading_text`` and the ``sentinel`` that follows it from the start of ``text``."""
    return substr(
        text.cast("binary"), octet_length(leading_text) + len(sentinel.encode()) + 1
    ).cast("string")


def _dispatch_by_form(
    form: Column, layout_fn: Callable[[tuple[str, ...]], Column], plain_text: Column
) -> Column:
    return coalesce(
        *[when(form == name, layout_fn(layout)) for name, layout in LAYOUTS.items()],
        plain_text,
    )


def _compute_split_points(
    find_unit_ends: Callable[[np.ndarray], np.ndarray],
    text_bytes: Column,
    *random_values: Column,
) -> Column:
    """Return a ``SPLIT_FIELDS`` struct per text. Each random value places a split after ``value % (n + 1)`` units."""

    def locate_splits(
        texts: pa.Array, first_random: pa.Array, second_random: pa.Array
    ) -> pa.Array:
        samples = np.stack([first_random, second_random])
        result = np.zeros((len(SPLIT_FIELDS), len(texts)), np.int64)
        for rows, chunk_bytes, offsets in iter_binary_chunks(texts):
            words, starts = as_words(chunk_bytes), offsets[:-1]
            unit_index, char_index = (
                UnitIndex(find_ends(words), offsets)
                for find_ends in (find_unit_ends, character_ends)
            )
            unit_offsets = unit_index.rank(offsets)
            unit_counts = np.diff(unit_offsets)
            split_points = unit_index.select(
                unit_offsets[:-1]
                + np.sort(samples[:, rows] % (unit_counts + 1), axis=0)
            )
            boundaries = np.vstack([starts, split_points])
            result[:, rows] = np.vstack(
                [
                    unit_counts,
                    np.diff(boundaries, axis=0),
                    np.diff(char_index.rank(boundaries), axis=0),
                ]
            )
        return pa.StructArray.from_arrays(list(result), SPLIT_FIELDS)

    return arrow_udf(
        locate_splits, ", ".join(f"{name} bigint" for name in SPLIT_FIELDS)
    )(text_bytes, *random_values)
