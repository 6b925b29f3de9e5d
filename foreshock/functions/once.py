"""Optimizer and codegen barriers that prevent repeated or slow evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` only once per row. Use as a top-level expression in ``select`` or ``withColumn``.

    Catalyst pushes a filter below a projection by inlining the projected expression into each predicate
    that references it, so a parser would run once per field checked. A generator blocks this pushdown.
    """
    return explode(array(expr))


def with_codegen_barrier(expr: Column | str) -> Column:
    """Wrap ``expr`` to exclude a ``select`` with large expressions from whole-stage codegen. Use on one cheap column.

    Spark fuses adjacent operators into one method, and the JVM never JIT-compiles methods over 8000 bytes. A ``select``
    containing a lambda is not fused, so its other columns are generated as separate, short methods.
    """
    return transform(array(expr), lambda x: x)[0]
