"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from foreshock.functions.once import evaluate_once


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Generate a column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}{suffix}") not in existing_names
    )


def named(name: str) -> Column:
    """Return a reference to column ``name``, quoted to allow special characters."""
    return col("`{}`".format(name.replace("`", "``")))


def document_key() -> Column:
    """Build a key for joining results to documents without carrying the text. It is never null, even for a null id."""
    return F.struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("digest"))


def pack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``extra_columns``, avoiding name collisions."""
    row_struct = F.struct(*map(named, df.columns)).alias("row")
    return df.select(
        row_struct, *[column.alias(name) for name, column in extra_columns.items()]
    )


def unpack_rows(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct and append the other columns, which replace any fields of the same name."""
    extra_columns = [name for name in df.columns if name != "row"]
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in passthrough_columns], *extra_columns
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column. The struct is evaluated once, regardless of downstream filters."""
    temp_column = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_column, evaluate_once(struct))
    return with_struct.withColumns(
        {
            field: col(temp_column)[field]
            for field in with_struct.schema[temp_column].dataType.names
        }
    ).drop(temp_column)
