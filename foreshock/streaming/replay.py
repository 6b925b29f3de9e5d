"""Replay recorded tables as streams to reproduce an incident or backtest a change."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from foreshock.operators.joins import union_all
from foreshock.session import run_concurrently
from foreshock.sources.folders import Folder
from foreshock.sources.tables import repartition_if_small

SLICES_SETTING = "spark.foreshock.replaySlices"
DEFAULT_SLICES = 2


class Replay:
    """Splits tables into slices by the integer ``order_col`` and delivers them unchanged to one directory per table.

    Slice ``i`` covers the range ``(cuts[i - 1], cuts[i]]``. If ``cuts`` is omitted, the rows are split into
    ``spark.foreshock.replaySlices`` slices of roughly equal size.
    """

    def __init__(
        self,
        replay_dir: str,
        tables: Mapping[str, DataFrame],
        order_col: Column,
        cuts: Sequence[int] | None = None,
    ) -> None:
        self._spark = next(iter(tables.values())).sparkSession
        self._folder = replay_dir
        self._tables = tables
        if cuts is None:
            num_slices = int(self._spark.conf.get(SLICES_SETTING, str(DEFAULT_SLICES)))
            positions_df = union_all(
                *[df.select(order_col.alias("position")) for df in tables.values()]
            )
            upper_bounds = percentile_approx(
                "position",
                [(index + 1) / num_slices for index in range(num_slices)],
                100,
            )
            cuts = (positions_df.agg(upper_bounds).first()[0] or [])[:-1]
        self._waiting = list(range(len(cuts) + 1))

        slice_index = sum(
            ((order_col > boundary).cast("int") for boundary in cuts), lit(0)
        )
        run_concurrently(
            self._spark, *[partial(self._stage, name, slice_index) for name in tables]
        )

    def _stage(self, name: str, slice_index: Column) -> None:
        staged_df = repartition_if_small(self._tables[name]).withColumn(
            "slice", slice_index
        )
        staged_df.write.partitionBy("slice").parquet(f"{self._folder}/staged/{name}")
        Folder(self._spark, self.path(name)).create()

    def path(self, name: str) -> str:
        """Return the directory that a table's slices are delivered to."""
        return f"{self._folder}/delivered/{name}"

    def stream(self, name: str) -> DataFrame:
        reader = self._spark.readStream.schema(self._tables[name].schema)
        return reader.option("recursiveFileLookup", True).parquet(self.path(name))

    def deliver(self) -> None:
        """Deliver the next slice of every table, with its modification time set to now."""
        partition = f"slice={self._waiting.pop(0)}"
        for name in self._tables:
            staging_dir = Folder(self._spark, f"{self._folder}/staged/{name}")
            if staging_dir.holds(partition):
                Folder(self._spark, f"{staging_dir.path}/{partition}").touch()
                Folder(self._spark, self.path(name)).adopt(
                    f"{staging_dir.path}/{partition}", partition
                )

    def deliveries(self) -> Iterator[bool]:
        """Deliver one remaining slice per iteration, yielding whether it is the last."""
        while self._waiting:
            self.deliver()
            yield not self._waiting

    def play(self, *consumers: Callable[[], StreamingQuery]) -> None:
        """Deliver the remaining slices, running the consumers to completion after each one."""
        for _ in self.deliveries():
            for query in [start_query() for start_query in consumers]:
                query.awaitTermination()
