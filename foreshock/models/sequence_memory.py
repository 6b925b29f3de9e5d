"""A sparse sequence memory per series: 2048 columns, 40 of them active, with 12 cells each.

Based on the paper "Why Neurons Have Thousands of Synapses" (Frontiers in Neural Circuits, 2016),
with fixed rules replacing the parts that would require processing readings sequentially in a single task:

* The columns form two banks. A load activates a run of 20 columns in its bank, so similar loads share columns. The
  first bank encodes CPU load, and the second either its change since the previous reading or the memory load.
* Which cell of the active columns fires depends on the recent trend, so the same load maps to different
  states when rising and when falling.
* Each reading creates a segment on each of its columns, connected to the previous reading's cells. A column is
  predicted when one of its segments has at least ``ACTIVATION_THRESHOLD`` active inputs, half of them in each bank.

Segments never decay, so only the record at which each was first learned needs to be stored. This reduces learning to
an aggregation. For prediction, readings and segments are cogrouped by cell, which avoids shuffling the per-state
predictions, as these are far larger than either input. The memory learns during the training phase, where each reading
is scored before it is learned, and is frozen in the test phase.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    coalesce,
    col,
    explode,
    floor,
    lit,
    octet_length,
    rint,
    when,
)

from foreshock.defaults import FORECAST_STEPS, STEPS
from foreshock.functions.encoding import PERCENT_ENCODER
from foreshock.functions.numeric import (
    Operand,
    clip,
    to_column,
    is_finite,
    coalesce_zero,
    truncating_div,
    safe_divide,
)
from foreshock.models.load_models import CPU_MEM_MODEL, TWO_LEVEL_MODEL
from foreshock.models.segments import (
    ACTIVE_COLUMNS,
    BANK_TILES,
    RUN_TILES,
    STRIDE_A,
    STRIDE_B,
    TILE,
    covered_tiles,
    middle_site,
)
from foreshock.operators.joins import LookupTable, union_all
from foreshock.operators.ordering import (
    OverlappingBlocks,
    number_records,
    running,
    tally,
    total,
)
from foreshock.operators.readings import RECORDING_KEYS, TEST, TRAIN
from foreshock.session import id_block_size
from foreshock.sources.workspace import materialize_as_parquet, materialize

CELLS_PER_COLUMN = 12

# Each cell encodes one of three short-term contexts and one of four rates of load change (paces).
PACES = CELLS_PER_COLUMN // 3

# The site that a reading activates in each bank, and the moving averages of those sites.
SITES = ("site_a", "site_b")
POOLED_SITES = ("pooled_a", "pooled_b")

# Bin width in tenths of a percent, equal to the width of a run. Predicted loads in a bin share forecast corrections.
REGION_TENTHS = 20

# Number of lower-level patterns averaged to form the upper level's input.
POOLED_READINGS = 4

# Time offset that orders a series' test readings after all of its training readings.
TEST_PHASE_START = 2**48


def _encode_load_site(load: Operand) -> Column:
    """Encode a load as the first tile of the run that it activates in its bank."""
    return truncating_div(
        PERCENT_ENCODER.bucket(load) * (BANK_TILES - RUN_TILES),
        PERCENT_ENCODER.last_bucket,
    ).cast("int")


def _encode_change_site(change: Operand) -> Column:
    """Encode a change, in tiles, as the first tile of its run. Zero change maps to the middle of the bank."""
    midpoint = (BANK_TILES - RUN_TILES) // 2
    return clip(
        midpoint + truncating_div(coalesce_zero(change), 2), 0, 2 * midpoint
    ).cast("int")


def _encode_direction(change: Operand) -> Column:
    """Encode a change, in tiles, as 0 (falling), 1 (steady) or 2 (rising)."""
    return clip(truncating_div(coalesce_zero(change), 2), -1, 1) + 1


def _encode_pace(change: Operand) -> Column:
    """Encode the rate of change from 0 (falling fast) to 3 (rising fast)."""
    return clip(floor(coalesce_zero(change) / RUN_TILES), -2, 1) + 2


def _cell_index(short_term_context: Operand, pace: Operand) -> Column:
    return (to_column(short_term_context) * PACES + to_column(pace)).cast("int")


def _time() -> Column:
    return when(col("phase") == TRAIN, col("r")).otherwise(col("r") + TEST_PHASE_START)


def _state(site_a: Operand, site_b: Operand) -> Column:
    """Pack the sites of both banks into one integer."""
    return to_column(site_a) * STRIDE_A + to_column(site_b) * STRIDE_B


def _learn_segments(
    transitions: DataFrame, model_keys: Sequence[str], sites: Sequence[str]
) -> DataFrame:
    """Return each ``segment`` learned on the active runs in training, with its first record number as ``since``."""
    training = transitions.filter(
        (col("phase") == TRAIN) & col("from_state").isNotNull()
    )
    runs = col(sites[0]), col(sites[1]) + BANK_TILES
    segments = training.withColumn(
        "segment", explode(array(*[col("from_state") + run for run in runs]))
    )
    return segments.groupBy(*model_keys, "from_cell", "segment").agg(
        F.min("r").alias("since")
    )


def _lookup_segments(
    rows: DataFrame,
    segments: DataFrame,
    chunks: DataFrame,
    output_column: str,
    lookup_fn: Callable,
    *input_columns: str,
    later: int = 0,
) -> DataFrame:
    """Replace ``from_cell`` and ``from_state`` with ``output_column``, computed by ``lookup_fn`` from their segments.

    Only segments learned before the row's time plus ``later`` records are used. Each group holds one cell's rows from
    one of its model's ``chunks``, with a replica of that cell's segments, so a long series is spread over many tasks.
    """
    model_keys = chunks.columns[:-1]
    test_start = TEST_PHASE_START
    train_phase = TRAIN
    replicated = LookupTable(chunks, 64 + octet_length("series_id")).join_to(
        segments, model_keys, ["segment"], "inner"
    )
    output_schema = (
        rows.drop("from_cell", "from_state")
        .withColumn(output_column, lit(None).cast("int"))
        .schema
    )
    passthrough_columns = output_schema.names[:-1]

    def lookup_group(readings: pa.Table, cell_segments: pa.Table) -> pa.Table:
        state, r, *extra_inputs = (
            readings[name].fill_null(0).to_numpy()
            for name in ("from_state", "r", *input_columns)
        )
        is_test = pc.not_equal(readings["phase"], train_phase).to_numpy()
        return readings.select(passthrough_columns).append_column(
            output_column,
            lookup_fn(
                cell_segments, state, r + test_start * is_test + later, *extra_inputs
            ),
        )

    group_keys = [*model_keys, "from_cell", "stretch"]
    return (
        rows.groupBy(*group_keys)
        .cogroup(replicated.toDF(*replicated.columns).groupBy(*group_keys))
        .applyInArrow(lookup_group, output_schema)
    )


def _unpredicted_fraction(covered: Column | str) -> Column:
    """Return the fraction of active columns whose tiles are not set in the ``covered`` bitmask."""
    return (ACTIVE_COLUMNS - TILE * bit_count(covered)) / ACTIVE_COLUMNS


def run_sequence_memory(
    patterns: DataFrame,
    model_keys: Sequence[str],
    ahead: bool = False,
    sites: Sequence[str] = SITES,
    asked: Sequence[str] | None = None,
) -> DataFrame:
    """Run one sequence memory per ``model_keys`` group over patterns with the two ``sites`` columns and a ``cell``.

    Adds ``covered``, a bitmask of the active tiles predicted at the previous reading, and the unpredicted fraction as
    ``anomaly_score``. Both are computed for the site columns in ``asked``, which defaults to ``sites``. With ``ahead``,
    also adds ``expects``, the median first-bank site predicted for the next reading.
    """
    blocks = OverlappingBlocks(patterns, [*model_keys, "phase"], before=1)
    materialized = materialize_as_parquet(
        blocks.with_columns(
            from_state=_state(*map(blocks.back, sites)), from_cell=blocks.back("cell")
        )
    )
    transitions = materialized.withColumn(
        "stretch", truncating_div("r", id_block_size(patterns.sparkSession))
    )
    segments_and_chunks = (
        _learn_segments(transitions, model_keys, sites),
        transitions.select(*model_keys, "stretch").distinct(),
    )
    rows = _lookup_segments(
        transitions, *segments_and_chunks, "covered", covered_tiles, *(asked or sites)
    )
    if ahead:
        current_states = rows.withColumns(
            {"from_state": _state(*sites), "from_cell": col("cell")}
        )
        rows = _lookup_segments(
            current_states, *segments_and_chunks, "expects", middle_site, later=1
        )
    return rows.drop("stretch").withColumn(
        "anomaly_score", _unpredicted_fraction("covered")
    )


def _decoded_tenths() -> Column:
    """Decode the predicted site ``expects`` to a load in tenths of a percent, falling back to the current load."""
    return coalesce(
        truncating_div(col("expects") * 1000, BANK_TILES - RUN_TILES), col("tenths")
    )


def _with_forecasts(scored: DataFrame) -> DataFrame:
    """Add ``forecasts``, decoded from the runs that the memory predicts.

    Each forecast is the predicted load plus that step's mean residual over earlier readings with the same cell and
    predicted-load bin. A training reading's residuals are only used seven records later, once all of them are known.
    """
    residual_columns = [f"change_{step}" for step in STEPS]
    group_keys = ["series_id", "cell", "region"]
    residuals = {
        name: col(f"tenths_{step}") - col("decoded")
        for name, step in zip(residual_columns, STEPS)
    }
    decoded = scored.withColumn("decoded", _decoded_tenths()).withColumns(residuals)
    selected_columns = (
        "reading_id",
        *RECORDING_KEYS,
        "r",
        "cpu",
        "cell",
        "anomaly_score",
        "decoded",
        *residual_columns,
    )
    rows = materialize(
        decoded.select(
            *selected_columns, truncating_div("decoded", REGION_TENTHS).alias("region")
        )
    )
    labeled = rows.filter(
        (col("phase") == TRAIN) & col(residual_columns[-1]).isNotNull()
    )
    updates = labeled.select(
        *group_keys, *residual_columns, (2 * (col("r") + FORECAST_STEPS)).alias("turn")
    )
    queries = rows.drop(*residual_columns).withColumn("turn", 2 * _time() + 1)
    is_update = col("reading_id").isNull()
    sums = {f"sum_{name}": total(name) for name in residual_columns}
    residual_stats = running(
        union_all(queries, updates),
        group_keys,
        "turn",
        lessons=tally(is_update),
        **sums,
    ).filter(~is_update)
    forecasts = [
        clip(
            (col("decoded") + coalesce_zero(safe_divide(name, "lessons"))) / 10,
            0.0,
            100.0,
        )
        for name in sums
    ]
    return residual_stats.withColumn("forecasts", array(*forecasts))


def score_single_level(readings: DataFrame) -> DataFrame:
    """Return the anomaly score and load forecasts for each reading with a finite CPU load."""
    valid_readings = readings.filter(col("phase").isin(TRAIN, TEST) & is_finite("cpu"))
    loads = valid_readings.select(
        "reading_id",
        *RECORDING_KEYS,
        clip("cpu", 0.0, 100.0).alias("cpu"),
        _encode_load_site("cpu").alias("site_a"),
    )
    blocks = OverlappingBlocks(
        number_records(loads, RECORDING_KEYS, "reading_id"),
        RECORDING_KEYS,
        before=3,
        after=FORECAST_STEPS,
    )
    site = col("site_a")
    tenths = rint(col("cpu") * 10).cast("int")
    patterns = blocks.with_columns(
        site_b=_encode_change_site(site - blocks.back(site)),
        cell=_cell_index(
            _encode_direction(site - blocks.back(site)),
            _encode_pace(site - blocks.back(site, 3)),
        ),
        tenths=tenths,
        **{f"tenths_{step}": blocks.ahead(tenths, step) for step in STEPS},
    )
    predicted_columns = (
        rint(ACTIVE_COLUMNS * (1 - col("anomaly_score")))
        .cast("int")
        .alias("predicted_columns")
    )
    return _with_forecasts(
        run_sequence_memory(patterns, ["series_id"], ahead=True)
    ).select(
        "reading_id",
        *RECORDING_KEYS,
        "r",
        "cpu",
        predicted_columns,
        "anomaly_score",
        "forecasts",
    )


def score_two_levels(readings: DataFrame, feedback: bool = True) -> DataFrame:
    """Score each reading with two stacked sequence memories. Model 2 uses CPU load; model 3 also uses memory load.

    The upper level takes the lower level's pooled columns as input, and the lower level's score selects its cells.
    With ``feedback``, the columns that the upper level predicted at the previous reading also count as predicted in
    the lower level. The loop is unrolled once to avoid processing readings sequentially: both levels run, the lower
    is rescored with the feedback, and the upper runs again on the result.
    """
    model_keys = ["series_id", "model"]
    partition_keys = [*model_keys, "phase"]
    model = explode(lit([TWO_LEVEL_MODEL, CPU_MEM_MODEL])).alias("model")
    sites = readings.select(
        "reading_id",
        *RECORDING_KEYS,
        model,
        _encode_load_site("cpu").alias("site_a"),
        _encode_load_site("mem").alias("site_b"),
    )
    is_cpu_mem_model = col("model") == CPU_MEM_MODEL
    site = col("site_a")
    valid_readings = sites.filter(
        col("phase").isin(TRAIN, TEST)
        & site.isNotNull()
        & ~(is_cpu_mem_model & col("site_b").isNull())
    )

    blocks = OverlappingBlocks(
        number_records(valid_readings, partition_keys, "reading_id"),
        partition_keys,
        before=2 * POOLED_READINGS,
    )
    second_bank_site = when(is_cpu_mem_model, col("site_b")).otherwise(
        _encode_change_site(site - blocks.back(site))
    )
    pooling_window = blocks.window().rowsBetween(1 - POOLED_READINGS, 0)
    means = {
        f"pooled_{bank}": avg(f"site_{bank}").over(pooling_window).cast("int")
        for bank in "ab"
    }
    pooled = blocks.rows.withColumn("site_b", second_bank_site).withColumns(means)
    pace = _encode_pace(col("pooled_a") - blocks.back("pooled_a", POOLED_READINGS))
    cell = _cell_index(_encode_direction(site - blocks.back(site)), pace)
    id_columns = ["reading_id", *partition_keys, "r"]
    patterns = blocks.trim(pooled.withColumn("cell", cell)).select(
        *id_columns, *SITES, *POOLED_SITES, "cell"
    )
    lower = run_sequence_memory(patterns, model_keys)

    def run_upper(lower_output: DataFrame, *asked: str) -> DataFrame:
        upper_cell = _cell_index(
            floor(2 * _unpredicted_fraction("covered")), col("cell") % PACES
        ).alias("cell")
        upper_input = lower_output.select(
            *id_columns,
            *asked,
            *POOLED_SITES,
            upper_cell,
            col("covered").alias("covered_below"),
        )
        return run_sequence_memory(
            upper_input, model_keys, sites=POOLED_SITES, asked=asked
        )

    if feedback:
        lower = run_upper(lower, *SITES).withColumn(
            "covered", col("covered").bitwiseOR(col("covered_below"))
        )
    return run_upper(lower).select(
        *id_columns,
        _unpredicted_fraction("covered_below").alias("lower_score"),
        "anomaly_score",
    )
