"""Per-series Markov model, stored as transition counts between load buckets.

The number of counts per series is bounded by the encoder rather than by history length, and counts from
different time ranges are additive. A reading's *novelty* is the fraction of its active bits not shared with the
nearest bucket that the model expects after the previous reading.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from foreshock.defaults import ALARM_THRESHOLD, STEPS
from foreshock.functions.detection import alarms
from foreshock.functions.encoding import PERCENT_ENCODER, ScalarEncoder
from foreshock.functions.numeric import coalesce_zero, safe_divide
from foreshock.operators.joins import count_rows_per_key, lookup
from foreshock.operators.ordering import running, tally
from foreshock.operators.readings import (
    cpu_buckets,
    cpu_history,
    cpu_mem_steps,
    cpu_steps,
)
from foreshock.sources.storage import IncrementalSumTable
from foreshock.sources.workspace import materialize

# A successor is expected if its probability given the context is at least this value.
MIN_EXPECTED_PROBABILITY = Fraction(15, 1000)

PAIR_KEYS = ["series_id", "step", "from_bucket", "to_bucket"]
COUNTS_SCHEMA = (
    "series_id string, step int, from_bucket int, to_bucket int, pairs bigint"
)


def transition_store(spark: SparkSession, store_dir: str) -> IncrementalSumTable:
    return IncrementalSumTable(spark, store_dir, COUNTS_SCHEMA, PAIR_KEYS)


def load_encoder(store: IncrementalSumTable, commit_id: int) -> ScalarEncoder:
    return ScalarEncoder(**store.notes(commit_id)["encoder"])


def count_pairs(history: DataFrame, steps: int) -> DataFrame:
    """Count transitions in readings that have ``bucket`` and the lag columns ``back_1`` to ``back_<steps>``."""
    lagged_buckets = posexplode(
        array(*[f"back_{step}" for step in range(1, steps + 1)])
    ).alias("index", "from_bucket")
    pairs = history.select(
        "series_id", lagged_buckets, col("bucket").alias("to_bucket")
    ).dropna(subset=["from_bucket"])
    return (
        pairs.withColumn("step", col("index") + 1)
        .groupBy(*PAIR_KEYS)
        .agg(count("*").alias("pairs"))
    )


def _collect_expected_successors(
    counts: DataFrame, context_keys: Sequence[str], successor: Column
) -> DataFrame:
    """Collect the ``expected`` successors per series and context. The minimum probability caps each list at 66."""
    keys = ["series_id", *context_keys]
    with_totals = counts.withColumn(
        "all_pairs", F.sum("pairs").over(Window.partitionBy(*keys))
    )
    is_frequent = (
        col("pairs") * MIN_EXPECTED_PROBABILITY.denominator
        >= col("all_pairs") * MIN_EXPECTED_PROBABILITY.numerator
    )
    return with_totals.groupBy(*keys).agg(
        collect_list(when(is_frequent, successor)).alias("expected")
    )


def _min_distance(bucket_column: str, expected: Column | str = "expected") -> Column:
    return array_min(
        transform(expected, lambda candidate: F.abs(candidate - col(bucket_column)))
    )


def _novelty_score(distance: Column | str, encoder: ScalarEncoder) -> Column:
    return encoder.unshared_bits(distance) / encoder.active_bits


def _lookup_by_bucket(
    rows: DataFrame, table: DataFrame, bucket_column: str, readings: DataFrame
) -> DataFrame:
    """Join ``rows``, which are derived from ``readings``, to a lookup ``table`` on series and ``bucket_column``."""
    return lookup(
        rows,
        table,
        ["series_id", bucket_column],
        ["reading_id"],
        count_rows_per_key(readings, "series_id"),
    )


@dataclass(frozen=True)
class TransitionModel:
    """Per-series counts (``pairs``) of transitions between CPU buckets that are ``step`` readings apart."""

    counts: DataFrame
    encoder: ScalarEncoder = PERCENT_ENCODER

    @classmethod
    def fit(
        cls,
        readings: DataFrame,
        steps: int = 1,
        encoder: ScalarEncoder = PERCENT_ENCODER,
    ) -> TransitionModel:
        if steps == 1:
            history = cpu_steps(readings, encoder).withColumnRenamed(
                "from_bucket", "back_1"
            )
        else:
            history = cpu_history(readings, steps, encoder)
        return cls(count_pairs(history, steps), encoder)

    def save(self, store_dir: str) -> None:
        """Save the counts together with the encoder settings, replacing any previously saved model."""
        store = transition_store(self.counts.sparkSession, store_dir)
        store.replace(self.counts, store.next_number(), encoder=asdict(self.encoder))

    def add_to(self, store: IncrementalSumTable, commit_id: int) -> DataFrame:
        """Add the counts to ``store`` without rewriting existing data, and return the rows written."""
        return store.add(self.counts, commit_id, encoder=asdict(self.encoder))

    @classmethod
    def load(cls, spark: SparkSession, store_dir: str) -> TransitionModel:
        """Load the latest version of the model from ``store_dir``."""
        store = transition_store(spark, store_dir)
        if (last_commit := store.last_before(None)) is None:
            raise FileNotFoundError(f"No model has been saved in {store_dir}")
        return cls(store.read(last_commit + 1), load_encoder(store, last_commit))

    def probabilities(self) -> DataFrame:
        """Return the one-step transitions with their probabilities given the source bucket."""
        probability = safe_divide(
            "pairs", F.sum("pairs").over(Window.partitionBy("series_id", "from_bucket"))
        )
        return self.counts.filter(col("step") == 1).select(
            "series_id",
            "from_bucket",
            "to_bucket",
            col("pairs").alias("transitions"),
            probability.alias("probability"),
        )

    def expectations(self) -> DataFrame:
        return _collect_expected_successors(
            self.counts.filter(col("step") == 1), ["from_bucket"], col("to_bucket")
        )

    def score(
        self, readings: DataFrame, initial_state: DataFrame | None = None
    ) -> DataFrame:
        """Add ``r``, ``bucket``, its ``distance`` from the nearest expected bucket, and ``score`` in 0..1."""
        transitions = _lookup_by_bucket(
            cpu_steps(readings, self.encoder, initial_state),
            self.expectations(),
            "from_bucket",
            readings,
        )
        with_distance = transitions.withColumn(
            "distance", _min_distance("bucket")
        ).drop("expected")
        return with_distance.withColumn(
            "score", _novelty_score("distance", self.encoder)
        )

    def forecast(self, readings: DataFrame) -> DataFrame:
        """Forecast the most frequent successor bucket for each reading and step, with its support and confidence."""
        forecasts = _collect_step_map(
            self._most_frequent(), struct("forecast_bucket", "support", "confidence")
        )
        joined = _lookup_by_bucket(
            cpu_buckets(readings, self.encoder), forecasts, "bucket", readings
        )
        steps = joined.withColumn("step", explode(lit(list(STEPS))))
        return steps.withColumn("best", try_element_at("by_step", "step")).select(
            "reading_id",
            "step",
            coalesce_zero("best.support").alias("support"),
            "best.forecast_bucket",
            self.encoder.decode("best.forecast_bucket").alias("forecast_cpu"),
            "best.confidence",
        )

    def look_ahead(
        self, readings: DataFrame, threshold: float = ALARM_THRESHOLD
    ) -> DataFrame:
        """Score each reading and its seven forecast buckets.

        The forecast path depends only on the reading's bucket, so it is scored once per bucket of the
        model rather than once per reading.
        """
        model = TransitionModel(materialize(self.counts), self.encoder)
        scored = _lookup_by_bucket(
            model.score(readings), model._path_scores(), "bucket", readings
        )
        forecast_scores = [
            coalesce(try_element_at("by_step", lit(step)), lit(1.0)) for step in STEPS
        ]
        return scored.withColumn("scores", array("score", *forecast_scores)).select(
            "reading_id",
            "r",
            "scores",
            array_max("scores").alias("peak_score"),
            size(F.filter("scores", lambda score: score > threshold)).alias(
                "over_threshold"
            ),
            alarms("r", array_max("scores"), threshold).alias("alarm"),
        )

    def _most_frequent(self) -> DataFrame:
        """Return the most frequent successor per bucket and step, breaking ties by the lowest bucket."""
        return self.counts.groupBy(
            "series_id", col("from_bucket").alias("bucket"), "step"
        ).agg(
            max_by(
                "to_bucket", col("pairs") * self.encoder.width - col("to_bucket")
            ).alias("forecast_bucket"),
            F.sum("pairs").alias("support"),
            safe_divide(F.max("pairs"), F.sum("pairs")).alias("confidence"),
        )

    def _path_scores(self) -> DataFrame:
        previous_forecast = lag("forecast_bucket").over(
            Window.partitionBy("series_id", "bucket").orderBy("step")
        )
        path = self._most_frequent().withColumn(
            "from_bucket", coalesce(previous_forecast, "bucket")
        )
        with_expected = path.join(
            self.expectations(), ["series_id", "from_bucket"], "left"
        )
        return _collect_step_map(
            with_expected,
            _novelty_score(_min_distance("forecast_bucket"), self.encoder),
        )


def _collect_step_map(rows: DataFrame, value: Column) -> DataFrame:
    """Collect each bucket's seven rows into a map keyed by step, so that the join to readings does not fan out."""
    entries = collect_list(struct("step", value))
    return rows.groupBy("series_id", "bucket").agg(
        map_from_entries(entries).alias("by_step")
    )


def prequential_probability(
    readings: DataFrame, encoder: ScalarEncoder = PERCENT_ENCODER
) -> DataFrame:
    """Estimate each transition's probability using only the earlier transitions of its series."""
    context_keys = ["series_id", "from_bucket"]
    transitions = (
        cpu_steps(readings, encoder)
        .select("reading_id", *context_keys, col("bucket").alias("to_bucket"))
        .dropna()
    )
    with_counts = running(
        materialize(transitions),
        context_keys,
        "reading_id",
        context_seen=tally().before(),
    )
    with_counts = running(
        with_counts,
        [*context_keys, "to_bucket"],
        "reading_id",
        transition_seen=tally().before(),
    )
    probability = safe_divide("transition_seen", "context_seen").alias("probability")
    return with_counts.select(
        *transitions.columns, "context_seen", "transition_seen", probability
    )


def score_two_level(
    train: DataFrame, test: DataFrame, encoder: ScalarEncoder = PERCENT_ENCODER
) -> DataFrame:
    """Score with the previous two readings as context (``level`` 2), backing off to one if that pair is unseen."""
    history = cpu_history(train, 2, encoder).dropna(subset=["back_1"])
    triples = materialize(
        history.groupBy("series_id", "back_2", "back_1", "bucket").agg(
            count("*").alias("pairs")
        )
    )
    pairs = triples.groupBy("series_id", "back_1", "bucket").agg(
        F.sum("pairs").alias("pairs")
    )
    second_order = _collect_expected_successors(
        triples, ["back_2", "back_1"], col("bucket")
    ).withColumnRenamed("expected", "upper")
    first_order = _collect_expected_successors(
        pairs, ["back_1"], col("bucket")
    ).withColumnRenamed("expected", "lower")

    context_keys = ["series_id", "back_2", "back_1"]
    rows = materialize(
        cpu_history(test, 2, encoder).select("reading_id", *context_keys, "bucket")
    )
    rows = _lookup_by_bucket(
        lookup(rows, second_order, context_keys, spread_by=["reading_id"]),
        first_order,
        "back_1",
        test,
    )
    level = (
        when(col("upper").isNotNull(), 2).when(col("lower").isNotNull(), 1).otherwise(0)
    )
    score = _novelty_score(_min_distance("bucket", coalesce("upper", "lower")), encoder)
    return rows.select("reading_id", level.alias("level"), score.alias("score"))


def score_cpu_mem(
    train: DataFrame, test: DataFrame, encoder: ScalarEncoder = PERCENT_ENCODER
) -> DataFrame:
    """Score CPU and memory load jointly, so that memory leaks are also detected."""
    context_keys = ["from_cpu", "from_mem"]
    bucket_columns = ["cpu_bucket", "mem_bucket"]
    counts = (
        cpu_mem_steps(train, encoder)
        .groupBy("series_id", *context_keys, *bucket_columns)
        .agg(count("*").alias("pairs"))
    )
    transitions = materialize(
        cpu_mem_steps(test, encoder).select(
            "reading_id", "series_id", *context_keys, *bucket_columns
        )
    )
    rows = lookup(
        transitions,
        _collect_expected_successors(counts, context_keys, struct(*bucket_columns)),
        ["series_id", *context_keys],
        ["reading_id"],
    )

    def score_candidate(candidate: Column) -> Column:
        cpu, mem = (
            encoder.unshared_bits(candidate[name] - col(name))
            for name in bucket_columns
        )
        return (cpu + mem) / (2 * encoder.active_bits)

    score = coalesce(array_min(transform("expected", score_candidate)), lit(1.0))
    return rows.select("reading_id", *bucket_columns, score.alias("score"))


def evaluate_leak_detection(
    model: TransitionModel, injected: DataFrame, threshold: float = ALARM_THRESHOLD
) -> DataFrame:
    """Return the alarm count, time to detection and peak score for each injected leak."""
    replayed = injected.selectExpr(
        "reading_id", "series_id", "phase", "injection_id", "secs", "cpu_out AS cpu"
    )
    leak_scores = model.score(materialize(replayed)).filter(
        col("injection_id").isNotNull()
    )
    is_alarm = alarms("r", "score", threshold)
    return leak_scores.groupBy("injection_id", "series_id").agg(
        count("*").alias("readings"),
        count_if(is_alarm).alias("alarms"),
        F.min(when(is_alarm, col("secs"))).alias("detect_after_s"),
        F.max("score").alias("peak_score"),
    )
