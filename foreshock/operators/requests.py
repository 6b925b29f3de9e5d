"""Client-side load test metrics for requests, sessions and threads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    nullifzero,
    timestamp_millis,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
    xxhash64,
)

from foreshock.defaults import STEP_CAP, VIOLATION_LIMIT_MS
from foreshock.functions.numeric import (
    floor_div,
    floor_to,
    is_true,
    coalesce_zero,
    truncating_div,
    safe_divide,
)
from foreshock.functions.replies import is_error
from foreshock.operators.histogram import estimate_percentiles
from foreshock.operators.ordering import (
    running_max,
    running,
    running_sorted,
    tally,
    total,
)
from foreshock.operators.seconds import SECOND_KEYS, to_samples, get_latest_samples
from foreshock.operators.service_levels import LOAD_BAND_WIDTH
from foreshock.sources.messages import RESPONSES
from foreshock.sources.workspace import materialize

REQUEST_KEYS = ["session_id", "seq"]
THREAD_ORDER = ["ts", *REQUEST_KEYS]
UNKNOWN = "unknown"


def deduplicate_requests(log_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the request keys and ``columns``, then deduplicate. Projecting first avoids shuffling reply bodies."""
    return log_df.select(*REQUEST_KEYS, *columns).distinct()


def _share_of_series(col_name: str) -> Column:
    """Return each row's share of its series total. Meant for reports aggregated by series and page type or activity."""
    return safe_divide(col_name, F.sum(col_name).over(Window.partitionBy("series_id")))


def to_response_messages(log_df: DataFrame) -> DataFrame:
    """Build one message for the response-time topic per successful request, timestamped at completion."""
    successful_df = log_df.filter(
        col("html").isNotNull() & ~is_error() & col("elapsed_ms").isNotNull()
    )
    finished_ms = unix_millis("ts") + col("elapsed_ms")
    requests = deduplicate_requests(
        successful_df, "series_id", "ts", "elapsed_ms"
    ).withColumns(
        {"response_ms": col("elapsed_ms"), "epoch": floor_div(finished_ms, 1000)}
    )
    return requests.select(
        xxhash64(*REQUEST_KEYS).alias("msg_id"),
        "series_id",
        timestamp_millis(finished_ms).alias("arrived_at"),
        RESPONSES.payload().alias("payload"),
        *REQUEST_KEYS,
    )


def run_report(log_df: DataFrame, pages: DataFrame) -> DataFrame:
    """Summarize requests, errors and response times per server and page type."""
    requests = deduplicate_requests(
        log_df,
        "series_id",
        "state",
        "elapsed_ms",
        is_error().alias("error"),
        col("html").isNull().alias("silent"),
    )
    aggs = {
        "errors": count_if("error"),
        "no_reply": count_if("silent"),
        "timed": count("elapsed_ms"),
        "min_ms": F.min("elapsed_ms"),
        "max_ms": F.max("elapsed_ms"),
        "avg_ms": avg("elapsed_ms"),
    }
    by_state = requests.groupBy("series_id", "state").agg(
        count("*").alias("requests"), *[expr.alias(name) for name, expr in aggs.items()]
    )
    enriched_df = by_state.withColumn("share", _share_of_series("requests")).join(
        pages, "state", "left"
    )
    return enriched_df.fillna({"state_name": UNKNOWN}).select(
        "series_id", "state", "state_name", "requests", "share", *aggs
    )


def workload_mix(log_df: DataFrame, pages: DataFrame) -> DataFrame:
    """Break down each server's requests and total response time by activity, such as browsing or bidding."""
    requests = deduplicate_requests(log_df, "series_id", "state", "elapsed_ms")
    by_state = requests.groupBy("series_id", "state").agg(
        count("*").alias("requests"), F.sum("elapsed_ms").alias("ms")
    )
    enriched_df = by_state.join(pages, "state", "left").fillna({"activity": UNKNOWN})
    by_activity = enriched_df.groupBy("series_id", "activity").agg(
        F.sum("requests").alias("requests"),
        coalesce_zero(F.sum("ms")).alias("total_ms"),
    )
    return by_activity.select(
        "series_id",
        "activity",
        "requests",
        _share_of_series("requests").alias("request_share"),
        "total_ms",
        _share_of_series("total_ms").alias("time_share"),
    )


def state_percentiles(log_df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 response times per page type."""
    timed_requests = deduplicate_requests(
        log_df.filter(col("elapsed_ms").isNotNull()), "state", "elapsed_ms"
    )
    return estimate_percentiles(
        timed_requests,
        ["state"],
        "elapsed_ms",
        (50, 90, 99),
        count("*").alias("requests"),
    )


def latency_under_load(
    log_df: DataFrame, stats: DataFrame, limit_ms: int = VIOLATION_LIMIT_MS
) -> DataFrame:
    """Aggregate errors and latency per page type and CPU load band. The band is -1 if there is no host sample."""
    epoch = unix_seconds("ts").alias("epoch")
    requests = deduplicate_requests(
        log_df, "series_id", epoch, "state", "elapsed_ms", is_error().alias("error")
    )
    by_second = requests.groupBy(*SECOND_KEYS, "state").agg(
        count("*").alias("requests"),
        count_if("error").alias("errors"),
        count_if(col("elapsed_ms") >= limit_ms).alias("slow"),
        count("elapsed_ms").alias("timed"),
        F.sum(col("elapsed_ms").cast("double")).alias("total_ms"),
    )
    joined_df = by_second.join(
        get_latest_samples(to_samples(stats)).select(*SECOND_KEYS, "cpu"),
        SECOND_KEYS,
        "left",
    )
    return joined_df.groupBy(
        "state", coalesce(floor_to("cpu", LOAD_BAND_WIDTH), lit(-1)).alias("cpu_band")
    ).agg(
        *[F.sum(name).alias(name) for name in ("requests", "errors", "slow")],
        safe_divide(F.sum("total_ms"), F.sum("timed")).alias("avg_ms"),
    )


def session_durations(log_df: DataFrame, cap: int = STEP_CAP) -> DataFrame:
    """Return each session's end reason and duration. The duration is null for aborted sessions."""
    requests = deduplicate_requests(log_df, "ts", "elapsed_ms", "at_end")
    end_reason = (
        when(bool_or("at_end"), "left")
        .when(F.max("seq") >= cap, "capped")
        .otherwise("aborted")
    )
    duration_us = F.max(
        unix_micros("ts") + coalesce_zero("elapsed_ms") * 1000
    ) - unix_micros(F.min("ts"))
    return requests.groupBy("session_id").agg(
        count("*").alias("requests"),
        F.min("ts").alias("started_at"),
        end_reason.alias("ending"),
        when(end_reason != "aborted", floor_div(duration_us, 1000)).alias(
            "duration_ms"
        ),
    )


def cap_sessions(log_df: DataFrame, cap: int = STEP_CAP) -> DataFrame:
    """Keep the first ``cap`` requests of each session and report how many were dropped."""
    requests = deduplicate_requests(log_df, "state", "elapsed_ms")
    numbered_df = running(
        requests, ["session_id"], "seq", step_no=tally(), steps=tally().overall()
    )
    dropped_count = greatest(col("steps") - cap, lit(0)).alias("dropped")
    capped_df = numbered_df.filter(col("step_no") <= cap)
    return capped_df.select(
        *REQUEST_KEYS, col("step_no").cast("int"), "state", "elapsed_ms", dropped_count
    )


def running_mean(log_df: DataFrame) -> DataFrame:
    """Compute the running mean response time per client thread, truncated to whole milliseconds."""
    requests = deduplicate_requests(log_df, "thread_id", "ts", "elapsed_ms")
    timed_count = tally(col("elapsed_ms").isNotNull())
    totals = running_sorted(
        requests,
        ["thread_id"],
        THREAD_ORDER,
        timed=timed_count,
        total_ms=total("elapsed_ms"),
    )
    mean = truncating_div("total_ms", nullifzero("timed")).alias("mean_ms")
    return totals.select(*REQUEST_KEYS, "thread_id", "timed", "total_ms", mean)


def to_visits(requests: DataFrame) -> DataFrame:
    """Convert each request to a single-request visit. Requires ``thread_id``, ``ts`` and the ``error`` flag."""
    return requests.selectExpr(
        "thread_id",
        "ts AS first_ts",
        "ts AS last_ts",
        "1L AS requests",
        "CAST(error AS BIGINT) AS errors",
    )


def merge_visits(visits: DataFrame, max_gap_s: int) -> DataFrame:
    """Sessionize each thread by merging visits that are at most ``max_gap_s`` seconds apart.

    Visits that start in the same time bucket of that width always merge. Pre-aggregating by bucket limits
    the window operations to a few rows per minute, regardless of the thread's request rate.
    """
    max_gap_us = max_gap_s * 1_000_000
    aggs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
    ]
    buckets = visits.groupBy(
        "thread_id", floor_div(unix_micros("first_ts"), max_gap_us).alias("span")
    ).agg(*aggs)
    with_prev_end = running(
        buckets,
        ["thread_id"],
        "span",
        busy_until=running_max(unix_micros("last_ts")).before(),
    )
    is_new_visit = ~is_true(unix_micros("first_ts") - col("busy_until") <= max_gap_us)
    numbered_df = running(
        materialize(with_prev_end), ["thread_id"], "span", visit=tally(is_new_visit)
    )
    return numbered_df.groupBy("thread_id", "visit").agg(*aggs).drop("visit")
