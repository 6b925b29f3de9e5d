"""Command-line interface. A job's required parameters become positional arguments and the rest become options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from foreshock.jobs import (
    aggregation,
    clients,
    ingest,
    judging,
    learning,
    live,
    result_files,
)
from foreshock.plans.catalogue import QUERIES
from foreshock.session import build_session
from foreshock.sources.storage import replace_table


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> None:
    """Run a predefined query on a directory of tables and either write the result or show its first rows."""
    result = QUERIES[name](spark, data_dir)
    if output_dir:
        replace_table(result, output_dir)
    else:
        result.show(truncate=60)


COMMANDS: dict[str, Callable] = {
    "query": run_query,
    "parse-responses": ingest.parse_responses,
    "parse-stats": ingest.parse_stats,
    "fill-topic": ingest.fill_topic,
    "load-feed": ingest.load_feed,
    "export-feed": ingest.export_feed,
    "load-training-logs": ingest.load_training_logs,
    "load-sweep-reports": ingest.load_sweep_reports,
    "import-results": result_files.import_results,
    "publish-responses": clients.publish_responses,
    "report-run": clients.report_run,
    "backfill": aggregation.backfill,
    "merge-late": aggregation.merge_late,
    "audit-holding": aggregation.audit_holding,
    "train": learning.train_models,
    "fit": learning.fit_models,
    "evaluate": learning.evaluate_model,
    "compare": learning.compare_versions,
    "compare-fleet": learning.compare_for_fleet,
    "fit-confidence": learning.fit_confidence,
    "forecast-confidence": learning.forecast_with_confidence,
    "outlook": learning.forecast_outlook,
    "sweep-models": learning.sweep_models,
    "verdicts": learning.messages_to_verdicts,
    "fit-transitions": learning.fit_transitions,
    "fit-contexts": learning.fit_contexts,
    "forecast-contexts": learning.forecast_by_context,
    "score-contexts": learning.score_by_context,
    "choose-order": learning.choose_context_order,
    "forecast": learning.forecast_load,
    "learn-risk": learning.learn_violation_risk,
    "raise-alarms": judging.raise_alarms,
    "sweep": judging.sweep_thresholds,
    "live-aggregate": live.aggregate,
    "catch-up": live.catch_up,
    "live-train": live.train,
    "live-watch": live.watch,
    "live-forecast": live.forecast,
    "live-chain": live.run_chain,
    "live-violations": live.announce_violations,
    "live-rollup": live.roll_up,
    "live-dedupe": live.dedupe_samples,
    "live-upsert": live.upsert_samples,
    "live-count": live.count_messages,
    "live-visits": live.cut_visits,
    "live-transitions": live.learn_transitions,
    "live-novelty": live.alarm_on_novelty,
    "live-contexts": live.alarm_on_context,
    "live-outcomes": live.settle_alarms,
    "live-match": live.match_alarms,
    "live-join": live.join_alarms,
    "live-quality": live.report_quality,
    "progress": live.show_progress,
    "lag": live.show_lag,
    "latency": live.show_latency,
    "drift": live.show_drift,
}

OPTION_HELP = {
    "block_records": "consecutive records that are resampled together",
    "close_by": '"time" or "count": whether a second waits for a far enough one, or for enough later ones',
    "coverage": "the least chance with which the load stays in its forecast range",
    "delay": "seconds that the aggregator holds open",
    "every": 'keep running and look for input at this interval, such as "10 seconds"',
    "folder_topic": "the feed is a folder of published messages, and not of text files",
    "forward_to": "a further topic to send the messages to, such as kafka://host:9092/responsetime",
    "horizon_s": "seconds within which a violation makes an alarm true",
    "input_ends": "no more input will come, so finish what is still waiting",
    "lateness_s": "seconds for which a record waits for older ones that may still come",
    "limit_ms": "response time from which a request breaks the service level",
    "lookahead": "records within which a violation makes an alarm true",
    "max_ahead_s": "a message stamped more than this after its arrival is invalid",
    "max_messages": "the most messages that one batch takes from both topics together",
    "max_order": "the most readings in a context",
    "max_pause_s": "a longer pause begins a new visit",
    "max_wait_s": "stop waiting for a silent topic after this long, and lose what it sends for closed seconds",
    "min_support": "a context with fewer successors is pruned",
    "models": "a list of model[@version][:threshold], such as 1,2:0.99,3@4,1@previous",
    "ordered_by": '"series", "partition" or "topic": within what the topics keep the order of arrival',
    "output_dir": "write the result here as a table",
    "overload_cpu": "processor load, in whole percent, from which a server is overloaded",
    "partitions": "how many partitions the topic has",
    "resamples": "how often the blocks are weighed anew",
    "save_every": "records of a series per saved model version",
    "seed": "chooses the resamples",
    "segment_messages": "the most messages in one file, and so the least that a batch can be limited to",
    "slowest": "how many rows to show",
    "start": '"earliest" or "latest": where to begin in a topic on the first run',
    "steps": "count pairs of readings up to this many places apart",
    "surprise_bits": "a reading alarms if its chance was less than one in 2 to this power",
    "threshold": "a score above this raises an alarm",
    "timed": "store each record's start and finish, for the command latency",
    "versions": "how many of the last versions to save",
    "worst": "how many rows to show",
}


def add_command(
    subparsers: argparse._SubParsersAction,
    name: str,
    job: Callable,
    help_map: Mapping[str, str],
) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        help_text = help_map.get(parameter.name, "")
        if default is parameter.empty:
            choices = QUERIES if job is run_query and parameter.name == "name" else None
            parser.add_argument(parameter.name, choices=choices, metavar=parameter.name)
        elif default is False:
            parser.add_argument(option, action="store_true", help=help_text)
        elif default is None:
            parser.add_argument(option, help=help_text)
        else:
            parser.add_argument(
                option,
                type=type(default),
                default=default,
                help=f"{help_text} (default: {default})",
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="foreshock", description="Early warning of service-level violations."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, job in COMMANDS.items():
        add_command(subparsers, name, job, OPTION_HELP)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    if command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("foreshock").setLevel(logging.INFO)
    COMMANDS[command](build_session(), **args)
