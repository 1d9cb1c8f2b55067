"""Run the lending jobs from the command line. The exit status is 1 if the quality gate fails."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from creditloom.catalog import discover_queries
from creditloom.features.keyed import KeyedFeatures
from creditloom.features.store import ALL_GROUPS, FeatureStore
from creditloom.lake.profile import table_stats
from creditloom.plans import layers
from creditloom.plans.full_run import backfill_lake, run_all
from creditloom.quality.gate import last_validation_failed
from creditloom.registry.cards import flatten_cards, read_card_index
from creditloom.registry.store import Registry
from creditloom.reports import findings, policy
from creditloom.scoring.watchlist import publish_watchlist
from creditloom.session import build_session
from creditloom.sources.inputs import Events, read_events, read_input
from creditloom.sources.streams import stream_input
from creditloom.sources.workspace import Workspace
from creditloom.streaming import jobs
from creditloom.streaming.ingestion import (
    LineSource,
    make_table_line_source,
    topic_files,
)
from creditloom.training.experiment import TrainingRun, get_run_index
from creditloom.training.retraining import retrain_all
from creditloom.warehouse.tables import HIGH_RISK_GRADES

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100
MAX_COLUMN_WIDTH = 60

STREAMING_JOBS = {
    "mart": lambda workspace, events, interval: jobs.maintain_mart(
        workspace, events, interval
    ),
    "alerts": lambda workspace, events, interval: jobs.emit_alerts(
        workspace, events.signals, interval
    ),
    "features": lambda workspace, events, interval: jobs.maintain_online_store(
        workspace, events.signals, interval
    ),
    "repayments": lambda workspace, events, interval: jobs.deduplicate_repayments(
        workspace, events.repayments, interval
    ),
    "collections": lambda workspace, events, interval: jobs.maintain_collections(
        workspace, events.repayments, interval
    ),
    "delinquency": lambda workspace, events, interval: jobs.track_first_delinquency(
        workspace, events.repayments, interval
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    return options.run(options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("creditloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, needs_workspace: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if needs_workspace:
            subparser.add_argument("workspace", help="root folder of the stored tables")
            subparser.set_defaults(
                run=lambda options: handler(
                    Workspace(build_session(), options.workspace), options
                )
            )
        return subparser

    def add_line_source_args(
        subparser: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--topic-files", help="folder of <topic>*.jsonl files"
        )
        source_group.add_argument(
            "--data-dir", help="data folder with a topic_lines table"
        )
        return subparser

    add_command("load", _cmd_load).add_argument("data_dir")
    add_line_source_args(add_command("warehouse", _cmd_warehouse))
    add_command("features", _cmd_features)
    train_parser = add_command("train", _cmd_train)
    train_parser.add_argument("--run-id")
    train_parser.add_argument(
        "--force", action="store_true", help="train although a quality check has failed"
    )
    add_line_source_args(add_command("all", _cmd_all)).add_argument(
        "--run-id", required=True, help="repeat an id to resume its run"
    )
    add_command("lake", _cmd_lake)
    add_command("findings", _cmd_findings)
    policy_parser = add_command("policy", _cmd_policy)
    policy_parser.add_argument(
        "--bar", nargs="*", default=HIGH_RISK_GRADES, metavar="GRADE"
    )
    policy_parser.add_argument(
        "--min-tenure", type=int, default=policy.MIN_TENURE, metavar="MONTHS"
    )
    lookup_parser = add_command("lookup", _cmd_lookup)
    lookup_parser.add_argument("customer_id")
    lookup_parser.add_argument(
        "--groups", nargs="+", default=ALL_GROUPS, choices=ALL_GROUPS
    )
    add_command("publish", _publish)
    fetch_parser = add_command("fetch", _cmd_fetch)
    fetch_parser.add_argument("customer_ids", nargs="+")
    fetch_parser.add_argument(
        "--groups", nargs="+", default=ALL_GROUPS, choices=ALL_GROUPS
    )
    add_command("describe", _cmd_describe)
    add_command("runs", _cmd_runs)
    add_command("models", _cmd_models)
    add_command("adopt", _cmd_adopt).add_argument(
        "source", help="a data folder, or a .json list of model cards"
    )
    add_command("promote", _cmd_promote).add_argument("model_id")
    add_command("retrain", _cmd_retrain)
    add_command("score", _cmd_score)
    add_command("watchlist", _cmd_watchlist)
    stream_parser = add_command("stream", _cmd_stream)
    stream_parser.add_argument("table", choices=STREAMING_JOBS)
    stream_parser.add_argument("data_dir")
    stream_parser.add_argument(
        "--every",
        help="keep running and look for new files at this interval, e.g. '1 minute'",
    )
    add_command("queries", _queries, needs_workspace=False)
    query_parser = add_command("query", _cmd_query, needs_workspace=False)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    return parser


def _cmd_load(workspace: Workspace, options) -> None:
    """Backfill the lake from the event tables in a data directory."""
    backfill_lake(workspace, read_events(workspace.spark, options.data_dir))
    _show_results(table_stats(workspace))


def _cmd_warehouse(workspace: Workspace, options) -> None:
    """Layer 1: ingest new topic lines and rebuild the warehouse."""
    _show_results(layers.run_data_layer(workspace, _get_line_source(options)))


def _cmd_features(workspace: Workspace, _options) -> int:
    """Layer 2: rebuild and validate the features, and publish them if all checks pass."""
    validation_result, summary_df = layers.run_feature_layer(workspace)
    _show_results(summary_df)
    return int(not validation_result.gate_open)


def _cmd_train(workspace: Workspace, options) -> int:
    """Layer 3: prepare data, train, register the tree model and promote it if its AUC is high enough."""
    if not options.force and last_validation_failed(workspace):
        log.error(
            "the features failed their validation; repair them, or train with --force"
        )
        return 1
    layers.run_model_layer(workspace, options.run_id)
    _cmd_models(workspace, options)
    return 0


def _cmd_all(workspace: Workspace, options) -> int:
    """Run the three layers in order, skipping stages this run has already completed."""
    stages_df = run_all(
        workspace, _get_line_source(options), TrainingRun(workspace, options.run_id)
    )
    _show_results(stages_df)
    return int(not stages_df.filter("status = 'failed'").isEmpty())


def _cmd_lake(workspace: Workspace, _options) -> None:
    """Show each lake table's rows, columns and version."""
    _show_results(table_stats(workspace))


def _cmd_findings(workspace: Workspace, _options) -> None:
    """Write the full grade, channel and cohort reports to `reports`, and show them with the portfolio summary."""
    reports = findings.publish_findings(workspace).values()
    _show_results(
        findings.summarize_portfolio(workspace.mart().read()),
        *(report.orderBy("row_no") for report in reports),
    )


def _cmd_policy(workspace: Workspace, options) -> None:
    """Show the impact of excluding the given risk grades and short-tenure loans."""
    scenarios_df = policy.compare_to_baseline(
        workspace.mart().read(),
        policy.build_policy_filter(options.bar, options.min_tenure),
    )
    _show_results(policy.compute_policy_impact(scenarios_df))


def _cmd_lookup(workspace: Workspace, options) -> None:
    """Print one customer's features as JSON."""
    print(
        json.dumps(FeatureStore(workspace).online(options.groups, options.customer_id))
    )


def _publish(workspace: Workspace, _options) -> None:
    """Publish a hash-partitioned copy of the stored feature groups for `fetch`."""
    _show_results(
        KeyedFeatures(workspace).publish().read().groupBy("feature_group").count()
    )


def _cmd_fetch(workspace: Workspace, options) -> None:
    """Print the given customers' published features as JSON lines, reading only the matching partitions."""
    for row in (
        KeyedFeatures(workspace).lookup(options.groups, options.customer_ids).collect()
    ):
        print(json.dumps(row.asDict()))


def _cmd_describe(workspace: Workspace, _options) -> None:
    """Show the feature groups and their feature statistics."""
    store = FeatureStore(workspace)
    _show_results(
        store.catalog(), store.statistics().orderBy("feature_group", "feature")
    )


def _cmd_runs(workspace: Workspace, _options) -> None:
    """Show the settings and metrics of the training runs, newest first."""
    _show_results(
        get_run_index(workspace)
        .read()
        .drop("features")
        .orderBy("finished", "model", ascending=False)
    )


def _cmd_models(workspace: Workspace, _options) -> None:
    """Show the registered models."""
    _show_results(
        flatten_cards(Registry(workspace).cards()).orderBy(
            "model_name", "model_version"
        )
    )


def _cmd_adopt(workspace: Workspace, options) -> None:
    """Initialize the registry from the cards and models in a data directory, or from a JSON list of model cards."""
    if options.source.endswith(".json"):
        source_dfs = [read_card_index(workspace.spark, options.source)]
    else:
        table_names = ("model_cards", "model_nodes", "model_weights")
        source_dfs = [
            read_input(workspace.spark, options.source, name) for name in table_names
        ]
    Registry(workspace).start_from(*source_dfs)
    _cmd_models(workspace, options)


def _cmd_promote(workspace: Workspace, options) -> None:
    """Promote a model to champion for its model name."""
    Registry(workspace).promote(options.model_id)
    _cmd_models(workspace, options)


def _cmd_retrain(workspace: Workspace, _options) -> None:
    """Train a challenger for each registered model name, using whichever of its features are available."""
    _show_results(retrain_all(workspace))


def _cmd_score(workspace: Workspace, _options) -> None:
    """Score every customer with the champion model and store the scores."""
    _show_results(
        layers.score_portfolio(workspace).groupBy("model_id", "predicted").count()
    )


def _cmd_watchlist(workspace: Workspace, _options) -> None:
    """Write the watchlist of at-risk customers in good standing to `reports`, and show the top rows."""
    _show_results(
        publish_watchlist(workspace, *Registry(workspace).champion()).orderBy(
            "watch_rank"
        )
    )


def _cmd_stream(workspace: Workspace, options) -> None:
    """Update a streaming table from the event table files in a data directory."""
    events = Events.per_topic(
        lambda topic: stream_input(workspace.spark, options.data_dir, topic.name)
    )
    _show_results(
        STREAMING_JOBS[options.table](workspace, events, options.every).read()
    )


def _queries(_options) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _cmd_query(options) -> None:
    """Run a named query against a data directory."""
    result_df = discover_queries()[options.name](build_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show_results(result_df)


def _get_line_source(options) -> LineSource:
    return (
        topic_files(options.topic_files)
        if options.topic_files
        else make_table_line_source(options.data_dir)
    )


def _show_results(*dfs: DataFrame) -> None:
    for df in dfs:
        df.show(MAX_DISPLAY_ROWS, MAX_COLUMN_WIDTH)
