"""Purchase analytics and product recommendation on Apache Spark."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from basketlens.models.recommender import Recommender
from basketlens.operators.ranking import LIST_LENGTH
from basketlens.plans import deliveries, ingest, retraining, training
from basketlens.plans.scoring_run import MATRICES, full_scoring_run
from basketlens.queries import inputs
from basketlens.queries.listing import QUERIES
from basketlens.runtime import scratch_scope
from basketlens.session import session_builder
from basketlens.settings import ModelSettings, TextSettings
from basketlens.sources.exports import read_events
from basketlens.sources.score_files import StoredMatrix
from basketlens.sources.tables import SCHEMAS, read_table
from basketlens.sources.versions import Versions, publish_table
from basketlens.streaming.feeds import JOBS, create_job_from_tables

_HISTORY_MODELS = {
    "implicit": training.train_implicit_model,
    "segments": training.train_customer_segments,
}
_OFFER_MODELS = {
    "logistic": training.train_logistic_model,
    "trees": training.train_tree_ranker,
}


def _build_model_settings(args: Namespace) -> ModelSettings:
    text = TextSettings(
        ngram_range=(1, args.longest_term),
        min_df=args.min_df,
        max_df=args.max_df,
        extra_stop_words=tuple(args.ignore_word),
    )
    return ModelSettings(args.factors, args.cold_threshold, text)


def _read_exports(
    spark: SparkSession, args: Namespace, incremental: bool = False
) -> DataFrame:
    if args.format == "parquet":
        return spark.read.schema(SCHEMAS["event_exports"]).parquet(args.exports)
    registry = f"{args.output}/export_files" if incremental else None
    return read_events(spark, args.exports, args.format == "jsonl", registry)


def _fit_recommender(spark: SparkSession, args: Namespace) -> Recommender:
    stop_words = read_table(spark, args.data, "stop_words")
    return Recommender.fit(
        inputs.history(spark, args.data), stop_words, _build_model_settings(args)
    )


def _load_matrix(spark: SparkSession, args: Namespace) -> StoredMatrix:
    return StoredMatrix(
        spark, Versions(spark, f"{args.output}/{args.matrix}").current()
    )


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """From JSON exports to the three score matrices and their errors; resumes a stopped run."""
    stop_words = (
        spark.read.text(args.stop_words).toDF("word") if args.stop_words else None
    )
    return full_scoring_run(
        _read_exports(spark, args), args.output, stop_words, _build_model_settings(args)
    )


def explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the exports not seen before, and report on all loaded lines."""
    return ingest.explore_exports(
        _read_exports(spark, args, incremental=True), args.output
    )


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the exports not seen before into the stored ratings of the purchase history."""
    purchases = read_table(spark, args.data, "purchases")
    return ingest.merge_exports_into_ratings(
        purchases, _read_exports(spark, args, incremental=True), args.output
    )


def recommend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish every customer's next products from the purchase history."""
    return deliveries.publish_recommendations(
        _fit_recommender(spark, args), args.output, args.top
    )


def triples(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the final scores of the requested pairs as CSV triples, with the id lists."""
    requests = read_table(spark, args.data, "score_requests")
    return deliveries.deliver_score_triples(
        _fit_recommender(spark, args), requests, args.output
    )


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit one of the learned models, and publish it and its predictions."""
    if args.model in _HISTORY_MODELS:
        predictions = _HISTORY_MODELS[args.model](
            inputs.history(spark, args.data), args.output
        )
    elif args.model in _OFFER_MODELS:
        offers = read_table(spark, args.data, "offer_outcomes")
        predictions = _OFFER_MODELS[args.model](
            inputs.fit_default_recommender(spark, args.data), offers, args.output
        )
    else:
        tables = (
            read_table(spark, args.data, name)
            for name in ("purchases", "offer_outcomes")
        )
        predictions = training.train_deep_model(*tables, args.output)
    return publish_table(predictions, f"{args.output}/{args.model}_predictions")


def rerank(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn to order candidates from the exported purchases, and publish the ranker and its lists."""
    tables = (
        read_table(spark, args.data, name)
        for name in ("purchases", "stop_words", "event_exports")
    )
    return training.rerank_recommendations(
        *tables, inputs.load_feed_lines(spark, args.data), args.output
    )


def retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refit on history, exports and feed, and publish the lists of whichever model grades better."""
    return retraining.retrain_and_promote(
        *inputs.load_retraining_tables(spark, args.data),
        args.output,
        _build_model_settings(args),
    )


def grade(spark: SparkSession, args: Namespace) -> DataFrame:
    """Grade a matrix that 'score' wrote to the output folder against the offer outcomes."""
    offers = read_table(spark, args.data, "offer_outcomes")
    return deliveries.grade_score_matrix(_load_matrix(spark, args), offers, args.output)


def transpose(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish a matrix that 'score' wrote to the output folder as labelled cells, by product."""
    return deliveries.transpose_scores(_load_matrix(spark, args), args.output)


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume a streaming job; without --every it stops once it has caught up."""
    job = create_job_from_tables(JOBS[args.job], spark, args.data, args.output)
    return job.run(processingTime=args.every) if args.every else job.catch_up()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the ready-made queries, and publish its result under its name."""
    return publish_table(
        QUERIES[args.name](spark, args.data), f"{args.output}/{args.name}"
    )


def _build_parser() -> ArgumentParser:
    exports, data, model = (ArgumentParser(add_help=False) for _ in range(3))
    exports.add_argument(
        "--exports", required=True, help="export files, or a table with a file to a row"
    )
    exports.add_argument(
        "--format", choices=["json", "jsonl", "parquet"], default="json"
    )
    data.add_argument("--data", required=True, help="folder of the input tables")
    model.add_argument("--factors", type=int, default=ModelSettings.n_factors)
    model.add_argument(
        "--cold-threshold", type=int, default=ModelSettings.cold_threshold
    )
    model.add_argument(
        "--longest-term", type=int, default=TextSettings.ngram_range[1], help="in words"
    )
    model.add_argument("--min-df", type=float, default=TextSettings.min_df)
    model.add_argument("--max-df", type=float, default=TextSettings.max_df)
    model.add_argument(
        "--ignore-word", action="append", default=[], help="an extra stop word"
    )

    parser = ArgumentParser(prog="basketlens", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable[[SparkSession, Namespace], DataFrame], *uses: ArgumentParser
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__, parents=uses, help=run.__doc__, description=run.__doc__
        )
        added.add_argument("--output", required=True, help="folder to publish to")
        added.set_defaults(run=run)
        return added

    command(score, exports, model).add_argument(
        "--stop-words", help="text file with a word to a line"
    )
    command(explore, exports)
    command(merge, exports, data)
    command(recommend, data, model).add_argument("--top", type=int, default=LIST_LENGTH)
    command(triples, data, model)
    command(train, data).add_argument(
        "model", choices=[*_HISTORY_MODELS, *_OFFER_MODELS, "deep"]
    )
    command(rerank, data)
    command(retrain, data, model)
    command(grade, data).add_argument(
        "--matrix", choices=MATRICES, default="hybrid_filter"
    )
    command(transpose).add_argument(
        "--matrix", choices=MATRICES, default="collab_filter"
    )
    streams = command(stream, data)
    streams.add_argument("job", choices=JOBS)
    streams.add_argument(
        "--every", help="keep running with this trigger interval, such as '1 minute'"
    )
    command(query, data).add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of what it published."""
    args = _build_parser().parse_args(argv)
    spark = session_builder().getOrCreate()
    with scratch_scope(spark):
        args.run(spark, args).show(truncate=False)
