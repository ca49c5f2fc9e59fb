"""Run jobs from the command line. Input paths ending in .parquet are read as Parquet, others as CSV with a header."""

import datetime
import importlib
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from moodtide import queries
from moodtide.ml.classifier import TASKS
from moodtide.ml.context_lemmas import ContextLemmatizer
from moodtide.operators.labelling import enrich_posts, with_sentiment
from moodtide.operators.quality import validate_posts
from moodtide.operators.table import PRIVATE_COLUMNS, filter_keywords
from moodtide.operators.text import DictionaryLemmatizer, Lemmatizer
from moodtide.operators.topics import keyword_report, build_topic_matcher
from moodtide.operators.trends import (
    PEAK_HALF_WIDTH_DAYS,
    daily_net_sentiment,
    with_day,
)
from moodtide.plans import (
    ingestion,
    labelling,
    reporting,
    scoring,
    storage,
    training,
    workflows,
)
from moodtide.session import get_session
from moodtide.sources.lines import read_lines, read_lines_stream
from moodtide.sources.schemas import (
    FEED_COLUMNS,
    POST_COLUMNS,
    REQUEST_COLUMNS,
    build_schema,
)
from moodtide.sources.tables import read_input
from moodtide.streaming.aggregates import (
    DailySentiment,
    LatestPosts,
    PeakWindow,
    TopicWindows,
)
from moodtide.streaming.feeds import read_parquet_stream
from moodtide.streaming.rows import (
    IngestCsvFiles,
    EnrichFeed,
    LateArrivals,
    ScoreRequests,
)

MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. If it returns a DataFrame, write it to the ``--save`` path if given, else show its first rows."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("moodtide").setLevel(logging.INFO)
    try:
        result = args.run(SparkSession.getActiveSession() or get_session(), args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(1, f"error: {error}\n")
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=80)


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in ``queries`` by name. Each takes a SparkSession and a data directory."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if module_info.name not in ("inputs", "sql"):
            module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries_by_name[name] = function
    return queries_by_name


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Preprocess raw posts to add the filtered text required for labelling."""
    stop_words = (
        read_input(spark, args.stop_words, ["word"]) if args.stop_words else None
    )
    labelling.prepare(spark, args.input, args.output, stop_words)


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Add lemmas, a sentiment and a content type to posts and write them as CSV."""
    labelling.enrich(
        spark,
        args.input,
        args.output,
        _lemmatizer(spark, args),
        args.single_file,
        args.whole_words,
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Drop identifying columns from labelled posts and write the result as CSV."""
    labelling.publish(spark, args.input, args.output, args.drop, args.single_file)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the trend dashboard metrics from published posts."""
    return reporting.report(spark, args.input, args.half_width)


def _polarity_counts(spark: SparkSession, args: Namespace) -> None:
    """Write post counts by source polarity as a tab-separated file."""
    reporting.write_polarity_counts(
        read_input(spark, args.input, ["target"]), args.output
    )


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find posts matching any of the keywords and label their sentiment."""
    posts = read_input(spark, args.input, ["text"])
    return with_sentiment(
        filter_keywords(posts, args.keywords, whole_words=args.whole_words)
    )


def _search_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report sentiment, authors and peak day per keyword and across all keywords, compared with unmatched posts."""
    posts = read_input(spark, args.input, ["date_text", "user_name", "text"])
    return keyword_report(posts, args.keywords, args.whole_words)


def _search_trend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute daily and weekly sentiment for posts matching any of the keywords."""
    posts = read_input(spark, args.input, ["date_text", "text"])
    matched_posts = filter_keywords(posts, args.keywords, whole_words=args.whole_words)
    return daily_net_sentiment(with_sentiment(with_day(matched_posts)))


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count posts with missing text, unparseable dates, invalid polarities or duplicate ids."""
    return validate_posts(read_input(spark, args.input))


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save the text classifier, and report its held-out accuracy."""
    df = read_input(spark, args.input)
    task = TASKS[args.label]
    if args.preview:
        training.preview_features(df, text=task.text_column).show(truncate=40)
    return training.train_classifier(df, args.model, task, _get_key_column(df)).metrics


def _promote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a candidate classifier and promote it only if it matches or beats the saved model on held-out data."""
    df = read_input(spark, args.input)
    return training.promote_classifier(
        df, args.model, TASKS[args.label], _get_key_column(df)
    ).metrics


def _tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune the sentiment model's regularization with cross-validation and save the best model."""
    return training.tune_classifier(read_input(spark, args.input), args.model)


def _backtest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backtest the sentiment model, reporting each month's accuracy after training on the preceding months."""
    return training.backtest_classifier(
        read_input(spark, args.input, ["date_text"])
    ).metrics


def _train_binary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save a positive-versus-rest neural network, and report its accuracy and log loss."""
    return training.train_network(
        read_input(spark, args.input), args.model, args.network
    ).metrics


def _train_tagger(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a lemmatizer for --tagger on annotated sentences, and report its held-out accuracy."""
    return training.train_lemmatizer(read_input(spark, args.input), args.model).metrics


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict the sentiment of texts with a saved model."""
    texts = args.text or read_input(spark, args.input, ["text"])
    return scoring.score(spark, args.model, texts, _lemmatizer(spark, args))


def _posts_to_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label, publish and report on posts in a single resumable workflow."""
    return workflows.posts_to_report(
        spark, args.input, args.dictionary, args.work_dir, args.half_width
    )


def _posts_to_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label posts and train a model on those labels in a single resumable workflow."""
    return workflows.posts_to_model(
        spark, args.input, args.dictionary, args.work_dir
    ).metrics


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV files into a typed table and quarantine invalid lines."""
    ingestion.ingest(read_lines(spark, args.input), args.posts, args.quarantine)


def _store_by_day(spark: SparkSession, args: Namespace) -> None:
    """Append posts to a table partitioned by day, or overwrite the specified days."""
    posts = read_input(spark, args.input, ["post_id", "date_text", "user_name", "text"])
    storage.store_by_day(posts, args.table, args.replace)


def _store(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the posts table (the target of merge-feed) with the input posts."""
    storage.posts_table(spark, args.table).replace(
        read_input(spark, args.input, POST_COLUMNS)
    )


def _merge_feed(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest record for each post into the posts table. Pass a lemmatizer if the table is labelled."""
    feed = read_input(spark, args.input, FEED_COLUMNS)
    if args.dictionary or args.tagger:
        feed = enrich_posts(feed, _lemmatizer(spark, args), args.whole_words)
    storage.merge_feed(storage.posts_table(spark, args.table), feed)


def _refresh_counts(spark: SparkSession, args: Namespace) -> None:
    """Refresh the stored daily sentiment counts from the posts table."""
    storage.refresh_counts(
        storage.daily_counts_table(spark, args.counts),
        storage.posts_table(spark, args.table),
    )


def _relabel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Relabel the posts table using whole-word matching, and count the posts that change class."""
    return storage.relabel(storage.posts_table(spark, args.table))


_STREAMING_JOBS = {
    "csv-drops": lambda spark, args: IngestCsvFiles(spark, args.folder),
    "enrich": lambda spark, args: EnrichFeed(
        spark, args.folder, _lemmatizer(spark, args)
    ),
    "daily-sentiment": lambda spark, args: DailySentiment(spark, args.folder),
    "latest-posts": lambda spark, args: LatestPosts(spark, args.folder),
    "late-arrivals": lambda spark, args: LateArrivals(spark, args.folder),
    "peak-window": lambda spark, args: PeakWindow(spark, args.folder),
    "topic-windows": lambda spark, args: TopicWindows(
        spark,
        args.folder,
        build_topic_matcher(
            read_input(
                spark, _get_required_option(args, "topics"), ["topic", "keyword"]
            )
        ),
    ),
    "score": lambda spark, args: ScoreRequests(
        spark,
        args.folder,
        _get_required_option(args, "model"),
        _lemmatizer(spark, args),
    ),
}


def _live(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on new files in the input directory, writing tables and checkpoints to the job directory."""
    if args.job == "csv-drops":
        stream = read_lines_stream(spark, args.inbox)
    else:
        stream = read_parquet_stream(
            spark,
            args.inbox,
            build_schema(REQUEST_COLUMNS if args.job == "score" else FEED_COLUMNS),
        )
    _STREAMING_JOBS[args.job](spark, args).start(
        stream, args.interval
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a directory of Parquet tables."""
    available_queries = get_available_queries()
    if args.name not in available_queries:
        raise ValueError(
            f"There is no query {args.name}; choose from {', '.join(sorted(available_queries))}"
        )
    return available_queries[args.name](spark, args.data_dir)


def _lemmatizer(spark: SparkSession, args: Namespace) -> Lemmatizer:
    if args.tagger:
        return ContextLemmatizer.load(spark, args.tagger)
    return DictionaryLemmatizer(
        read_input(spark, _get_required_option(args, "dictionary"), ["form", "lemma"])
    )


def _get_key_column(df: DataFrame) -> str:
    return "post_id" if "post_id" in df.columns else training.SAMPLE_ID


def _get_required_option(args: Namespace, option: str) -> str:
    if not getattr(args, option):
        raise ValueError(f"This job needs --{option}")
    return getattr(args, option)


_ARGUMENTS = {
    "input": {"help": "file or folder to read"},
    "output": {"help": "folder to write; earlier content is replaced"},
    "model": {"help": "folder of the saved model"},
    "dictionary": {"help": "table of word forms and their lemmas"},
    "work_dir": {
        "help": "folder for the output of all stages; give the same one to resume"
    },
    "posts": {"help": "table that the good lines are added to"},
    "quarantine": {"help": "table that the bad lines are added to"},
    "table": {"help": "folder of the stored posts"},
    "counts": {"help": "folder of the stored counts"},
    "keywords": {
        "nargs": "+",
        "help": "words or phrases, taken literally and in any case",
    },
    "job": {"choices": list(_STREAMING_JOBS)},
    "inbox": {
        "help": "watched folder: CSV files for csv-drops, otherwise Parquet files"
    },
    "folder": {
        "help": "where the job keeps its tables and progress; give the same one to resume"
    },
    "name": {"help": "one of the queries below"},
    "data_dir": {"help": "folder that holds posts.parquet and the other tables"},
    "--stop-words": {"help": "table of words to leave out"},
    "--dictionary": {"help": "table of word forms and their lemmas"},
    "--tagger": {"help": "lemmatizer saved by train-tagger, instead of a dictionary"},
    "--single-file": {
        "action": "store_true",
        "help": "deliver one CSV file; only for small results",
    },
    "--drop": {
        "nargs": "+",
        "default": PRIVATE_COLUMNS,
        "metavar": "COLUMN",
        "help": "columns to remove",
    },
    "--replace": {
        "nargs": "+",
        "type": datetime.date.fromisoformat,
        "default": (),
        "metavar": "DAY",
    },
    "--half-width": {
        "type": int,
        "default": PEAK_HALF_WIDTH_DAYS,
        "help": "days to either side of the busiest day",
    },
    "--whole-words": {"action": "store_true", "help": "don't match inside other words"},
    "--label": {
        "choices": list(TASKS),
        "default": "sentiment",
        "help": "column to learn",
    },
    "--preview": {"action": "store_true", "help": "first show five featurized rows"},
    "--network": {"choices": list(training.NETWORKS), "default": "perceptron"},
    "--interval": {
        "help": "keep running and take a batch this often, such as '1 minute'"
    },
    "--topics": {"help": "table of topics and their keywords"},
    "--model": {"help": "saved sentiment model"},
    "--save": {
        "metavar": "FOLDER",
        "help": "write the result to this new folder as Parquet",
    },
}
_COMMANDS = {
    "prepare": (_prepare, "input output --stop-words"),
    "enrich": (
        _enrich,
        "input output --dictionary --tagger --whole-words --single-file",
    ),
    "publish": (_publish, "input output --drop --single-file"),
    "report": (_report, "input --half-width --save"),
    "polarity-counts": (_polarity_counts, "input output"),
    "search": (_search, "input keywords --whole-words --save"),
    "search-report": (_search_report, "input keywords --whole-words --save"),
    "search-trend": (_search_trend, "input keywords --whole-words --save"),
    "validate": (_validate, "input --save"),
    "train": (_train, "input model --label --preview --save"),
    "promote": (_promote, "input model --label --save"),
    "tune": (_tune, "input model --save"),
    "backtest": (_backtest, "input --save"),
    "train-binary": (_train_binary, "input model --network --save"),
    "train-tagger": (_train_tagger, "input model --save"),
    "score": (_score, "model --dictionary --tagger --save"),
    "posts-to-report": (
        _posts_to_report,
        "input dictionary work_dir --half-width --save",
    ),
    "posts-to-model": (_posts_to_model, "input dictionary work_dir --save"),
    "ingest": (_ingest, "input posts quarantine"),
    "store-by-day": (_store_by_day, "input table --replace"),
    "store": (_store, "input table"),
    "merge-feed": (_merge_feed, "input table --dictionary --tagger --whole-words"),
    "refresh-counts": (_refresh_counts, "table counts"),
    "relabel": (_relabel, "table --save"),
    "live": (
        _live,
        "job inbox folder --interval --dictionary --tagger --topics --model",
    ),
    "query": (_query, "name data_dir --save"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="moodtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    input_group = subparsers.choices["score"].add_mutually_exclusive_group(
        required=True
    )
    input_group.add_argument("--input", help="table with a text column")
    input_group.add_argument("--text", nargs="+", help="texts to score")
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}"
        for name, query in sorted(get_available_queries().items())
    )
    return parser
