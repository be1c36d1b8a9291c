"""Groups of command-line options. Each function adds one group to a command."""

from argparse import ArgumentParser
from datetime import timedelta

from tidings import settings
from tidings.operators import feeds, salvage
from tidings.plans.registry import named_queries
from tidings.sources.fetch import FetchPolicy
from tidings.sources.topics import EARLIEST, LATEST
from tidings.streaming.watching import WATCHER_JOBS

READERS = {"plain": feeds.parse_entries, "forgiving": salvage.salvage_entries}


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _add_duration_argument(
    parser: ArgumentParser, flag: str, default: timedelta, description: str
) -> None:
    help_text = f"{description} (default: {default.total_seconds():g})"
    parser.add_argument(
        flag, type=_parse_seconds, default=default, metavar="SECONDS", help=help_text
    )


def spark(parser: ArgumentParser) -> None:
    """Add the Spark session configuration option."""
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )


def add_job_arguments(parser: ArgumentParser) -> None:
    """Add the Spark configuration and output root options shared by all jobs."""
    spark(parser)
    parser.add_argument(
        "--root", required=True, help="folder or URI for outputs and checkpoints"
    )


def topic(parser: ArgumentParser) -> None:
    """Add the article topic option."""
    parser.add_argument(
        "--topic", required=True, help="kafka://host:port/name, or a folder"
    )


def service(parser: ArgumentParser) -> None:
    """Add the options shared by long-running commands."""
    topic(parser)
    parser.add_argument(
        "--once", action="store_true", help="do what is due now, then stop"
    )


def start(parser: ArgumentParser) -> None:
    """Add the starting offsets option, used when a job has no checkpoint yet."""
    parser.add_argument(
        "--start",
        choices=(LATEST, EARLIEST),
        default=LATEST,
        help="where a new job begins",
    )


def selection(parser: ArgumentParser) -> None:
    """Add the relevance filter and summary length options."""
    parser.add_argument(
        "--keywords", nargs="+", default=settings.KEYWORDS, metavar="WORD"
    )
    parser.add_argument(
        "--relevance-model",
        metavar="PATH",
        help="a learnt filter in place of the keywords",
    )
    parser.add_argument(
        "--summary-length", type=int, default=settings.MAX_SUMMARY_LENGTH, metavar="N"
    )


def entries(parser: ArgumentParser) -> None:
    """Add the options for reading parsed feed entries and selecting which to publish."""
    parser.add_argument(
        "--entries",
        required=True,
        metavar="PATH",
        help="parsed feed entries, as Parquet",
    )
    selection(parser)


def collector(parser: ArgumentParser) -> None:
    """Add the feed polling and article selection options."""
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--feed",
        action="append",
        metavar="URL",
        help="a feed (default: a starter list)",
    )
    source_group.add_argument(
        "--feeds",
        metavar="PATH",
        help="a feed list: Parquet, or .txt with one URL a line",
    )
    source_group.add_argument(
        "--snapshots",
        metavar="PATH",
        help="already fetched documents, instead of polling",
    )
    selection(parser)
    parser.add_argument(
        "--timeout", type=float, default=FetchPolicy.timeout_seconds, metavar="SECONDS"
    )
    parser.add_argument(
        "--max-bytes",
        type=int,
        metavar="N",
        help="fail a fetch that is larger (default: none)",
    )
    parser.add_argument(
        "--reader",
        choices=READERS,
        default="plain",
        help="forgiving also repairs and cleans",
    )
    parser.add_argument(
        "--allow-files", action="store_true", help="let feeds have file:// addresses"
    )
    parser.add_argument(
        "--sent-ids",
        metavar="PATH",
        help="ids that a new collector must not publish again",
    )
    _add_duration_argument(
        parser, "--poll-every", settings.POLL_INTERVAL, "time between polls"
    )


def scorer(parser: ArgumentParser) -> None:
    """Add the options that select and configure the sentiment scorer."""
    scorer_group = parser.add_mutually_exclusive_group(required=True)
    scorer_group.add_argument(
        "--lexicon",
        metavar="PATH",
        help="a word list: Parquet, or .tsv of token and valence",
    )
    scorer_group.add_argument(
        "--scorer",
        metavar="MODULE:SETUP",
        help="Python code that returns a text scorer",
    )
    scorer_group.add_argument(
        "--sentiment-model", metavar="PATH", help="a learnt classifier"
    )
    parser.add_argument(
        "--phrases", metavar="PATH", help="with --lexicon: phrase, kind and value"
    )
    parser.add_argument(
        "--emoji",
        metavar="PATH",
        help="with --lexicon: emoji and the words that it means",
    )
    parser.add_argument(
        "--scorer-file",
        action="append",
        default=[],
        metavar="PATH",
        help="data to ship and pass to SETUP",
    )
    parser.add_argument(
        "--threshold",
        type=float,
        default=settings.BULLISH_THRESHOLD,
        help="edge of NEUTRAL",
    )


def add_output_arguments(parser: ArgumentParser) -> None:
    """Add the options for the scorer's sinks and trigger intervals."""
    parser.add_argument(
        "--no-monitor", action="store_true", help="print nothing to the console"
    )
    parser.add_argument(
        "--no-windows", action="store_true", help="write no time series"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable collection time"
    )
    _add_duration_argument(
        parser, "--write-every", settings.WRITE_INTERVAL, "time between writes"
    )
    _add_duration_argument(
        parser,
        "--monitor-every",
        settings.MONITOR_INTERVAL,
        "time between console updates",
    )
    _add_duration_argument(
        parser, "--window", settings.WINDOW_DURATION, "length of a window"
    )
    _add_duration_argument(
        parser,
        "--lateness",
        settings.WATERMARK_DELAY,
        "how long a window waits for late messages",
    )
    parser.add_argument(
        "--log-retention",
        type=_parse_seconds,
        metavar="SECONDS",
        help="how far an output may lag (default: any)",
    )


def models(parser: ArgumentParser) -> None:
    """Add the options for labelling messages with saved classifiers."""
    parser.add_argument(
        "--relevance-model", required=True, metavar="PATH", help="from: train relevance"
    )
    parser.add_argument(
        "--sentiment-model", required=True, metavar="PATH", help="from: train sentiment"
    )
    parser.add_argument(
        "--lexicon", required=True, metavar="PATH", help="the word list to compare with"
    )
    _add_duration_argument(
        parser, "--write-every", settings.WRITE_INTERVAL, "time between writes"
    )


def add_monitoring_arguments(parser: ArgumentParser) -> None:
    """Add the options that select dashboard and alert jobs and their additional inputs."""
    parser.add_argument(
        "watchers",
        nargs="+",
        choices=WATCHER_JOBS,
        metavar="NAME",
        help=", ".join(WATCHER_JOBS),
    )
    parser.add_argument(
        "--aliases", metavar="PATH", help="the coins' names, for everything about coins"
    )
    parser.add_argument(
        "--ticks", metavar="PATH", help="a folder where quotes arrive, for price_bars"
    )
    parser.add_argument(
        "--alert-topic", metavar="TOPIC", help="where bearish_alerts publishes"
    )
    _add_duration_argument(
        parser, "--write-every", settings.WRITE_INTERVAL, "time between writes"
    )


def archive(parser: ArgumentParser) -> None:
    """Add the path option for the append-only archive."""
    parser.add_argument(
        "--archive",
        required=True,
        metavar="PATH",
        help="the folder that the scorer writes",
    )


def add_training_arguments(parser: ArgumentParser) -> None:
    """Add the model type and training data options."""
    parser.add_argument("model", choices=("sentiment", "relevance"))
    parser.add_argument(
        "--ratings",
        required=True,
        metavar="PATH",
        help="readers' judgements, as Parquet",
    )


def query(parser: ArgumentParser) -> None:
    """Add the options that select a predefined query, its input and its output."""
    parser.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="see: tidings list",
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="the folder that holds the tables",
    )
    parser.add_argument(
        "--output", metavar="PATH", help="a new Parquet folder for the result"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print if there is no output"
    )
