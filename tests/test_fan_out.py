"""Tests for fan-out from the scored log to its downstream sinks. All messages are synthetic."""

import re
import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    START,
    at,
    data_dir,
    append_parquet_file,
    make_df,
    make_message,
    collect_sorted_rows,
)
from tests.test_streaming import delete_last_commit
from tidings import schemas
from tidings.operators import custom_scoring
from tidings.operators.custom_scoring import CustomScorer
from tidings.plans import sentiment
from tidings.sources.file_log import FileLog
from tidings.sources.topics import EARLIEST, FolderTopic
from tidings.streaming.job import TRIGGER_AVAILABLE_NOW, await_completion
from tidings.streaming.scorer import ConsoleMonitor, ScoredLogWriter, WindowWriter
from tidings.streaming.service import ScoringService

pytestmark = pytest.mark.usefixtures("few_state_stores")

ARTICLE_SCHEMA = "title string, summary string"


@pytest.fixture(scope="module")
def remote(spark, tmp_path_factory):
    """Return a ViewFS URI that is accessible only through the Hadoop filesystem API."""
    local_dir = tmp_path_factory.mktemp("remote")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./bucket", local_dir.as_uri()
    )
    return "viewfs://store/bucket"


def send_messages(topic_dir, *minutes):
    """Append messages collected at the given minutes, with offsets after the existing ones."""
    start_offset = 100 * len(list(topic_dir.glob("*")))
    payloads = [
        {"title": "good", "collected_at": None if minute is None else at(minute)}
        for minute in minutes
    ]
    append_parquet_file(
        topic_dir,
        [make_message(start_offset + n, payload) for n, payload in enumerate(payloads)],
        schemas.MESSAGES_SCHEMA,
    )


def make_scoring_service(spark, root, topic, scorer):
    sinks = ConsoleMonitor(spark, root, record=True), WindowWriter(spark, root)
    topic = FolderTopic(spark, str(topic))
    return ScoringService(
        spark, root, topic, scorer, EARLIEST, *sinks, retention=timedelta(days=1)
    )


def test_sinks_share_scores_and_account_for_every_message_after_crashes(
    spark, tmp_path, monkeypatch
):
    call_count = spark.sparkContext.accumulator(0)
    scorer = CustomScorer(lambda: lambda content: call_count.add(1) or 0.5)
    job = make_scoring_service(spark, str(tmp_path), tmp_path / "topic", scorer)
    send_messages(tmp_path / "topic", 1, 2, None, 22)
    job.once()
    for sink in (job.log, job.archive, job.monitor, job.windows, job.windows.late):
        delete_last_commit(sink)
    send_messages(tmp_path / "topic", 3, 11, 25, -60 * 24 * 365 * 60)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="killed"):
        patch.setattr(FileLog, "commit", lambda *args: int("killed"))
        job.once()
    assert call_count.value == 8 and job.log.files.read().count() == 4
    job.once()
    assert call_count.value == 12
    assert collect_sorted_rows(
        job.windows.with_fates(job.log.files.read()), "msg_offset", "fate", "n_articles"
    ) == [
        (0, "counted", 2),
        (1, "counted", 2),
        (2, "no_time", None),
        (3, "open", None),
        (100, "late", 2),
        (101, "counted", 1),
        (102, "open", None),
        (103, "late", None),
    ]
    assert collect_sorted_rows(job.windows.late.counts()) == [(1, 2)]
    logged_rows = collect_sorted_rows(job.log.files.read(), *schemas.MONITOR_COLUMNS)
    assert (
        collect_sorted_rows(job.archive.read(), *schemas.MONITOR_COLUMNS) == logged_rows
    )
    assert collect_sorted_rows(job.monitor.table.read()) == logged_rows


def test_late_message_count_is_exact_at_high_volume_with_lagging_sinks(spark, tmp_path):
    n_late, root = 450_000, str(tmp_path)
    log = ScoredLogWriter(spark, root)
    windows = WindowWriter(spark, root)
    input_log = FileLog(spark, str(tmp_path / "in"), schemas.SCORED_LOG_SCHEMA)
    template_df = make_df(
        spark,
        [{"msg_partition": 0, "sentiment": "NEUTRAL", "sentiment_score": 0.0}],
        input_log.schema,
    )
    for batch_id, (first_offset, last_offset) in enumerate(
        [(3, 3), (1 - n_late, 1), (9, 9)]
    ):
        batch_df = template_df.withColumn(
            "msg_offset",
            F.explode(F.sequence(F.lit(first_offset).cast("long"), F.lit(last_offset))),
        )
        collected_at = F.timestamp_seconds(
            F.col("msg_offset") * 300 + int(START.timestamp())
        )
        input_log.append(batch_df.withColumn("collected_at", collected_at), batch_id)
        await_completion(log.start(input_log.stream(), TRIGGER_AVAILABLE_NOW))
    query = await_completion(windows.start(log.files.stream(), TRIGGER_AVAILABLE_NOW))
    await_completion(windows.late.start(log.files.stream(), TRIGGER_AVAILABLE_NOW))
    assert collect_sorted_rows(windows.late.counts()) == [(1, n_late)]
    assert collect_sorted_rows(windows.read(), "window_start", "n_articles") == [
        (at(5), 1),
        (at(15), 1),
    ]
    assert not any(
        progress.stateOperators[0].numRowsDroppedByWatermark
        for progress in query.recentProgress
    )


def test_service_runs_custom_scorer_on_hadoop_only_filesystem(
    spark, tmp_path, lexicon, remote, monkeypatch
):
    monkeypatch.setattr(
        "tidings.sources.storage.shared_folder", lambda spark: f"{remote}/shared"
    )
    scorer = custom_scoring.word_balance_scorer(lexicon)
    assert all(path.startswith("viewfs:") for path in scorer.files)
    job = make_scoring_service(spark, f"{remote}/out", tmp_path / "topic", scorer)
    send_messages(tmp_path / "topic", 1, 30)
    job.once()
    assert collect_sorted_rows(job.archive.read(), "sentiment") == [("BULLISH",)] * 2
    assert collect_sorted_rows(job.windows.read(), "n_articles", "avg_score") == [
        (1, 1.0)
    ]
    assert (
        not sentiment.score_with_custom_scorer(spark, data_dir("sf0.001"))
        .filter("NOT failed")
        .isEmpty()
    )


def test_same_named_files_do_not_collide_and_archives_are_extracted(spark, tmp_path):
    for dir_name, weight in (("a", "0.5"), ("b", "0.25")):
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "the weight.txt").write_text(weight)
    archive_path = shutil.make_archive(str(tmp_path / "model"), "zip", tmp_path / "a")

    def setup(first_path, second_path, extracted_dir):
        weights = [
            float(Path(path).read_text())
            for path in (first_path, second_path, f"{extracted_dir}/the weight.txt")
        ]
        return lambda content: weights[0] * weights[1] * weights[2]

    files = [
        str(tmp_path / "a" / "the weight.txt"),
        str(tmp_path / "b" / "the weight.txt"),
        archive_path,
    ]
    scored_df = CustomScorer(setup, files=files).judge(
        make_df(spark, [("x", None)], ARTICLE_SCHEMA)
    )
    assert collect_sorted_rows(scored_df, "sentiment_score") == [(0.0625,)]


def test_missing_data_file_raises_before_scoring(spark, tmp_path):
    for path in (tmp_path, tmp_path / "gone"):
        with pytest.raises(FileNotFoundError, match=re.escape(str(path))):
            CustomScorer(lambda path: len, files=[str(path)]).judge(
                make_df(spark, [], ARTICLE_SCHEMA)
            )
