"""Append-only logs of streams. All replies are made up for the tests."""

import json
import os

import pytest
from tabulon.streaming import jobs
from tabulon.streaming.incremental import file_stream

REPLIES = "response_id long, clip_path string, service string, seq int, body string, received_at timestamp"


def reply(number, clip, seq, *texts, service="speech", body=None):
    results = [{"alternatives": [{"transcript": text, "confidence": 1.0}]} for text in texts]
    return number, clip, service, seq, json.dumps({"results": results}) if body is None else body, None


def test_a_stopped_log_goes_on_without_loss_or_repeats(spark, scratch):
    batches = [[reply(2, "c", 1, "world"), reply(1, "c", 0, "hello", " "), reply(2, "c", 1, "world")],
               [reply(1, "c", 0, "hello", " "), reply(3, "d", 0, "two"), reply(4, "d", 1), reply(5, "d", 2, body='{"results": []} x'),
                reply(6, "d", 3, "no", service="translation")],
               [reply(7, "c", 2, "!"), reply(3, "d", 0, "two")]]
    arriving, log, progress = (f"{scratch}/{name}" for name in ("in", "log", "progress"))
    files, sizes = [], []
    for batch in batches:
        spark.createDataFrame(batch, REPLIES).coalesce(1).write.mode("append").parquet(arriving)
        stream = file_stream(spark, arriving, spark.read.parquet(arriving).schema, max_files_per_trigger=1)
        entries = jobs.transcripts_from_stream(stream, log, progress)
        before = files
        files = sorted(entries.inputFiles())
        assert set(before) <= set(files)  # nothing is written again
        sizes.append(entries.count())
        # called without anything new
        assert jobs.transcripts_from_stream(stream, log, progress).count() == sizes[-1]
    assert sizes == [2, 3, 4]
    assert sorted(tuple(r) for r in entries.collect()) == [(1, "c", 0, "hello "), (2, "c", 1, "world"), (3, "d", 0, "two"), (7, "c", 2, "!")]
