"""Page sources: functions that map a DataFrame of polls to the provider's responses.

A poll is a row `(poll_id, window_begin, window_end)`. Responses use the `feed_pages` schema.
"""

import json
import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.clock import (
    floor_div,
    duration_micros,
    epoch_micros,
    slot,
    slot_start,
    timestamp_ntz_lit,
)
from tallyline.plans.lookups import build_key_prefilter
from tallyline.plans.scratch import materialize
from tallyline.settings import FeedSettings
from tallyline.sources.tables import SCHEMAS

PageSource = Callable[[DataFrame, int], DataFrame]
Fetch = Callable[[datetime, datetime, int, int], str]


@dataclass(frozen=True)
class Provider:
    """A run's data source: `polls` lists the polls for a window, and `pages` fetches their pages."""

    polls: Callable[[datetime, datetime], DataFrame]
    pages: PageSource


def live_provider(
    spark: SparkSession,
    fetch: Fetch,
    settings: FeedSettings = FeedSettings(),
    attempts: int = 3,
    pause: float = 1.0,
) -> Provider:
    """Build a provider that splits windows into short polls, fetched in parallel by `live_source`.

    Poll boundaries are clock-aligned, so overlapping windows share poll IDs.
    """
    width = timedelta(minutes=settings.poll_minutes)

    def get_polls(begin: datetime, end: datetime) -> DataFrame:
        aligned_begin = slot_start(slot(timestamp_ntz_lit(begin), width), width)
        window_df = spark.range(1).select(aligned_begin, timestamp_ntz_lit(end))
        polls_df = split_into_polls(window_df.toDF("window_begin", "window_end"), width)
        clamped_df = polls_df.withColumn(
            "window_begin", F.greatest("window_begin", timestamp_ntz_lit(begin))
        )
        return clamped_df.where("window_begin <= window_end")

    return Provider(get_polls, live_source(fetch, attempts, pause, settings))


def recorded_provider(pages_df: DataFrame) -> Provider:
    """Build a provider that replays stored responses for the polls overlapping each window."""

    def get_polls(begin: datetime, end: datetime) -> DataFrame:
        ends_at_or_after_begin = F.col("window_end") >= timestamp_ntz_lit(begin)
        return recorded_polls(pages_df).where(
            ends_at_or_after_begin & (F.col("window_begin") <= timestamp_ntz_lit(end))
        )

    return Provider(
        get_polls,
        lambda polls_df, page_size: build_key_prefilter(polls_df, "poll_id")(pages_df),
    )


def split_into_polls(windows_df: DataFrame, width: timedelta) -> DataFrame:
    """Split disjoint windows into contiguous, non-overlapping polls of at most `width`.

    Window and poll bounds are inclusive. A poll's ID is its start time in epoch microseconds.
    """
    last_step = floor_div(
        epoch_micros("window_end") - epoch_micros("window_begin"),
        duration_micros(width),
    )
    steps_df = windows_df.where("window_begin <= window_end").withColumn(
        "_step", F.explode(F.sequence(F.lit(0).cast("long"), last_step))
    )
    begin = F.col("window_begin") + F.lit(width) * F.col("_step")
    end = F.least(begin + F.lit(width - timedelta(microseconds=1)), "window_end")
    return steps_df.select(
        epoch_micros(begin).alias("poll_id"),
        begin.alias("window_begin"),
        end.alias("window_end"),
    )


def recorded_polls(pages_df: DataFrame) -> DataFrame:
    """Return one row per poll in the stored responses, with its widest requested window."""
    return pages_df.groupBy("poll_id").agg(
        F.min("window_begin").alias("window_begin"),
        F.max("window_end").alias("window_end"),
    )


def recorded_source(pages_df: DataFrame) -> PageSource:
    """Build a source that returns all stored responses, leaving the scan to filter by poll."""
    return lambda polls_df, page_size: pages_df


def live_source(
    fetch: Fetch,
    attempts: int = 3,
    pause: float = 1.0,
    settings: FeedSettings = FeedSettings(),
) -> PageSource:
    """Build a source whose tasks call `fetch(begin, end, offset, limit)` for each page body.

    Each poll is paginated until a page is empty. A request is tried up to `attempts` times, with
    exponential backoff starting at `pause` seconds. If all attempts fail, that poll is left
    incomplete and the others continue. Responses are materialized so that later reads do not
    call the provider again.
    """

    def paginate(poll, page_size: int) -> Iterator[dict]:
        begin = poll.window_begin.to_pydatetime()
        end = poll.window_end.to_pydatetime()
        for offset in count(0, page_size):
            for attempt in range(attempts):
                if attempt:
                    time.sleep(pause * 2 ** (attempt - 1))
                body = _try_fetch_page(fetch, begin, end, offset, page_size)
                response = {
                    "page_offset": offset,
                    "fetched_at": settings.wall_time(),
                    "body": body,
                }
                yield poll._asdict() | response
                if (results := _parse_results(body)) is not None:
                    break
            if not results:
                return

    def fetch_pages(polls_df: DataFrame, page_size: int) -> DataFrame:
        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for poll in batch.itertuples(index=False):
                    yield from (
                        pd.DataFrame([row]) for row in paginate(poll, page_size)
                    )

        num_partitions = polls_df.sparkSession.sparkContext.defaultParallelism
        repartitioned_df = polls_df.select(
            "poll_id", "window_begin", "window_end"
        ).repartition(num_partitions, "poll_id")
        return materialize(
            repartitioned_df.mapInPandas(fetch_partition, SCHEMAS["feed_pages"])
        )

    return fetch_pages


def _try_fetch_page(
    fetch: Fetch, begin: datetime, end: datetime, offset: int, limit: int
) -> str | None:
    try:
        return fetch(begin, end, offset, limit)
    except Exception as error:
        # Log only the exception type: the message often contains the URL and its access token.
        logging.getLogger("tallyline").warning(
            "a page request failed: %s", type(error).__name__
        )
        return None


def _parse_results(body: str | None) -> list | None:
    try:
        results = json.loads(body)["results"]
    except (TypeError, ValueError, KeyError):
        return None
    return results if isinstance(results, list) else None
