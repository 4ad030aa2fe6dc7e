"""Track poll pagination: records fetched, resume offsets and coverage gaps."""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.clock import epoch_micros, micros_to_millis
from tallyline.functions.columns import total
from tallyline.functions.payment import parse_timestamp
from tallyline.plans.lookups import flag_present, lookup, semi_join, same
from tallyline.plans.ordering import max_before, scan
from tallyline.plans.scratch import materialize
from tallyline.settings import PAGE_SIZE
from tallyline.sources.pages import (
    DELIVERY_COLUMNS,
    failure_reason,
    parse_pages,
    result_count,
)
from tallyline.sources.provider import PageSource, recorded_polls, split_into_polls

REQUEST_KEYS = ("poll_id", "page_offset")


class FeedScan(NamedTuple):
    """Records from complete polls, failed polls to retry, and unparseable pages."""

    records: DataFrame
    failed_polls: DataFrame
    bad_pages: DataFrame


def bad_pages(pages: DataFrame) -> DataFrame:
    """Return unparseable responses, with a `reason` and whether a valid one `recovered` the request."""
    is_valid = F.col("good")
    validated = materialize(
        pages.withColumn("good", result_count().isNotNull()).select(
            *REQUEST_KEYS,
            "fetched_at",
            is_valid,
            F.when(~is_valid, F.col("body")).alias("body")
        )
    )
    invalid = (
        validated.where(~is_valid).drop("good").withColumn("reason", failure_reason())
    )
    return flag_present(
        invalid, validated.where(is_valid), "recovered", **same(*REQUEST_KEYS)
    )


def deduplicate_responses(pages: DataFrame) -> DataFrame:
    """Return one row per request, with the selected response's `fetched_at`, `digest` and size.

    The earliest valid response is selected, with ties broken by the body that sorts first. Bodies
    are shuffled only for the rare requests that have a tie between different bodies.
    """
    return _choose_responses(_with_response_stats(pages), pages)


def _with_response_stats(pages: DataFrame) -> DataFrame:
    return pages.withColumns({"n_results": result_count(), "digest": _digest()})


def _choose_responses(response_stats: DataFrame, pages: DataFrame) -> DataFrame:
    is_valid = F.isnotnull("n_results")
    response = F.struct("fetched_at", "digest", "n_results")
    earliest_with_max_digest = F.max(
        F.when(is_valid, F.struct(-epoch_micros("fetched_at"), "digest"))
    )
    requests = materialize(
        response_stats.groupBy(*REQUEST_KEYS).agg(
            F.count("*").alias("n_responses"),
            F.count_if(~is_valid).alias("n_failed"),
            F.min(F.when(is_valid, response)).alias("chosen"),
            earliest_with_max_digest["digest"].alias("rival_digest"),
        )
    )
    tied_requests = requests.where(F.col("chosen.digest") != F.col("rival_digest"))
    if not tied_requests.isEmpty():
        first_response = F.min_by(
            response, F.when(is_valid, F.struct("fetched_at", "body"))
        )
        candidates = semi_join(pages, tied_requests, **same(*REQUEST_KEYS))
        resolved_ties = (
            _with_response_stats(candidates)
            .groupBy(*REQUEST_KEYS)
            .agg(first_response.alias("settled"))
        )
        requests = requests.join(resolved_ties, list(REQUEST_KEYS), "left").withColumn(
            "chosen", F.coalesce("settled", "chosen")
        )
    return requests.select(*REQUEST_KEYS, "n_responses", "n_failed", "chosen.*")


def find_poll_ends(requests: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the `end_offset` where each poll's pagination stops, and whether it is `complete`.

    Pagination stops at the first offset whose page is empty or has no valid response. That offset
    is 0 or follows a requested one, so two aggregations find it without iterating over pages.
    """
    offset = F.col("page_offset").cast("long")
    is_aligned = _is_page_aligned(page_size)

    def build_candidate(
        end_offset: Column, n_results: Column = F.lit(None).cast("int")
    ) -> Column:
        return F.struct(end_offset.alias("end_offset"), n_results.alias("n_results"))

    candidates = F.array(
        build_candidate(F.lit(0).cast("long")),
        build_candidate(F.when(is_aligned, offset), F.col("n_results")),
        build_candidate(F.when(is_aligned, offset + page_size)),
    )
    end_offsets = (
        requests.select("poll_id", F.inline(candidates))
        .groupBy("poll_id", "end_offset")
        .agg(F.max("n_results").alias("n_results"))
        .where("end_offset IS NOT NULL AND coalesce(n_results, 0) = 0")
    )
    return end_offsets.groupBy("poll_id").agg(
        F.min("end_offset").alias("end_offset"),
        F.min_by(F.isnotnull("n_results"), "end_offset").alias("complete"),
    )


def poll_completeness(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Summarise each poll's responses, records before its end offset, and resume offset if any."""
    requests = deduplicate_responses(pages)
    resume_offset = F.when(~F.col("complete"), F.col("end_offset").cast("int"))
    return (
        lookup(requests, find_poll_ends(requests, page_size), poll_id="poll_id")
        .groupBy("poll_id")
        .agg(
            F.sum("n_responses").alias("n_responses"),
            F.sum("n_failed").alias("n_failed"),
            total("n_results", _is_page_before_end(page_size)).alias("n_records"),
            F.bool_and("complete").alias("complete"),
            F.min(resume_offset).alias("resume_offset"),
        )
    )


def find_coverage_gaps(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the uncovered time intervals between the windows of complete polls."""
    complete_polls = find_poll_ends(deduplicate_responses(pages), page_size).where(
        "complete"
    )
    windows = (
        recorded_polls(pages)
        .join(complete_polls, "poll_id", "semi")
        .where("window_begin <= window_end")
        .groupBy("window_begin")
        .agg(F.max("window_end").alias("window_end"))
    )
    with_gap_begin = scan(
        windows, [], ["window_begin"], gap_begin=max_before("window_end")
    )
    return with_gap_begin.where("gap_begin < window_begin").select(
        "gap_begin",
        F.col("window_begin").alias("gap_end"),
        micros_to_millis(
            epoch_micros("window_begin") - epoch_micros("gap_begin")
        ).alias("gap_ms"),
    )


def plan_refetch_polls(gaps: DataFrame, width: timedelta) -> DataFrame:
    """Plan polls of at most `width` that exactly cover each coverage gap, excluding its endpoints."""
    one_microsecond = F.lit(timedelta(microseconds=1))
    windows = gaps.select(
        (F.col("gap_begin") + one_microsecond).alias("window_begin"),
        (F.col("gap_end") - one_microsecond).alias("window_end"),
    )
    return split_into_polls(windows, width)


def scan_payment_feed(
    polls: DataFrame,
    source: PageSource,
    page_size: int = PAGE_SIZE,
    unwanted: Sequence[str] = (),
) -> FeedScan:
    """Fetch all polls in parallel and keep the records of those that reached an empty page.

    Response bodies are read and parsed once and never shuffled. One response is selected per
    request, and only its records are kept. Fields listed in `unwanted` are set to null.
    """
    pages = source(polls, page_size)
    id_columns = _digest().alias("digest"), F.monotonically_increasing_id().alias(
        "copy"
    )
    parsed = parse_pages(pages.select(*REQUEST_KEYS, "fetched_at", "body", *id_columns))
    null_columns = {
        name: F.lit(None).cast(parsed.schema[name].dataType) for name in unwanted
    }
    parsed = materialize(parsed.withColumns(null_columns))

    responses = parsed.where("coalesce(item_no, 0) = 0")
    requests = _choose_responses(responses, pages)
    poll_ends = materialize(
        polls.join(find_poll_ends(requests, page_size), "poll_id", "left")
    )
    response_keys = [*REQUEST_KEYS, "fetched_at", "digest"]
    selected_responses = (
        lookup(requests, poll_ends.where("complete"), "inner", poll_id="poll_id")
        .where(_is_page_before_end(page_size))
        .join(
            responses.groupBy(response_keys).agg(F.min("copy").alias("copy")),
            response_keys,
        )
        .select("copy", "window_begin", "window_end")
    )
    in_window = parse_timestamp("date_created").between(
        F.col("window_begin"), F.col("window_end")
    )
    records = lookup(
        parsed.where("is_record"), selected_responses, "inner", copy="copy"
    )
    resume_offset = (
        F.coalesce("end_offset", F.lit(0)).cast("int").alias("resume_offset")
    )
    invalid_pages = semi_join(
        parsed.where("reason IS NOT NULL"), poll_ends, poll_id="poll_id"
    )
    return FeedScan(
        records.where(F.coalesce(in_window, F.lit(True))).select(*DELIVERY_COLUMNS),
        poll_ends.where("complete IS NOT TRUE").select(*polls.columns, resume_offset),
        invalid_pages.select(*REQUEST_KEYS, "fetched_at", "body", "reason"),
    )


def get_failed_poll_updates(
    existing_failures: DataFrame, polls: DataFrame, failed_polls: DataFrame
) -> DataFrame:
    """Return the changes to apply to `existing_failures` after scanning `polls`.

    A failed poll is inserted or widens its existing window. A successful poll that covers its
    entire existing window is returned with a null `resume_offset`, marking it for deletion.
    """
    begin = F.col("window_begin")
    end = F.col("window_end")
    existing_windows = existing_failures.select(
        "poll_id", begin.alias("old_begin"), end.alias("old_end")
    )
    is_new_or_wider = (
        F.isnull("old_begin") | (begin < F.col("old_begin")) | (end > F.col("old_end"))
    )
    covers_existing = (begin <= F.col("old_begin")) & (end >= F.col("old_end"))
    merged_window = {
        "window_begin": F.least(begin, "old_begin"),
        "window_end": F.greatest(end, "old_end"),
    }
    return (
        polls.join(failed_polls.select("poll_id", "resume_offset"), "poll_id", "left")
        .join(existing_windows, "poll_id", "left")
        .where(
            F.when(F.isnull("resume_offset"), covers_existing).otherwise(
                is_new_or_wider
            )
        )
        .withColumns(merged_window)
    )


def _digest() -> Column:
    return F.xxhash64("body")


def _is_page_aligned(page_size: int) -> Column:
    offset = F.col("page_offset")
    return (offset >= 0) & (offset % page_size == 0)


def _is_page_before_end(page_size: int) -> Column:
    return _is_page_aligned(page_size) & (F.col("page_offset") < F.col("end_offset"))
