"""Tests for provider feed parsing and pagination. Malformed response bodies are intentional."""

from collections import Counter
from datetime import datetime, timedelta

from tallyline.operators import drift, polls
from tallyline.sources.landing import land_pages, read_pages
from tallyline.sources.pages import split_pages, unnest_pages
from tallyline.sources.provider import live_source, split_into_polls
from tests.builders import to_multiset, make_delivery, make_dataframe, make_page

WINDOWS_SCHEMA = "window_begin timestamp_ntz, window_end timestamp_ntz"
START = datetime(2024, 3, 10, 1)

UNREADABLE_BODIES = {
    None: "empty",
    " \t\n": "empty",
    '{"results":[{"id":1}': "not_json",
    '{"results":[{"id":1}]}]': "not_json",
    '{"results":[{"id":1}]} {}': "not_json",
    '{"results":[{"id":1},]}': "not_json",
    '{"results":[{"id":NaN}]}': "not_json",
    '{"results":[{"id":01.5}]}': "not_json",
    '{"results":[{1.5:2}]}': "not_json",
    '{"results":[{"id":1.}]}': "not_json",
    '{"results":[{"id":1}],"x":Infinity}': "not_json",
    '{"results":"[]"}': "no_results",
    '{"Results":[]}': "no_results",
    '"text"': "no_results",
}


def make_pages_df(spark, *bodies):
    return make_dataframe(
        spark, "feed_pages", [make_page(body=text) for text in bodies]
    )


def test_unparseable_pages_yield_error_reason_and_no_records(spark):
    pages_df = make_pages_df(spark, *UNREADABLE_BODIES, '{"results":[]}')
    assert to_multiset(split_pages(pages_df), "body", "reason") == Counter(
        UNREADABLE_BODIES.items()
    )
    assert to_multiset(polls.bad_pages(pages_df), "body", "reason") == Counter(
        UNREADABLE_BODIES.items()
    )
    assert unnest_pages(pages_df).isEmpty()
    assert drift.profile_fields(pages_df).isEmpty()


def test_number_formatting_and_key_order_are_preserved(spark):
    numbers = [
        "12345678.9",
        "1.50",
        "1e3",
        "-2.5E+3",
        "0.0001",
        "0.12345678901234567891",
        "7.25",
    ]
    numbers += ["-0", "-0.5", "-10", "0"]
    bodies = (
        f'{{"results":[{{"transaction_amount":{n},"metadata":{{"z":[{n} ,"{n}"],"a":1}}}}]}}'
        for n in numbers
    )
    records_df = unnest_pages(make_pages_df(spark, *bodies))
    assert to_multiset(records_df, "transaction_amount", "metadata") == Counter(
        (n, f'{{"z":[{n},"{n}"],"a":1}}') for n in numbers
    )


def test_non_object_metadata_is_preserved_as_raw_json(spark):
    json_values = [
        '"a b"',
        '"{}"',
        '""',
        '"say \\"1.50\\""',
        "1.50",
        "true",
        '{"metadata":"x"}',
    ]
    bodies = (
        f'{{"results":[{{"metadata" : {text}}}]}}' for text in [*json_values, "null"]
    )
    assert to_multiset(
        unnest_pages(make_pages_df(spark, *bodies)), "metadata"
    ) == Counter([*json_values, None])


def test_malformed_elements_and_fields_do_not_invalidate_page(spark):
    body = '{"results":[5,"{\\"id\\":0}",null,{"payer":[1],"id":1},[],{"id":"2","payer":"x"}]}'
    records_df = unnest_pages(make_pages_df(spark, body))
    assert to_multiset(
        records_df, "item_no", "id", "payer.identification.number"
    ) == Counter([(3, "1", None), (5, "2", None)])


def test_landing_folder_round_trips_pages_and_preserves_corrupt_lines(spark, tmp_path):
    fetched_at = START.replace(hour=2, microsecond=1)
    pages_df = make_dataframe(
        spark,
        "feed_pages",
        [make_page(make_delivery(), fetched_at=fetched_at), make_page(body=None)],
    )
    land_pages(pages_df, str(tmp_path))
    assert to_multiset(read_pages(spark, str(tmp_path))) == to_multiset(pages_df)

    (tmp_path / "cut.json").write_text('{"poll_id": 1, "bo')
    parsed_df = split_pages(read_pages(spark, str(tmp_path)))
    assert ('{"poll_id": 1, "bo', "not_json") in to_multiset(
        parsed_df, "body", "reason"
    )


def test_poll_windows_have_no_overlaps_or_gaps(spark):
    end = START + timedelta(hours=2)
    polls_df = split_into_polls(
        make_dataframe(spark, WINDOWS_SCHEMA, [(START, end), (end, START)]),
        timedelta(minutes=50),
    )
    windows = sorted(to_multiset(polls_df, "window_begin", "window_end"))
    assert (len(windows), windows[0][0], windows[-1][1]) == (3, START, end)
    assert all(
        b[0] - a[1] == timedelta(microseconds=1) for a, b in zip(windows, windows[1:])
    )


def test_live_scan_paginates_retries_and_lists_failed_polls(spark):
    # Dummy token, not a real credential.
    token = "made-up-token"
    timestamps = [START + timedelta(minutes=7 * n) for n in range(25)]
    request_counts = Counter()

    def fetch(begin, end, offset, limit):
        request_counts[begin, offset] += 1
        if begin.hour == 3 and offset == 4:
            raise ConnectionError(
                f"https://provider.example/search?access_token={token}"
            )
        if offset == 4 and request_counts[begin, offset] == 1:
            return "<html>try again</html>"
        matches = [(n, ts) for n, ts in enumerate(timestamps) if begin <= ts <= end][
            offset:
        ]
        records = (
            f'{{"id":{n},"date_created":"{t.isoformat()}"}}' for n, t in matches[:limit]
        )
        return f'{{"results":[{",".join(records)}]}}'

    hourly_polls_df = split_into_polls(
        make_dataframe(spark, WINDOWS_SCHEMA, [(START, timestamps[-1])]),
        timedelta(hours=1),
    )
    source = live_source(fetch, pause=0)
    scan = polls.scan_payment_feed(hourly_polls_df, source, page_size=4)

    assert to_multiset(scan.records, "date_created") == Counter(
        t.isoformat() for t in timestamps if t.hour < 3
    )
    assert set(to_multiset(scan.records, "page_offset")) == {0, 4, 8}
    failed_polls = to_multiset(scan.failed_polls, "window_begin", "resume_offset")
    assert failed_polls == {(START.replace(hour=3), 4): 1}
    assert token not in str(source(hourly_polls_df, 4).collect())
