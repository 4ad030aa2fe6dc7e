"""Test suffix sorting against `sorted`, and deduplication against a scan of all byte windows."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm import jobs
from tallyline.llm.deep_shallow import sort_suffixes
from tallyline.llm.suffix_dedup import remove_repeated_bytes
from tests.builders import to_multiset
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
    generate_prose,
    find_contiguous_spans,
)


def brute_force(texts, width: int) -> list[tuple[bytes, list]]:
    seen, results = set(), []
    for text in texts:
        data, removed, removed_end = (text or "").encode(), set(), 0
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed.update(
                    range(max(start, removed_end), removed_end := start + width)
                )
            seen.add(data[start : start + width])
        results.append(
            (
                bytes(b for pos, b in enumerate(data) if pos not in removed),
                find_contiguous_spans(removed),
            )
        )
    return results


def assert_matches_brute_force(spark, texts, width: int = 100, **options):
    rows = collect_sorted_by_id(
        remove_repeated_bytes(
            make_documents(spark, texts).repartition(4), width, **options
        )
    )
    actual = [(bytes(row.kept), list(map(tuple, row.removed))) for row in rows]
    assert actual == brute_force(texts, width)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a" * 19, b"ab" * 11, b"\x00", b"\xff", b"a"]), max_size=30
    ),
    st.integers(1, 60),
    st.integers(1, 3),
)
def test_suffix_array_matches_builtin_sort(fragments, length, n_buckets):
    text = b"".join(fragments)
    starts = np.arange(max(len(text) - length - n_buckets, 0))
    buckets = starts % n_buckets
    keys = [
        (bucket, text[start:][: length + bucket])
        for start, bucket in zip(starts, buckets)
    ]
    order, is_new_key = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, length + buckets, buckets
    )
    actual = [keys[i] for i in order]
    assert sorted(order) == list(starts) and actual == sorted(keys)
    assert list(is_new_key) == [
        key != prev_key for key, prev_key in zip(actual, [None, *actual])
    ]


@pytest.mark.parametrize("width, crowd_size", [(100, 256), (100, 2), (8, 5), (33, 256)])
def test_overlapping_passages_match_brute_force(spark, width, crowd_size):
    rng = random.Random(width)
    source = generate_prose(rng, 12, "cc")

    def generate_passage() -> str:
        start = rng.randrange(len(source))
        periodic = source[start : start + rng.randint(1, 70)] * rng.randint(2, 9)
        return rng.choice(
            [
                source[start : start + rng.randrange(260)],
                generate_prose(rng, 1),
                periodic,
            ]
        )

    texts = [
        "".join(generate_passage() for _ in range(rng.randrange(6))) for _ in range(150)
    ]
    assert_matches_brute_force(
        spark,
        [None, "", *texts, *texts[:20], *[source] * 80],
        width,
        crowd_size=crowd_size,
    )


def test_matches_only_full_windows_within_document_boundaries(spark):
    text = generate_prose(random.Random(1), 6)
    assert_matches_brute_force(
        spark,
        [
            text[:150],
            text[150:],
            text[:99],
            text[:100],
            text[100:200],
            f"x{text[1:101]}y",
        ],
    )


def test_detects_self_overlapping_duplicates_for_every_period(spark):
    rng = random.Random(2)
    units = [
        rng.randbytes(period).hex()[:period]
        for period in range(1, 130)
        for _ in range(3)
    ]
    assert_matches_brute_force(
        spark, [(unit * 300)[: len(unit) + 99 + i % 3] for i, unit in enumerate(units)]
    )


def test_long_texts_are_fully_scanned(spark):
    text = generate_prose(random.Random(3), 4000)
    assert_matches_brute_force(spark, ["a" * 300_000, text + text[5000:5100]])


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_prose(random.Random(4), 5)
    rows = [(None, text), (7, text), (7, text), (7, "short"), (9, text)]
    deduplicated_df = remove_repeated_bytes(make_documents_with_ids(spark, rows))
    expected = {(7, text.encode()): 2, (7, b"short"): 1, (9, b""): 1, (None, b""): 1}
    assert to_multiset(deduplicated_df, "doc_id", "kept") == expected


def test_job_matches_brute_force(spark, folders):
    texts = [
        row.text
        for row in collect_sorted_by_id(
            jobs.read_table(spark, folders["small"], "documents")
        )
    ]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for text, (retained, spans) in zip(texts, brute_force(texts, 100))
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(jobs.suffix_dedup(spark, folders["small"]))
    ] == expected
