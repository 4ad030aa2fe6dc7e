"""Test SimHash fingerprints against a reference, and groups against an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyline.llm import jobs, simhash
from tests.builders import to_multiset, make_dataframe
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
    generate_prose,
)


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_labels(fingerprints: list[int], radius: int) -> list[int]:
    pairs = combinations(enumerate(fingerprints), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if (left ^ right).bit_count() <= radius
    ]
    labels = list(range(len(fingerprints)))
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_fingerprint_chains(rng: random.Random, n: int, radius: int) -> list[int]:
    """Generate one dense cluster and chains with steps at or just beyond the Hamming radius."""
    fingerprints = [rng.getrandbits(64)]
    for _ in range(n):
        parent = rng.choice(
            [fingerprints[0], fingerprints[-1], rng.choice(fingerprints)]
        )
        flipped_bits = rng.sample(range(64), rng.choice([1, radius, radius + 1]))
        fingerprints.append(parent ^ sum(1 << bit for bit in flipped_bits))
    return list(dict.fromkeys(fingerprints))


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 8, 15])
def test_bit_sliced_comparison_finds_exactly_the_pairs_within_radius(radius):
    rng = random.Random(radius)
    fingerprints = generate_fingerprint_chains(rng, 400, radius)
    tiles = np.sort([rng.choice([0, 0, 0, 1, rng.randrange(50)]) for _ in fingerprints])
    batches = simhash._find_near_pairs(
        np.array(fingerprints, np.uint64).view(np.int64), tiles, radius
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if tiles[a] == tiles[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize("slice_size, usual_bucket", [(8, 512), (2048, -1)])
def test_tiling_and_wider_buckets_preserve_components(
    spark, monkeypatch, slice_size, usual_bucket
):
    monkeypatch.setattr(simhash, "_USUAL_BUCKET", usual_bucket)
    fingerprints = generate_fingerprint_chains(random.Random(1), 500, 4)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = make_dataframe(spark, "fingerprint long", zip(signed))
    components = dict(
        simhash.hamming_components(fingerprints_df, 4, slice_size).collect()
    )
    labels = [components.get(value, value) for value in signed]
    assert [labels.index(label) for label in labels] == reference_component_labels(
        fingerprints, 4
    )


def test_handles_edge_case_and_long_texts(spark):
    long_text = generate_prose(random.Random(2), 4000)
    texts = [
        None,
        "",
        " \t\x0b",
        "A b",
        "a\r\nB ",
        "É b",
        "é b",
        "a\xa0b",
        "a b c d e",
        "x " * 99,
    ]
    texts += [long_text, f"{long_text} more"]
    rows = collect_sorted_by_id(
        simhash.near_duplicate_groups(make_documents(spark, texts))
    )
    assert [row.fingerprint % 2**64 for row in rows] == list(
        map(plain_fingerprint, texts)
    )
    assert [row.component_id for row in rows] == [0, 0, 0, 3, 3, 5, 6, 7, 8, 9, 10, 10]


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "A B"),
        (9, "a  b"),
        (5, "c"),
        (None, "d"),
        (None, "d"),
    ]
    docs_df = make_documents_with_ids(spark, rows)
    assert to_multiset(simhash.drop_near_duplicates(docs_df)) == {
        (5, "a b"): 1,
        (5, "c"): 1,
        (None, "d"): 1,
    }
    groups = to_multiset(
        simhash.near_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert groups == {(5, 5): 3, (None, 5): 1, (9, 5): 1, (None, None): 2}


def test_job_matches_brute_force(spark, folders):
    docs = collect_sorted_by_id(jobs.read_table(spark, folders["small"], "documents"))
    fingerprints = [plain_fingerprint(doc.text) for doc in docs]
    expected = [
        (doc.doc_id, f"{fingerprint:016x}", docs[label].doc_id)
        for doc, fingerprint, label in zip(
            docs, fingerprints, reference_component_labels(fingerprints, 4)
        )
    ]
    assert (
        list(
            map(
                tuple,
                collect_sorted_by_id(jobs.simhash_groups(spark, folders["small"])),
            )
        )
        == expected
    )
