"""Tests for detecting verbatim and reparameterised benchmark items. All questions are synthetic."""

import random
import re

from tallyline.llm import jobs
from tallyline.llm.decontamination import drop_contaminated, flag_contamination
from tallyline.llm.templates import NAME, NUMBER, PLAIN, UNIT, Canonicaliser
from tests.builders import to_multiset, make_dataframe
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
    generate_prose,
    generate_words,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{0} walks {3} {5} every day while {1} cycles {4} {5} every day. "
    "How much farther than {2} does {1} get in {6} days?"
)
QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", "Tom", 3, 12, "miles", 5)


def test_canonicaliser_classifies_tokens():
    _, tokens = Canonicaliser().read(
        ["If Émile buys 1,250.5kg, two Miles of pound", None, "km 漢字"]
    )
    assert list(tokens.offsets) == [0, 9, 9, 12]
    assert list(tokens.kind) == [
        PLAIN,
        NAME,
        PLAIN,
        NUMBER,
        UNIT,
        NUMBER,
        UNIT,
        *[PLAIN] * 5,
    ]


def test_reparameterised_match_requires_consistent_substitutions(spark):
    cases = {
        f"Quiz: {QUESTION} Answer below.": (True, 0),
        QUESTION.upper().replace(" ", " |\n"): (True, 0),
        QUESTION.lower(): (True, 0),
        QUESTION_TEMPLATE.format("Zoë", "Raúl", "Zoë", 4.5, "twenty", "km", "1,000"): (
            True,
            1,
        ),
        QUESTION_TEMPLATE.format(
            "Mary Jo", "Li", "Mary Jo", "twenty-five", 8, "km", "one hundred"
        ): (True, 1),
        QUESTION_TEMPLATE.format("Ann", "Tom", "Ann", 7, 7, "miles", 7): (True, 1),
        QUESTION_TEMPLATE.format("Zoë", "Raúl", "Bob", 4, 20, "km", 9): (False, 0),
        QUESTION_TEMPLATE.format("Zoë", "Zoë", "Zoë", 4, 20, "km", 9): (False, 0),
        "Zoë bakes 4 kg of bread while Raúl sells 20 kg of bread. Who earns more?": (
            False,
            0,
        ),
        "": (False, 0),
        None: (False, 0),
    }
    docs = make_documents(spark, cases)
    benchmark = make_dataframe(spark, ITEMS_SCHEMA, [(7, QUESTION)])
    rows = collect_sorted_by_id(flag_contamination(docs, benchmark))
    assert [(row.contaminated, row.n_reparameterised) for row in rows] == list(
        cases.values()
    )
    assert [row.item_ids for row in rows] == [[7]] * 6 + [[]] * 5
    assert [
        row.doc_id for row in collect_sorted_by_id(drop_contaminated(docs, benchmark))
    ] == [6, 7, 8, 9, 10]


def test_reparameterised_match_allows_pronouns_to_change_with_name(spark):
    template = "{} has {} marbles in {} bag and {} gives away {} of them. How many does {} keep?"
    item = template.format("Tom", 9, "his", "he", 4, "he")
    docs = make_documents(spark, [template.format("Ann", 12, "her", "she", 5, "she")])
    assert (
        flag_contamination(docs, make_dataframe(spark, ITEMS_SCHEMA, [(1, item)]))
        .first()
        .n_reparameterised
        == 1
    )


def test_handles_partial_matches_short_items_and_long_documents(spark):
    rng = random.Random(1)
    long_item = generate_words(rng, 40)
    short_item = generate_words(rng, 5)
    tiny_item = generate_words(rng, 3)
    items = [
        (item_id, " ".join(item))
        for item_id, item in enumerate([long_item, short_item, tiny_item])
    ]
    texts = [
        long_item[9:22],
        long_item[9:21],
        [*long_item[:9], "inserted", *long_item[9:18]],
        short_item,
        short_item[:4],
        tiny_item,
    ]
    texts += [long_item[:7], long_item[7:14], [generate_prose(rng, 20_000), *long_item]]
    docs = make_documents(spark, map(" ".join, texts))
    rows = collect_sorted_by_id(
        flag_contamination(docs, make_dataframe(spark, ITEMS_SCHEMA, items))
    )
    assert [row.item_ids for row in rows] == [[0], [], [0], [1], [], [], [], [], [0]]


def test_handles_null_empty_and_duplicate_inputs(spark):
    items = [(1, QUESTION), (1, QUESTION), (None, QUESTION), (2, None), (3, "")]
    docs = make_documents_with_ids(
        spark, [(1, QUESTION), (1, QUESTION), (1, "clean"), (None, QUESTION)]
    )
    rows = flag_contamination(
        docs, make_dataframe(spark, ITEMS_SCHEMA, items)
    ).collect()
    assert sorted(str(row.item_ids) for row in rows) == ["[None, 1]"] * 3 + ["[]"]
    assert to_multiset(
        drop_contaminated(docs, make_dataframe(spark, ITEMS_SCHEMA, items))
    ) == {(1, "clean"): 1}
    assert to_multiset(
        drop_contaminated(docs, make_dataframe(spark, ITEMS_SCHEMA))
    ) == to_multiset(docs)


def test_item_variants_count_once_per_duplicate_row(spark):
    benchmark = make_dataframe(
        spark, ITEMS_SCHEMA, [(1, QUESTION), (1, f"{QUESTION} Show your work.")]
    )
    docs = make_documents_with_ids(
        spark,
        [(None, QUESTION_TEMPLATE.format("Zoë", "Raúl", "Zoë", 4, 20, "km", 9))] * 500,
    )
    rows = flag_contamination(docs, benchmark).collect()
    assert [(row.item_ids, row.n_reparameterised) for row in rows] == [([1], 1)] * 500


def test_saturated_prefilter_and_shuffle_join_preserve_results(spark, monkeypatch):
    monkeypatch.setattr("tallyline.llm.decontamination._MAX_SIEVE_BITS", 64)
    monkeypatch.setattr("tallyline.llm.frames.MAX_BROADCAST_KEYS", 0)
    docs = make_documents(spark, [QUESTION, generate_prose(random.Random(2), 50)])
    assert to_multiset(
        drop_contaminated(docs, make_dataframe(spark, ITEMS_SCHEMA, [(1, QUESTION)])),
        "doc_id",
    ) == {1: 1}


def test_job_flags_documents_containing_benchmark_items(spark, folders):
    def read_normalized_texts(table: str) -> dict[int, str]:
        rows = jobs.read_table(spark, folders["medium"], table).collect()
        return {
            row[0]: " ".join(re.findall(r"[^\W_]+", row.text.lower())) for row in rows
        }

    items = read_normalized_texts("benchmark")
    expected = {
        doc_id: ",".join(
            str(item_id) for item_id, item in sorted(items.items()) if item in text
        )
        for doc_id, text in read_normalized_texts("documents").items()
    }
    actual = jobs.benchmark_leaks(spark, folders["medium"]).collect()
    assert {row.doc_id: row["items"] for row in actual} == expected and any(
        expected.values()
    )
