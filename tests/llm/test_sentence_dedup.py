"""Test sentence deduplication against a brute-force scan of all sentence spans."""

import random
import re

from tallyline.llm import jobs
from tallyline.llm.sentence_dedup import SpanRule, remove_repeated_sentences
from tests.builders import to_multiset
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
    generate_prose,
    generate_words,
)


def brute_force(texts, rule: SpanRule = SpanRule()) -> list[str]:
    seen, results = set(), []
    for text in texts:
        sentences = re.findall(r"(?s).+?(?:[.!?]\s+|\n\s*|\Z)", text or "")
        tokenized, removed = [tuple(sentence.split()) for sentence in sentences], set()
        for start in range(len(tokenized)):
            for stop in range(start + 1, len(tokenized) + 1):
                span = tuple(tokenized[start:stop])
                n_words = sum(map(len, span))
                meets_minimums = (
                    len(span) >= rule.sentences and n_words >= rule.min_words
                )
                if (meets_minimums or n_words >= rule.enough_words) and span in seen:
                    removed.update(range(start, stop))
                seen.add(span)
        results.append("".join(s for i, s in enumerate(sentences) if i not in removed))
    return results


def get_deduplicated_texts(spark, texts, *rule) -> list[str]:
    return [
        row.kept
        for row in collect_sorted_by_id(
            remove_repeated_sentences(make_documents(spark, texts), *rule)
        )
    ]


def test_overlapping_passages_with_skew_match_brute_force(spark):
    rng = random.Random(1)
    sentence_pool = [
        " ".join(generate_words(rng, rng.choice([1, 2, 6, 9, 26]), "bb"))
        for _ in range(30)
    ]

    def generate_passage() -> str:
        start = rng.randrange(30)
        sentences = sentence_pool[start : start + rng.randrange(7)]
        return "".join(
            sentence + rng.choice([". ", ".\n", ".  "]) for sentence in sentences
        )

    texts = [
        "".join(generate_passage() for _ in range(rng.randrange(4))) for _ in range(200)
    ]
    texts += [None, "", *[generate_prose(rng, 4)] * 100]
    assert get_deduplicated_texts(spark, texts) == brute_force(texts)
    pair_rule = SpanRule(sentences=2, min_words=1, enough_words=1000)
    assert get_deduplicated_texts(spark, texts, pair_rule) == brute_force(
        texts, pair_rule
    )


def test_keeps_first_occurrence_and_short_common_phrases(spark):
    rng = random.Random(2)
    shared, a, b, c = (generate_prose(rng, 4) for _ in range(4))
    texts = [
        f"Yes. No. Maybe. {a} {shared}",
        f"Yes. No. Maybe. {b} {shared} {c}",
        " \n",
    ]
    assert get_deduplicated_texts(spark, texts) == [
        texts[0],
        f"Yes. No. Maybe. {b} {c}",
        " \n",
    ]


def test_removes_duplicate_span_at_end_of_long_text(spark):
    rng = random.Random(3)
    prefix = generate_prose(rng, 4)
    rest = generate_prose(rng, 20_000)
    long_sentence = "word " * 200_000
    actual = get_deduplicated_texts(
        spark, [f"{prefix} {rest} {prefix}", long_sentence, long_sentence]
    )
    assert actual == [f"{prefix} {rest} ", long_sentence, ""]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_prose(random.Random(4), 5)
    rows = [(None, text), (7, text), (7, text), (7, "Short."), (9, text)]
    deduplicated_df = remove_repeated_sentences(make_documents_with_ids(spark, rows))
    assert to_multiset(deduplicated_df, "doc_id", "kept") == {
        (7, text): 2,
        (7, "Short."): 1,
        (9, ""): 1,
        (None, ""): 1,
    }


def test_job_empties_duplicate_texts_after_first_occurrence(spark, folders):
    docs = collect_sorted_by_id(jobs.read_table(spark, folders["small"], "documents"))
    seen, n_duplicates = set(), 0
    for doc, row in zip(
        docs,
        collect_sorted_by_id(jobs.sentence_dedup(spark, folders["small"])),
        strict=True,
    ):
        assert row.n_bytes - row.n_removed == len(row.text.encode())
        if doc.text in seen and len(doc.text.split()) >= SpanRule().enough_words:
            n_duplicates += 1
            assert not row.text.strip()
        seen.add(doc.text)
    assert n_duplicates
