"""Test that substring deduplication removes exactly the bytes covered by duplicate windows."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tallyweave.llm import anchors
from tallyweave.llm.arrays import flatten_bytes
from tallyweave.llm.run_length_index import RunLengthIndex
from tallyweave.llm.substring_dedup import remove_duplicate_substrings
from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents, apply_random_edits, random_text


def brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[start : start + window])
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[hash(text[start : start + window])] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        deduped_text = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ], deduped_text


def random_strings(seed):
    rng = random.Random(seed)
    alphabet = b"\x00a\xff"[: 1 + seed % 3]
    return [
        bytes(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(1 + seed % 5)
    ]


def test_matching_statistics_equal_brute_force():
    for strings in map(random_strings, range(150)):
        counts = Counter(
            text[start:end]
            for text in strings
            for end in range(len(text) + 1)
            for start in range(end)
        )
        expected = [
            sum(counts[text[start:end]] > 1 for end in range(start + 1, len(text) + 1))
            for text in strings
            for start in range(len(text))
        ]
        assert (
            RunLengthIndex(*flatten_bytes(pa.array(strings)))
            .matching_statistics()
            .max(axis=0)
            .tolist()
            == expected
        )


def test_duplicate_texts_add_few_runs_to_index():
    text = random_text(0, 400)
    baseline_runs, duplicated_runs = (
        RunLengthIndex(*flatten_bytes(pa.array([text] * copies))).num_runs
        for copies in (1, 50)
    )
    assert duplicated_runs <= baseline_runs + 50


@pytest.mark.parametrize("window, reach", [(1, 1), (6, 3), (6, 1), (20, 10), (20, 2)])
def test_every_window_has_one_content_defined_key(monkeypatch, window, reach):
    monkeypatch.setattr(anchors, "PORTION_BYTES", 50)
    key_by_window = {}
    for strings in map(random_strings, range(60)):
        covered, batches = [], anchors.compute_keyed_ranges(
            *flatten_bytes(pa.array(strings)), window, reach
        )
        for text_idx, first, last, key, _ in (
            row for ranges in batches for row in zip(*ranges)
        ):
            for start in range(first, last + 1):
                covered.append((text_idx, start))
                assert (
                    key_by_window.setdefault(
                        strings[text_idx][start : start + window], key
                    )
                    == key
                )
        assert covered == [
            (n, start)
            for n, text in enumerate(strings)
            for start in range(len(text) - window + 1)
        ]


def test_edge_cases_and_duplicates_at_length_threshold(spark):
    passage = random_text(50, 200)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (n, f"{delimiter}{passage[:400]}{delimiter}")
            for n, delimiter in ((20, "("), (21, "["))
        ),
        *(
            (n, f"{delimiter}{passage[500:899]}{delimiter}")
            for n, delimiter in ((22, "("), (23, "["))
        ),
        (24, "é" * 201),
        (25, "b" * 400),
        (26, random_text(51, 90) + "|" + random_text(51, 90)),
        (27, passage[:200]),
        (28, passage[200:400]),
    ]
    assert_rows_equal(
        remove_duplicate_substrings(documents(spark, rows)), brute_force(rows, 400)
    )


def test_splitting_hot_keys_preserves_all_matches(spark, without_broadcasts):
    rows = [
        (n, f"{random_text(n, 12, 3)} {random_text(0, 20)} {random_text(-n, 12, 50)}")
        for n in range(1, 150)
    ]
    rows += [
        (n, apply_random_edits(random_text(1000, 60), n, 3)) for n in range(200, 300)
    ]
    rows += [(n, "ab" * (n - 385)) for n in range(400, 420)] + [
        (500, random_text(500, 30))
    ] * 40
    assert_rows_equal(
        remove_duplicate_substrings(documents(spark, rows), window=40, crowd_bytes=300),
        brute_force(rows, 40),
    )


def test_empty_table(no_docs):
    assert remove_duplicate_substrings(no_docs).count() == 0
