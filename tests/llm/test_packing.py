"""Test that packing preserves every token, respects sequence capacity and uses a near-optimal number of sequences."""

from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers

from tallyweave.llm import configuration_lp, packing
from tallyweave.llm.tokenizing import ID_TYPE, TokenizerFile
from tests.helpers import sort_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text

END_TOKEN = 2


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.load("byte_bpe_50k.json")


@pytest.mark.parametrize("capacity", [1, 2, 7, 32, 45])
def test_knapsack_matches_reference_recurrence(capacity):
    rng = np.random.default_rng(capacity)
    for _ in range(50):
        prices = (
            np.arange(capacity + 1)
            * rng.random(capacity + 1)
            * (rng.random(capacity + 1) < 0.4)
        )
        best_values = [0.0]
        for size in range(1, capacity + 1):
            best_values.append(
                max(
                    prices[length] + best_values[size - length]
                    for length in range(1, size + 1)
                )
            )
        configuration = configuration_lp.best_configuration(prices)
        assert sum(configuration) <= capacity and prices[
            list(configuration)
        ].sum() == pytest.approx(best_values[-1])


@pytest.mark.parametrize("most", [2, 50, 10**12])
def test_plan_satisfies_demand_exactly(most):
    demand = np.random.default_rng(most).integers(0, most, 41) * (np.arange(41) > 0)
    plan = configuration_lp.pack_histogram(demand)
    packed_counts = np.zeros_like(demand)
    for configuration, num_bins in plan.items():
        assert num_bins > 0 and 0 < sum(configuration) <= 40
        np.add.at(packed_counts, list(configuration), num_bins)
    assert packed_counts.tolist() == demand.tolist()


def test_linear_program_beats_best_fit_decreasing_on_medium_lengths():
    demand = np.bincount(
        np.random.default_rng(0).integers(25, 62, 50_000), minlength=129
    )
    lower_bound = demand @ np.arange(129) / 128
    assert (
        configuration_lp._pack_remaining_items(Counter(), demand).total()
        > 1.05 * lower_bound
    )
    assert configuration_lp.pack_histogram(demand).total() < 1.02 * lower_bound


def test_chunks_and_packs_edge_case_documents(spark, tokenizer, either_plan):
    rows = (
        EDGE_CASE_ROWS
        + [(100 + n, random_text(n, n % 40)) for n in range(200)]
        + [(99, " a" * 127)]
    )
    capacity = 64
    reference = tokenizers.Tokenizer.from_buffer(tokenizer.contents)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, END_TOKEN],
            ID_TYPE,
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, chunk, start, end - start, ids[start:end].tobytes())
            )

    packed_df = packing.pack_documents(
        documents(spark, rows), tokenizer, END_TOKEN, capacity
    )
    chunks = packed_df.orderBy("offset").collect()
    sequences = defaultdict(bytes)
    assert sort_rows(chunk[:5] for chunk in chunks) == sort_rows(expected)
    for chunk in chunks:
        assert chunk.offset * ID_TYPE.itemsize == len(sequences[chunk.sequence_id])
        assert chunk.offset + chunk.length <= capacity
        sequences[chunk.sequence_id] += chunk.ids
    assert len(sequences) <= sum(chunk.length for chunk in chunks) / capacity + 4
    assert {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    } == sequences


def test_empty_table(no_docs, tokenizer):
    assert packing.pack_documents(no_docs, tokenizer, END_TOKEN).count() == 0
