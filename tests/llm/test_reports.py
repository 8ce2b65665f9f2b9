"""Test that reports match their reference SQL and that the pipeline applies each stage in order."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyweave.llm import reports
from tallyweave.llm.__main__ import main
from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, apply_random_edits, random_text

WITH_SQL = [
    name.removesuffix("_SQL").lower() for name in vars(reports) if name.endswith("_SQL")
]


def write_data_set(data_dir, docs, labels) -> str:
    tables = {
        "documents": (
            docs,
            {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
        ),
        "labels": (labels, {"doc_id": pa.int64(), "toxic": pa.int32()}),
    }
    for name, (rows, types) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(types, row)) for row in rows], pa.schema(types)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_report_matches_reference_sql(spark, small_data, name):
    with duckdb.connect() as connection:
        for table in reports.SCHEMAS:
            connection.read_parquet(f"{small_data}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(reports, f"{name.upper()}_SQL"))
        actual_df = getattr(reports, name)(spark, small_data)
        assert actual_df.columns == expected.columns
        assert_rows_equal(actual_df, expected.fetchall())


@pytest.mark.parametrize(
    "name", ["packed_documents", "repeated_passages", "token_counts", "source_mix"]
)
def test_cli_writes_report_covering_all_documents(spark, small_data, tmp_path, name):
    main([name, small_data, str(tmp_path / "out")], spark)
    output_ids_df = (
        spark.read.parquet(str(tmp_path / "out")).select("doc_id").distinct()
    )
    assert_rows_equal(
        output_ids_df,
        reports.load(spark, small_data, "documents").select("doc_id").collect(),
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    # "Snarfling" is a made-up insult.
    clean = [(n, random_text(n, 100, 400), "ab"[n % 2]) for n in range(100, 400)]
    toxic = [(n, random_text(n, 99, 400) + " snarfling", "a") for n in range(400, 500)]
    duplicates = [
        (500, clean[0][1].replace(" ", "  "), "a"),
        (501, apply_random_edits(clean[1][1], 0, 1), "b"),
        (502, None, None),
    ]
    labels = [(n, int(n >= 400)) for n in range(100, 480)]
    packed_df = corpus_pipeline.run(
        spark, write_data_set(tmp_path, clean + toxic + duplicates, labels)
    )
    ids = [row.doc_id for row in packed_df.collect()]
    assert set(range(101, 400, 2)) < set(ids) < set(range(100, 400))
    assert [sum(doc_id % 2 == parity for doc_id in ids) for parity in (0, 1)] == [
        100,
        200,
    ]


def test_pipeline_on_edge_cases(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_data_set(tmp_path, EDGE_CASE_ROWS, [(1, 0), (None, None)])
    )
    assert_rows_equal(
        packed_df.filter("piece = 0").select("doc_id"),
        zip([1, 7, 7, None, 0, 12, 14, 15, 16, 17, 2**62]),
    )


def test_pipeline_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_set(tmp_path, [], [])).count() == 0
