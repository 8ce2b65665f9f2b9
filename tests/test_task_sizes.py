"""Tests that citation reports bound task size on large inputs by scaling parallelism above the session default."""

import pytest

from tallyweave.plans import citations, network
from tallyweave.session import TASK_ROWS, shuffle_partitions, temporary_settings


@pytest.fixture
def most_tasks(spark, tmp_path, cost):
    """Run a report on citation data sized for 40 tasks and return the maximum task count of any stage."""
    citations_df = spark.range(100, 2100).selectExpr(
        "string(id) AS citing", "string(id % 7) AS cited"
    )
    citations_df.write.parquet(str(tmp_path / "patent_citations.parquet"))

    def measure_max_tasks(report, expected_row_count):
        settings = {
            TASK_ROWS.name: "50",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with temporary_settings(spark, settings):
            assert len(report(spark, str(tmp_path)).collect()) == expected_row_count
        assert shuffle_partitions(spark) == 8
        return max(cost("numTasks"))

    return measure_max_tasks


def test_degree_distribution(most_tasks):
    assert most_tasks(network.citation_degree_distribution, 5) >= 40


def test_patent_degrees(most_tasks):
    assert most_tasks(citations.patent_degrees, 2007) >= 40


def test_similar_patents(most_tasks):
    assert most_tasks(network.similar_patents_by_references, 0) >= 40


def test_generations(most_tasks):
    assert most_tasks(network.citation_generations, 287) >= 40
