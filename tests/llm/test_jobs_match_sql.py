"""Check text jobs against their reference SQL on realistic and edge-case documents."""

import duckdb
import pytest

from meterline.llm import jobs, jobs_sql
from tests.llm.corpus import make_edge_case_rows, generate_prose, table
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def odd_documents(spark, tmp_path_factory):
    """Write the edge-case rows plus synthetic lists that violate the line-level quality rules."""
    data_dir = tmp_path_factory.mktemp("odd_documents")
    list_texts = [
        "\n".join(template.format(generate_prose(9, n)) for n in range(9))
        for template in ("• {}", "{}… ")
    ]
    rows = [*make_edge_case_rows(), *((200, text, "s") for text in list_texts)]
    table(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["medium", "odd_documents"])
def test_quality_rules_match_reference_sql(spark, request, tables):
    source = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        connection.register("documents", jobs.read_documents(spark, source).toArrow())
        expected = connection.sql(jobs_sql.QUALITY_RULES).to_arrow_table()
    assert_same_rows(jobs.quality_rules(spark, source), expected)
