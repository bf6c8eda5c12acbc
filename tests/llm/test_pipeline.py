"""Tests for the pipeline stages, each run on the previous stage's output. The corpus is synthetic."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

import corpus_pipeline
from meterline.errors import OutputError
from meterline.sources.stored_table import read_stored
from meterline.sources.workspace import materialize
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_prose,
    table,
    token_ids,
    to_sorted_tuples,
    with_clashing_columns,
)
from tests.support import column, stopped_at_commit_of

CLEAN_DOCS = [
    (n, generate_prose(60 + n % 200, n), "hot" if n % 3 else f"s{n % 12}")
    for n in range(1000, 1240)
]
# Apart from two made-up toxic words, use only common words so the model learns no spurious terms.
TOXIC_DOCS = [
    (n, f"{generate_prose(90, n, most_syllables=1)} grubnik snarf", "hot")
    for n in range(2000, 2040)
]
LOW_QUALITY_DOCS = [
    (3000, "buy now " * 50, "hot"),
    (3001, generate_prose(90, 1).upper(), "s0"),
]
DUPLICATE_DOCS = [
    (n, CLEAN_DOCS[0][1].replace(" ", "  ", n % 7), "s3") for n in range(4000, 4150)
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = with_clashing_columns(
        table(
            spark,
            CLEAN_DOCS
            + TOXIC_DOCS
            + LOW_QUALITY_DOCS
            + DUPLICATE_DOCS
            + make_edge_case_rows(),
        )
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(row[0], 0) for row in CLEAN_DOCS] + [
        (row[0], 1) for row in TOXIC_DOCS[:30]
    ]
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def after(spark, source):
    """Return each stage's output keyed by stage name, with the input under "documents"."""
    outputs = {
        "documents": (docs_df := spark.read.parquet(f"{source}/documents.parquet"))
    }
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs_df = materialize(stage(spark, docs_df, source)).rows
    return outputs


def removed_doc_ids(outputs, from_stage, to_stage):
    return Counter(column(outputs[from_stage], "doc_id")) - Counter(
        column(outputs[to_stage], "doc_id")
    )


def test_stages_before_packing_preserve_schema_and_row_values(after):
    input_df, *intermediate_dfs, _ = after.values()
    for stage_df in intermediate_dfs:
        assert stage_df.schema == input_df.schema
        assert set(stage_df.collect()) <= set(input_df.collect())


def test_each_filter_removes_only_expected_documents(after):
    assert removed_doc_ids(after, "documents", "quality_rules") == Counter(
        [*range(11), None, 3000, 3001]
    )
    assert removed_doc_ids(after, "quality_rules", "toxicity") == Counter(
        range(2000, 2040)
    )
    assert removed_doc_ids(after, "toxicity", "simhash_near_dedup") == Counter(
        [100, *range(4000, 4150)]
    )


def test_mixing_downsamples_and_upsamples_documents(after):
    row_counts = Counter(after["source_mixing"].collect())
    assert max(row_counts.values()) == 3
    assert len(row_counts) < after["simhash_near_dedup"].count()


def test_packing_preserves_token_counts(after):
    expected = Counter()
    for doc in after["source_mixing"].collect():
        expected[doc.doc_id] += len(token_ids(doc.text)) + 1
    assert (
        dict(after["best_fit_packing"].groupBy("doc_id").sum("length").collect())
        == expected
    )


def test_run_applies_the_stages_in_order(spark, source, after):
    assert to_sorted_tuples(corpus_pipeline.run(spark, source)) == to_sorted_tuples(
        after["best_fit_packing"]
    )


def test_interrupted_run_resumes_without_rerunning_completed_stages(
    spark, source, small, after, tmp_path
):
    with stopped_at_commit_of("simhash_near_dedup"):
        corpus_pipeline.run(spark, source, str(tmp_path))
    committed_paths = set(tmp_path.glob("toxicity/*"))
    resumed_df = corpus_pipeline.run(spark, source, str(tmp_path))
    assert to_sorted_tuples(resumed_df) == to_sorted_tuples(after["best_fit_packing"])
    assert set(tmp_path.glob("toxicity/*")) == committed_paths
    assert to_sorted_tuples(
        read_stored(spark, f"{tmp_path}/source_mixing")
    ) == to_sorted_tuples(after["source_mixing"])
    with pytest.raises(OutputError, match="use a new folder"):
        corpus_pipeline.run(spark, small, str(tmp_path))


@pytest.mark.parametrize(
    "name", ["simhash_near_dedup", "source_mixing", "best_fit_packing"]
)
def test_task_retries_do_not_change_results(spark, source, after, name):
    @udf("boolean")
    def fail_on_first_attempt(doc_id):
        if (doc_id or 0) % 50 == 1 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost by the test")
        return True

    stage_names = list(after)
    flaky_df = after[stage_names[stage_names.index(name) - 1]].where(
        fail_on_first_attempt("doc_id")
    )
    assert to_sorted_tuples(
        dict(corpus_pipeline.STAGES)[name](spark, flaky_df, source)
    ) == to_sorted_tuples(after[name])


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_and_empty_table(spark, source, stage):
    assert stage(
        spark, with_clashing_columns(table(spark, make_edge_case_rows())), source
    ).collect()
    assert stage(spark, table(spark, []), source).isEmpty()
