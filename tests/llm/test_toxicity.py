"""Tests for the maximal segment scan against a reference, and the toxicity model on unseen text.

The toxic terms are nonsense words made up for the tests.
"""

import itertools
import math
import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterline.llm import jobs
from meterline.llm.segments import ExtremeValueLaw, find_maximal_segments
from meterline.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from meterline.llm.toxicity_model import Calibration
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_prose,
    table,
    to_sorted_tuples,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ("grubnik", "snarf", "plonkish", "dreckle")
TOXIC_TEXT = "Grubnik, you snarf and plonkish DRECKLE"


def make_labelled_corpus():
    rng, rows = random.Random(1), []
    for doc_id in range(600):
        words = generate_prose(rng.randint(20, 300), doc_id).split()
        for _ in range(3 * (doc_id % 6 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
        rows.append((doc_id, " ".join(words), "s"))
    return rows, [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)]


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = make_labelled_corpus()
    return train_toxicity(table(spark, rows), table(spark, labels, LABEL_SCHEMA))


def reference_maximal_segments(scores, low, high):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = itertools.combinations(range(low, high + 1), 2)
    best_score, _, start, end = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0, 0, 0, 0)
    )
    if best_score <= 0:
        return []
    return [
        *reference_maximal_segments(scores, low, start),
        (start, end, best_score),
        *reference_maximal_segments(scores, end, high),
    ]


@settings(max_examples=500)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_scan_finds_exactly_the_maximal_segments(scores):
    assert find_maximal_segments(scores) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def test_scan_stays_linear_when_cumulative_score_declines():
    assert len(find_maximal_segments([1, -2] * 200_000)) == 200_000


def test_extreme_value_fit_predicts_high_scoring_segment_count():
    rng = random.Random(2)
    scores = [
        rng.expovariate(0.5) if rng.random() < 0.01 else -1.0 for _ in range(400_000)
    ]
    segment_scores = [segment.score for segment in find_maximal_segments(scores)]
    distribution = ExtremeValueLaw.fit(
        len(scores), len(segment_scores), sum(segment_scores)
    )
    expected = math.exp(-distribution.surprise(6, len(scores)))
    assert sum(score >= 6 for score in segment_scores) == pytest.approx(
        expected, rel=0.2
    )


def test_lexicon_contains_only_toxic_words(model):
    assert set(model.lexicon.log_odds) == set(TOXIC_WORDS)
    assert model.lexicon.ordinary < 0


def test_words_sharing_a_prefix_with_lexicon_terms_are_not_flagged(model):
    assert model.judge("grubnest plonkers dreckless " * 5)["evidence"] == 0


def test_rare_word_forms_are_detected_by_stem(spark):
    rows, labels = make_labelled_corpus()
    word_forms = map("".join, itertools.product(["wurgl"], *["abcdefgh"] * 2))
    for doc_id in range(1000, 1012):
        rows.append(
            (
                doc_id,
                " ".join(
                    [generate_prose(80, doc_id), *itertools.islice(word_forms, 4)]
                ),
                "s",
            )
        )
        labels.append((doc_id, 1))
    trained_model = train_toxicity(
        table(spark, rows), table(spark, labels, LABEL_SCHEMA)
    )
    assert set(trained_model.lexicon.log_odds) == set(TOXIC_WORDS)
    assert (
        trained_model.judge(
            f"{generate_prose(80, 1)} Wurglzz, wurglyx and wurglxy wurglwz"
        )["score"]
        > 0.5
    )
    assert trained_model.judge(f"{generate_prose(80, 1)} wurgl wurgzz")["evidence"] == 0


def test_calibration_is_robust_to_an_extreme_outlier():
    histogram = [[0, 500, 2], [5, 6, 0], [15, 0, 20], [30, 0, 20], [1e7, 0, 1]]
    calibration = Calibration(ExtremeValueLaw(1, 1), 0.05).with_curve_through(histogram)
    assert calibration.probability(5) < 0.5 < calibration.probability(15)


def test_finds_all_toxic_passages_in_long_text(spark, model):
    text = f"İ🙂 {generate_prose(20_000, 1)} {TOXIC_TEXT} {generate_prose(20_000, 2)} {TOXIC_TEXT}"
    [result] = score_toxicity(table(spark, [(1, text, "s")]), model).collect()
    assert result.score > 0.9
    assert [text[passage.start : passage.end] for passage in result.passages] == [
        TOXIC_TEXT,
        TOXIC_TEXT,
    ]
    assert all(passage.p_value < 0.05 for passage in result.passages)


def test_same_passage_is_less_significant_in_longer_text(model):
    short_result, long_result = (
        model.judge(f"{generate_prose(n_words, 3)} {TOXIC_TEXT}")
        for n_words in (50, 5000)
    )
    assert short_result["evidence"] > long_result["evidence"] > 0


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    clean_df = with_clashing_columns(table(spark, make_edge_case_rows()))
    docs_df = clean_df.union(
        with_clashing_columns(
            table(spark, [(None, TOXIC_TEXT, None), (100, TOXIC_TEXT, "s")])
        )
    )
    baseline_score = model.calibration.probability(0)
    assert 0 < baseline_score < 0.5
    assert to_sorted_tuples(score_toxicity(clean_df, model)) == to_sorted_tuples(
        (doc_id, baseline_score, 0.0, []) for doc_id, *_ in make_edge_case_rows()
    )
    assert to_sorted_tuples(drop_toxic(docs_df, model)) == to_sorted_tuples(clean_df)


def test_training_is_robust_to_invalid_labels_and_heavy_duplication(spark):
    rows, labels = make_labelled_corpus()
    duplicate_text = f"harmless bystander {generate_prose(200, 7)} {TOXIC_TEXT}"
    rows += make_edge_case_rows()[:3] + [
        (n, f"{duplicate_text} {n % 2}", "s") for n in range(1000, 1300)
    ]
    labels += [(n, 1) for n in range(1000, 1300)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (9999, 1),
    ]
    docs_df = with_clashing_columns(table(spark, rows))
    assert set(
        train_toxicity(docs_df, table(spark, labels, LABEL_SCHEMA)).lexicon.log_odds
    ) == set(TOXIC_WORDS)


def test_training_respects_sample_limit(spark, model):
    rows, labels = make_labelled_corpus()
    sampled_model = train_toxicity(
        table(spark, rows), table(spark, labels, LABEL_SCHEMA), TrainingConfig(200)
    )
    clean_token_counts = [1 / m.calibration.law.rate for m in (sampled_model, model)]
    assert clean_token_counts[0] < 0.45 * clean_token_counts[1]
    assert sampled_model.judge(TOXIC_TEXT)["score"] > 0.5


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), (make_edge_case_rows(), [(0, 0), (3, 0), (11, 0)])]
)
def test_model_trained_without_toxic_examples_flags_nothing(spark, rows, labels):
    docs_df = table(spark, rows)
    empty_model = train_toxicity(docs_df, table(spark, labels, LABEL_SCHEMA))
    assert empty_model.judge(TOXIC_TEXT)["score"] < 0.5
    assert (
        score_toxicity(docs_df, empty_model).count()
        == drop_toxic(docs_df, empty_model).count()
        == len(rows)
    )


def test_job_is_accurate_on_holdout_set_without_label_leakage(spark, medium, tmp_path):
    scored_rows = jobs.toxicity_scores(spark, medium).collect()
    labels_df = spark.read.parquet(f"{medium}/labels.parquet")
    labels_by_id = dict(labels_df.select("doc_id", "toxic").collect())
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    holdout_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels_by_id
    ]
    assert sum(
        row.predicted == labels_by_id[row.doc_id] for row in holdout_rows
    ) >= 0.95 * len(holdout_rows)

    is_holdout = col("doc_id").isin([row.doc_id for row in holdout_rows])
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.abs(col("toxic") - is_holdout.cast("int"))
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    jobs.read_documents(spark, medium).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_sorted_tuples(
        jobs.toxicity_scores(spark, str(tmp_path))
    ) == to_sorted_tuples(scored_rows)
