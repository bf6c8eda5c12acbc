"""Toxicity classification based on each text's highest-scoring passages.

Tokens are scored by their toxic-versus-clean log-odds under a Dirichlet prior. A single pass finds
all maximal-scoring segments, and an extreme value distribution fitted to clean texts determines
which are significant for the text's length. Their surprise values (negative log E-values) sum to
the text's evidence, which a logistic curve maps to a probability. As a result, a short insult is
not diluted by a long text, and a clean text does not accumulate evidence from length alone.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    left,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    pmod,
    size,
    split,
    udf,
    xxhash64,
    zeroifnull,
)

from meterline.llm.sampling import bounded_sample
from meterline.llm.segments import ExtremeValueLaw
from meterline.llm.text import let, text_or_empty, sliding_windows, words
from meterline.llm.toxicity_model import (
    STEM_LETTERS,
    Calibration,
    Lexicon,
    ToxicityModel,
    tokenize,
)
from meterline.operators.combining import broadcast_if_small, top_per_group
from meterline.sources.workspace import materialize

_DEDUP_SHINGLE_WORDS = 5

_SCORE_SCHEMA = (
    "score double, evidence double,"
    " passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    - ``max_examples``: maximum number of labelled documents to train on, sampled by id hash.
    - ``prior``: Dirichlet pseudo-count per token, split between classes in proportion to size.
    - ``least_log_odds``: minimum log-odds for a toxic token. The rest are pooled as ordinary.
    - ``least_stem_log_odds``: the equivalent threshold for stems, which also match unseen words.
    - ``least_share``: minimum relative frequency of a token or stem in toxic text. Its inverse
      bounds the lexicon size.
    - ``max_expected``: E-value threshold. A passage is significant if a clean text of the same
      length is expected to contain at most this many with an equal or higher score.
    - ``folds``: number of cross-validation folds. Calibration uses out-of-fold scores.
    """

    max_examples: int = 50_000
    prior: float = 5.0
    least_log_odds: float = 1.0
    least_stem_log_odds: float = 2.0
    least_share: float = 1e-6
    max_expected: float = 0.05
    folds: int = 5


def _build_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample and deduplicate the labelled texts, and assign each a ``fold``.

    Duplicates would count as independent evidence for all their words. Texts with the same minimum
    shingle hash (MinHash), which covers most near-duplicates, are therefore kept once per class.
    """
    valid_labels_df = labels_df.where(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = materialize(
        valid_labels_df.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_df = bounded_sample(doc_labels, xxhash64("doc_id"), config.max_examples)
    shingles = let(
        words(col("text")), lambda w: sliding_windows(w, _DEDUP_SHINGLE_WORDS, xxhash64)
    )
    texts = materialize(
        docs_df.select("doc_id", text_or_empty("text").alias("text"))
        .join(broadcast_if_small(sampled_df, config.max_examples), "doc_id")
        .select(
            "text",
            "toxic",
            xxhash64("text").alias("draw"),
            coalesce(array_min(shingles), xxhash64("text")).alias("family"),
            monotonically_increasing_id().alias("row"),
        )
    )
    canonical_df = top_per_group(
        texts.rows, ["family", "toxic"], ["draw", "row"], 1, "place"
    )
    deduped_df = texts.rows.join(
        broadcast_if_small(*materialize(canonical_df.select("row"))), "row"
    )
    fold = pmod(xxhash64("family"), lit(config.folds))
    return deduped_df.select("text", "toxic", fold.alias("fold"))


def _aggregate_by_stem(
    token_counts_df: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Expand each token into its stems and sum ``count_cols`` per stem."""
    stem_lengths = F.filter(
        lit(list(STEM_LETTERS)), lambda length: length < F.length("token")
    )
    exploded_df = token_counts_df.withColumn("letters", explode(stem_lengths))
    by_stem = exploded_df.groupBy(left("token", "letters").alias("token"))
    return by_stem.agg(*(F.sum(name).alias(name) for name in count_cols))


def _fit_lexicons(
    examples_df: DataFrame, config: TrainingConfig
) -> tuple[Lexicon, list[Lexicon]]:
    """Fit a lexicon on all examples and one per held-out fold. A token counts once per text."""

    @arrow_udf("string")
    def distinct_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            (" ".join(set(tokenize(text.as_py()))) for text in texts), pa.string()
        )

    count_conditions = {
        f"count_{fold}_{toxic}": (col("fold") == fold) & (col("toxic") == toxic)
        for fold in range(config.folds)
        for toxic in (0, 1)
    }
    counts_df = materialize(
        examples_df.select(
            "fold", "toxic", explode(split(distinct_tokens("text"), " ")).alias("token")
        )
        .where(col("token") != "")
        .groupBy("token")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    ).rows
    totals = np.reshape(
        counts_df.agg(*(zeroifnull(F.sum(name)) for name in count_conditions)).first(),
        (-1, 2),
    )
    toxic_count = sum(col(f"count_{fold}_1") for fold in range(config.folds))
    min_count = max(2.0, config.least_share * float(totals[:, 1].sum()))
    frequent_terms = [
        df.where(toxic_count >= min_count).toArrow().to_pandas().set_index("token")
        for df in (counts_df, _aggregate_by_stem(counts_df, list(count_conditions)))
    ]

    def fit_on_folds(folds: np.ndarray) -> Lexicon:
        token_counts, stem_counts = (
            dict(
                zip(
                    pdf.index,
                    pdf.to_numpy().reshape(-1, config.folds, 2)[:, folds].sum(1),
                )
            )
            for pdf in frequent_terms
        )
        class_totals = totals[folds].sum(axis=0)
        lexicon = Lexicon.fit(
            token_counts, class_totals, config.prior, config.least_log_odds
        )
        return lexicon.with_stems(
            token_counts,
            stem_counts,
            class_totals,
            config.prior,
            config.least_stem_log_odds,
        )

    folds = np.arange(config.folds)
    return fit_on_folds(folds), [fit_on_folds(folds[folds != fold]) for fold in folds]


def _calibrate(
    examples_df: DataFrame, fold_lexicons: list[Lexicon], max_expected: float
) -> Calibration:
    """Fit the calibration on out-of-fold scores.

    The extreme value distribution uses clean examples only; the logistic curve uses all examples.
    """
    lexicons_bc = examples_df.sparkSession.sparkContext.broadcast(
        [tuple(lexicon) for lexicon in fold_lexicons]
    )

    def score_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicons = [Lexicon(*fields) for fields in lexicons_bc.value]
        for batch in batches:
            yield pd.DataFrame(
                (
                    toxic,
                    len(tokens),
                    [segment.score for segment in lexicons[fold].segments(tokens)],
                )
                for tokens, toxic, fold in zip(
                    map(tokenize, batch.text), batch.toxic, batch.fold
                )
            )

    scored = materialize(
        examples_df.mapInPandas(
            score_segments, "toxic int, tokens long, scores array<double>"
        )
    )
    total_score = aggregate("scores", lit(0.0), lambda acc, score: acc + score)
    # Decimal sums are exact, so the model does not depend on row order.
    metrics = (col("tokens"), size("scores"), total_score.cast("decimal(28, 9)"))
    clean_totals_df = scored.rows.where("toxic = 0").agg(
        *(zeroifnull(F.sum(metric)) for metric in metrics)
    )
    calibration = Calibration(
        ExtremeValueLaw.fit(*map(float, clean_totals_df.first())), max_expected
    )

    @udf("double", useArrow=True)
    def sum_evidence(scores: list[float], num_tokens: int) -> float:
        return round(
            math.fsum(calibration.evidence(score, num_tokens) for score in scores), 1
        )

    histogram_df = scored.rows.groupBy(sum_evidence("scores", "tokens")).agg(
        count_if(col("toxic") == 0), count_if(col("toxic") == 1)
    )
    return calibration.with_curve_through(
        np.reshape(sorted(histogram_df.collect()), (-1, 3))
    )


def train_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on ``docs_df`` joined by ``doc_id`` to the 0/1 ``toxic`` labels in ``labels_df``.

    Null and unmatched labels are ignored, and a document with conflicting labels is treated as
    toxic. Without toxic examples the model finds no passages and scores every text below 0.5.
    """
    examples_df = _build_training_examples(docs_df, labels_df, config)
    lexicon, fold_lexicons = _fit_lexicons(examples_df, config)
    return ToxicityModel(
        lexicon, _calibrate(examples_df, fold_lexicons, config.max_expected)
    )


def _score_texts(docs_df: DataFrame, model: ToxicityModel) -> Column:
    lexicon_bc = docs_df.sparkSession.sparkContext.broadcast(tuple(model.lexicon))
    calibration = model.calibration

    @pandas_udf(_SCORE_SCHEMA)
    def predict_toxicity(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(ToxicityModel(Lexicon(*lexicon_bc.value), calibration).judge, texts)
        )

    return predict_toxicity(text_or_empty("text"))


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), ``evidence`` and significant ``passages``.

    Each passage has ``start`` and ``end`` offsets in code points, ``log_odds`` and ``p_value``.
    The score depends only on the full text, so identical texts score the same. Null and empty texts
    get the lowest score. Duplicate rows and null ids are preserved, other columns are ignored, and
    empty input returns no rows.
    """
    scored_df = docs_df.select("doc_id", _score_texts(docs_df, model).alias("verdict"))
    return scored_df.select("doc_id", "verdict.*")


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, with all their columns."""
    return docs_df.where(_score_texts(docs_df, model)["score"] < threshold)
