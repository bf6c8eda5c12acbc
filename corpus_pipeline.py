"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the input columns.
See the operator docstrings for how nulls, duplicate rows and very long texts are handled. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from meterline.llm import jobs
from meterline.llm.quality import drop_low_quality
from meterline.llm.simhash import drop_near_duplicates
from meterline.llm.toxicity import drop_toxic
from meterline.sources.stages import ensure_same_source, stored_stage
from meterline.sources.workspace import materialize

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB instead of 64 MB, unless the session already sets a limit.

    Python workers retain their peak memory across stages, on top of the executor's full heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def filter_by_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    _limit_arrow_batch_size(spark)
    return drop_toxic(docs, jobs.build_toxicity_model(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights. Copies keep their id."""
    return jobs.build_production_mix(docs).documents()


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row, including duplicates, a position in a training sequence."""
    _limit_arrow_batch_size(spark)
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("toxicity", filter_by_toxicity),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet.

    With ``output_dir``, each result is stored there under its stage name, and an interrupted run
    resumes at the first missing stage. Otherwise, they are scratch tables in the shared directory.
    """
    docs = jobs.read_documents(spark, sf_dir)
    if output_dir:
        ensure_same_source(spark, output_dir, sf_dir)
    for name, stage in STAGES:
        if output_dir:
            docs = stored_stage(
                spark, f"{output_dir}/{name}", stage, spark, docs, sf_dir
            ).read()
        else:
            docs = materialize(stage(spark, docs, sf_dir)).rows
    return docs
