"""Extract the main text of web pages by classifying text blocks with a decision tree.

Python only parses each page into blocks. Spark adds the word counts and link densities of each
block's neighbours (Kohlschütter et al., 2010), applies the tree and concatenates the blocks
classified as main content.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from meterline.llm.decision_tree import Tree, fit_tree, predict
from meterline.llm.html_blocks import Block, extract_text_blocks
from meterline.llm.page_examples import MAIN_WORD, generate_example_pages
from meterline.llm.sampling import bounded_sample
from meterline.llm.text import let, text_or_empty
from meterline.sources.frames import create_small_df
from meterline.sources.workspace import materialize

_BLOCK_FEATURES = Block._fields[1:]
_NEIGHBOUR_FEATURES = {
    f"{side}_{name}": (offset, name)
    for side, offset in (("previous", -1), ("next", 1))
    for name in ("words", "link_density")
}
FEATURES = (*_BLOCK_FEATURES, *_NEIGHBOUR_FEATURES)


def _parse_blocks(html_column: str) -> Column:
    """Parse an HTML column into an array of blocks, each with its ``text`` and its own features."""
    fields = {"text": pa.string()} | dict.fromkeys(_BLOCK_FEATURES, pa.float64())
    blocks_type = pa.list_(pa.struct(fields))

    @arrow_udf(from_arrow_type(blocks_type))
    def parse_html(markups: pa.Array) -> pa.Array:
        pages = (extract_text_blocks(markup.as_py()) for markup in markups)
        rows = (
            [(text, *map(float, features)) for text, *features in blocks]
            for blocks in pages
        )
        return pa.array(rows, blocks_type)

    return parse_html(text_or_empty(html_column))


def _feature_columns(blocks: Column, block: Column, position: Column) -> list[Column]:
    """Return the ``FEATURES`` of the ``block`` at ``position``, using 0 for missing neighbours."""
    neighbour_features = (
        get(blocks, position + offset)[name]
        for offset, name in _NEIGHBOUR_FEATURES.values()
    )
    return [
        *(block[name] for name in _BLOCK_FEATURES),
        *(coalesce(x, lit(0.0)) for x in neighbour_features),
    ]


def build_block_table(pages: DataFrame) -> DataFrame:
    """Return one row per block to label: ``page_id``, ``position``, ``text`` and ``FEATURES``."""
    parsed = pages.select("page_id", _parse_blocks("html").alias("blocks"))
    exploded = parsed.select("*", posexplode("blocks").alias("position", "block"))
    features = _feature_columns(col("blocks"), col("block"), col("position"))
    aliased_features = (
        feature.alias(name) for name, feature in zip(FEATURES, features, strict=True)
    )
    return exploded.select("page_id", "position", "block.text", *aliased_features)


def build_example_blocks(spark: SparkSession, seed: int = 42) -> DataFrame:
    """Build the default training set: blocks from synthetic pages, labelled with ``is_main``."""
    pages = create_small_df(
        spark, enumerate(generate_example_pages(seed=seed)), "page_id long, html string"
    )
    return build_block_table(pages).withColumn(
        "is_main", col("text").contains(MAIN_WORD)
    )


def train_block_tree(labelled_blocks: DataFrame, max_rows: int = 100_000) -> Tree:
    """Fit a tree on up to ``max_rows`` rows from ``build_block_table`` labelled with ``is_main``."""
    training_data = materialize(
        labelled_blocks.select("page_id", "position", *FEATURES, "is_main").dropna()
    )
    sample = bounded_sample(
        training_data, xxhash64("page_id", "position"), max_rows
    ).toArrow()
    features = np.column_stack([sample[name] for name in FEATURES])
    return fit_tree(features, sample["is_main"].to_numpy())


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, without a shuffle.

    Main content blocks are concatenated in page order, separated by spaces. The default tree
    removes menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments.

    A page that is null, empty or has no main content yields an empty string. Pages are parsed in
    full regardless of length or malformed markup. Duplicate rows and null ids or URLs are passed
    through, other columns are ignored, and empty input returns no rows.
    """
    model = (
        train_block_tree(build_example_blocks(pages.sparkSession))
        if tree is None
        else tree
    )

    def filter_main_blocks(blocks: Column) -> Column:
        return F.filter(
            blocks,
            lambda block, position: predict(
                model, _feature_columns(blocks, block, position)
            ),
        )

    text = array_join(let(_parse_blocks("html"), filter_main_blocks)["text"], " ")
    return pages.select("page_id", "url", text.alias("text"))
