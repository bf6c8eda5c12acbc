"""URL filtering with allow and block rules, and a fallback classifier for unmatched URLs.

Names such as "bestonlinecasino" have no word delimiters. They are segmented by Viterbi search using
a unigram model built from the full table and the labelled examples. Multinomial naive Bayes then
scores the words in the host and path.
"""

import functools
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from meterline.llm.sampling import bounded_sample
from meterline.llm.url_examples import LABELLED_URLS
from meterline.llm.url_rules import UrlRule, host_and_path, with_matching_rule
from meterline.sources.workspace import materialize

_LETTERS = re.compile(r"[^\W\d_]+")
_MAX_WORD_LENGTH = 24
_NAME_CACHE_SIZE = 100_000

# Cost of an out-of-vocabulary run of letters, in nats. A known word is split from an unknown name
# only if it is too long to be a chance match: "casino" qualifies, the "bet" in "tibet" does not.
_UNKNOWN_RUN_COST = 8.0
_UNKNOWN_LETTER_COST = 1.7


def segment(name: str, costs: Mapping[str, float]) -> list[str]:
    """Return the most likely split of ``name`` into words and unknown runs, in linear time."""
    best = [(0.0, 0)]
    best_unknown = (math.inf, 0)
    for end in range(1, len(name) + 1):
        cost, run_start = min(best_unknown, (best[-1][0] + _UNKNOWN_RUN_COST, end - 1))
        best_unknown = (cost + _UNKNOWN_LETTER_COST, run_start)
        word_candidates = [
            (best[start][0] + costs[word], start)
            for start in range(max(0, end - _MAX_WORD_LENGTH), end)
            if (word := name[start:end]) in costs
        ]
        best.append(min([best_unknown, *word_candidates]))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def _words(host: str, path: str, split: Callable[[str], list[str]]) -> list[str]:
    """Tokenize a URL's host and path, excluding the top-level domain."""
    names = _LETTERS.findall(
        f"{host.rpartition('.')[0] or host} {unquote(path)}".lower()
    )
    return [word for name in names for word in split(name)]


class UrlModel(NamedTuple):
    """Per-word segmentation costs and naive Bayes log-odds of blocking."""

    costs: dict[str, float]
    log_odds: dict[str, float]
    prior_log_odds: float

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[str, bool]],
        corpus_counts: Mapping[str, int],
        smoothing: float = 0.2,
        prior: float = 0.2,
    ) -> "UrlModel":
        """Fit the model from ("host/path", blocked) pairs and corpus word counts.

        The examples and the corpus are weighted equally in the unigram model. ``prior`` is the
        probability that a URL with no known words should be blocked.
        """
        parsed_urls = [(url.partition("/")[::2], blocked) for url, blocked in examples]
        example_counts = Counter(
            word for parts, _ in parsed_urls for word in _words(*parts, str.split)
        )
        unigram_probs: Counter[str] = Counter()
        for counts in (example_counts, corpus_counts):
            total = 2 * sum(counts.values())
            unigram_probs.update(
                {word: count / total for word, count in counts.items()}
            )
        costs = {word: -math.log(prob) for word, prob in unigram_probs.items()}

        class_counts: dict[bool, Counter[str]] = {True: Counter(), False: Counter()}
        for parts, blocked in parsed_urls:
            class_counts[blocked].update(
                _words(*parts, functools.partial(segment, costs=costs))
            )
        vocabulary = class_counts[True] + class_counts[False]
        class_totals = {
            label: class_counts[label].total() + smoothing * len(vocabulary)
            for label in class_counts
        }

        def log_prob(word: str, blocked: bool) -> float:
            return math.log(
                (class_counts[blocked][word] + smoothing) / class_totals[blocked]
            )

        log_odds = {
            word: log_prob(word, True) - log_prob(word, False) for word in vocabulary
        }
        return cls(costs, log_odds, math.log(prior / (1 - prior)))

    def block_chance(self, words: Iterable[str]) -> float:
        """Return the probability that a URL containing ``words`` should be blocked."""
        log_odds = self.prior_log_odds + sum(
            self.log_odds.get(word, 0.0) for word in words
        )
        return (1 + math.tanh(log_odds / 2)) / 2


def count_corpus_words(
    pages_df: DataFrame, min_hosts: int = 3, min_share: float = 1e-6
) -> dict[str, int]:
    """Count distinct hosts for each URL word that appears next to a hyphen or underscore.

    Words below ``min_share`` of the total count are dropped, so at most ``1 / min_share`` remain.
    """
    word_pattern = rf"\p{{L}}{{2,{_MAX_WORD_LENGTH}}}"
    delimited_pattern = (
        rf"(?<=[-_]){word_pattern}(?!\p{{L}})|(?<!\p{{L}}){word_pattern}(?=[-_])"
    )
    words = regexp_extract_all(lower(concat("host", "path")), lit(delimited_pattern), 0)
    host_words_df = pages_df.select(host_and_path("url")).select(
        "host", explode(words).alias("word")
    )
    counts_df = materialize(host_words_df.distinct().groupBy("word").count()).rows
    total = counts_df.agg(zeroifnull(F.sum("count"))).first()[0]
    return dict(
        counts_df.where(col("count") >= max(min_hosts, min_share * total)).collect()
    )


def train_url_model(
    labels_df: DataFrame, pages_df: DataFrame, max_examples: int = 100_000
) -> UrlModel:
    """Train on rows of ``url`` and ``blocked``, using word counts from all of ``pages_df``.

    At most ``max_examples`` distinct URLs are sampled by hash. Rows without a host or a label are
    ignored, and a URL with conflicting labels is treated as blocked.
    """
    parsed_df = labels_df.select(*host_and_path("url"), col("blocked").cast("boolean"))
    address = concat("host", "path").alias("address")
    by_address = parsed_df.where("host != '' AND blocked IS NOT NULL").groupBy(address)
    url_labels = materialize(by_address.agg(F.max("blocked").alias("blocked")))
    examples = bounded_sample(url_labels, xxhash64("address"), max_examples).collect()
    return UrlModel.fit(examples, count_corpus_words(pages_df))


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    model: UrlModel | None = None,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching ``rule`` and ``verdict``.

    ``rules`` is a list or DataFrame, as in ``with_matching_rule``, and the longest match applies.
    If none matches, the classifier blocks URLs whose ``words`` give a ``block_chance`` above 0.5.
    The default model is trained on the built-in examples and word counts from ``pages_df``.

    A ``url`` that is null or lacks "://" has an empty host and path, so it gets the model's prior.
    URLs are never truncated. Duplicate rows and null ids are preserved, other columns are ignored,
    and empty input returns no rows. Rows are classified within their existing partitions, so a
    host with many pages does not cause skew.
    """
    model = model or UrlModel.fit(LABELLED_URLS, count_corpus_words(pages_df))
    model_bc = pages_df.sparkSession.sparkContext.broadcast(tuple(model))

    @pandas_udf("block_chance double, words array<string>")
    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        local_model = UrlModel(*model_bc.value)
        split = functools.lru_cache(_NAME_CACHE_SIZE)(
            lambda name: segment(name, local_model.costs)
        )
        for batch in batches:
            words = [
                _words(host, path, split) for host, path in zip(batch.host, batch.path)
            ]
            yield pd.DataFrame(
                {"block_chance": map(local_model.block_chance, words), "words": words}
            )

    with_rules_df = with_matching_rule(
        pages_df.select("page_id", *host_and_path("url")), rules
    )
    scored_df = with_rules_df.withColumn("guess", classify(struct("host", "path")))
    prediction = when(col("guess.block_chance") > 0.5, "block").otherwise("allow")
    verdict = coalesce("ruling.verdict", prediction).alias("verdict")
    rule = col("ruling.name").alias("rule")
    return scored_df.select("page_id", "host", "path", rule, verdict, "guess.*")
