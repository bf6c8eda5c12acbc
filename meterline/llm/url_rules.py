"""Match URLs against allow and block rules, given as a short list or a DataFrame of any size.

A rule matches its host and all subdomains when the URL path starts with the rule's path. The
longest matching rule takes precedence; ties prefer the longer host, then block over allow.
"""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    every,
    explode,
    least,
    left,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
)

from meterline.errors import InputError
from meterline.llm.text import text_or_empty
from meterline.operators.combining import broadcast_if_small
from meterline.sources.workspace import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def _lower_ascii(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url_col: str) -> list[Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty without "://"."""
    host, path = (
        regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return [_lower_ascii(host).alias("host"), path.alias("path")]


def _rule_struct(verdict: Column, host: Column, path: Column) -> Column:
    """Encode a rule as a struct ordered by precedence, so the maximum is the best match."""
    name = concat(host, path)
    return struct(
        F.length(name).alias("length"),
        F.length(host).alias("host_length"),
        (verdict == "block").alias("blocks"),
        name.alias("name"),
        verdict.alias("verdict"),
    )


def _match_rule_list(urls_df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    def match_rule(rule: UrlRule) -> Column:
        host = _lower_ascii(lit(rule.host))
        path = lit(rule.path)
        host_matches = concat(lit("."), "host").endswith(concat(lit("."), host))
        is_match = host_matches & col("path").startswith(path)
        return when(is_match, _rule_struct(lit(rule.verdict), host, path))

    null_rule = lit(None).cast("struct<name: string, verdict: string>")
    best_match = array_max(array(*map(match_rule, rules))) if rules else null_rule
    return urls_df.withColumn("ruling", best_match)


def _match_rule_table(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Match rules with two equi-joins to avoid comparing a URL with every rule for its host.

    The first join finds the URL's domains that have rules, along with their path prefix lengths.
    The second looks up the URL path truncated to each of those lengths.
    """
    domain = _lower_ascii(col("host"))
    prefix = text_or_empty("path")
    deduped_rules = materialize(
        rules_df.groupBy(domain.alias("domain"), prefix.alias("prefix")).agg(
            F.max(_rule_struct(col("verdict"), domain, prefix)).alias("ruling"),
            every(text_or_empty("verdict").isin("allow", "block")).alias("has_verdict"),
        )
    )
    max_labels, invalid_count = deduped_rules.rows.agg(
        coalesce(F.max(size(split("domain", r"\."))), lit(1)),
        count_if(col("domain").isNull() | ~col("has_verdict")),
    ).first()
    if invalid_count:
        raise InputError(
            f"{invalid_count} rules lack a host, or a verdict of allow or block"
        )
    prefix_lengths_df = deduped_rules.rows.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("cuts")
    )

    indexed_df = materialize(
        urls_df.withColumn("row", monotonically_increasing_id())
    ).rows
    label_count = least(size(split("host", r"\.")), lit(max_labels))
    matches_df = (
        indexed_df.withColumn("labels", explode(sequence(lit(1), label_count)))
        .selectExpr("row", "path", "substring_index(host, '.', -labels) AS domain")
        .join(broadcast_if_small(prefix_lengths_df, deduped_rules.size), "domain")
        .withColumn(
            "cut", explode(F.filter("cuts", lambda length: length <= F.length("path")))
        )
        .select("row", "domain", left("path", "cut").alias("prefix"))
        .join(broadcast_if_small(*deduped_rules), ["domain", "prefix"])
        .groupBy("row")
        .agg(F.max("ruling").alias("ruling"))
    )
    return indexed_df.join(matches_df.hint("merge"), "row", "left").drop("row")


def with_matching_rule(
    urls_df: DataFrame, rules: Sequence[UrlRule] | DataFrame
) -> DataFrame:
    """Match on ``host`` and ``path``, adding a ``ruling`` struct with ``name`` and ``verdict``.

    ``ruling`` is null if no rule matches. A rule list compiles to one expression with no shuffle
    and suits up to a few hundred rules. A DataFrame with the ``UrlRule`` schema is joined and may
    hold millions. For a DataFrame, null paths are treated as empty, rules are deduplicated, and a
    missing host or invalid verdict raises ``InputError``.
    """
    if isinstance(rules, DataFrame):
        return _match_rule_table(urls_df, rules)
    return _match_rule_list(urls_df, rules)
