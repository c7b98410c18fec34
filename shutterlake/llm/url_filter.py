"""Allow or block pages by URL, applying explicit rules first and falling back to boosted trees on lexical features."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    length,
    lit,
    log2,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from shutterlake.llm.boosting import (
    BoostedTrees,
    BoostingParams,
    bounded_sample,
    logistic,
)
from shutterlake.llm.corpus import write_working_table
from shutterlake.operators.joins import skew_safe_join

MAX_EXAMPLES = 50_000
# Smoothing prior: a suffix's block rate stays close to the overall rate until it has about this many labeled URLs.
SUFFIX_PRIOR = 20
# Statistics are computed per host suffix, and per suffix combined with the first directory of the path.
SUFFIXES = ("suffix", "section")

# Lexical features, as SQL expressions over the URL components and the host suffix statistics.
FEATURES = {
    "length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "query_length": "length(query)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "parameters": "regexp_count(query, '[^&;]+')",
    "valued_parameters": "regexp_count(query, '=[^&;]+')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "host_vowel_ratio": "regexp_count(host, '[aeiou]') / greatest(length(host), 1)",
    "host_hyphens": "regexp_count(host, '-')",
    "escapes": "regexp_count(url, '[%@]')",
    "entropy": "entropy",
    "host_entropy": "host_entropy",
    "extension_length": "length(regexp_extract(path, '[.]([^./]*)$'))",
    "suffix_length": "length(suffix)",
    **{
        f"{key}_{name}": f"coalesce({key}_{name}, 0)"
        for key in SUFFIXES
        for name in ("share", "excess")
    },
}


@dataclass(frozen=True)
class Rule:
    """An ``allow`` or ``block`` rule that matches a host and its subdomains when the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, plus each suffix's ``share`` of labeled URLs and ``excess`` block rate over the base rate."""

    trees: BoostedTrees
    suffixes: DataFrame

    @classmethod
    def fit(
        cls,
        labeled_urls: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        boosting_params: BoostingParams = BoostingParams(),
    ) -> UrlModel:
        """Train on rows with a ``url`` and a boolean ``blocked`` column.

        Suffix statistics use all rows, while the trees are trained on at most ``max_examples`` URLs. Rows with a null
        are dropped. URLs are deduplicated and count as blocked if any of their rows is. If there are no examples, the
        model blocks nothing.
        """
        examples = labeled_urls.select("url", "blocked").dropna().groupBy("url")
        examples = write_working_table(
            with_url_parts(
                examples.agg(F.max(col("blocked").cast("int")).alias("label"))
            )
        )
        num_examples, base_rate = examples.agg(count("*"), avg("label")).first()
        suffix_stats = (
            examples.select(explode(array(*SUFFIXES)).alias("suffix"), "label")
            .groupBy("suffix")
            .agg(
                (count("*") / max(num_examples, 1)).alias("share"),
                (
                    (F.sum("label") - count("*") * (base_rate or 0))
                    / (count("*") + SUFFIX_PRIOR)
                ).alias("excess"),
            )
        )
        suffix_stats = write_working_table(suffix_stats)
        sample = _with_features(
            bounded_sample(examples, "url", max_examples).repartition("url"),
            suffix_stats,
        )
        sample = (
            sample.select(xxhash64("url").alias("draw"), "features", "label")
            .toArrow()
            .sort_by("draw")
        )
        return cls(
            BoostedTrees.fit(
                _to_feature_matrix(sample["features"]),
                sample["label"].to_numpy(),
                boosting_params,
            ),
            suffix_stats,
        )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, longest matching ``rule``, ``verdict`` and ``score``.

    If no rule matches, a page is blocked when its score exceeds ``threshold``. Ties between rules of equal length go
    to the first one listed. A URL that is null or lacks ``://`` gets an empty host and path and is still scored. Rows
    are classified independently, regardless of length or id. Other columns are ignored, and empty input returns no
    rows.
    """
    trees = model.trees

    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(logistic(trees.margins(_to_feature_matrix(features))))

    scored_df = _with_features(
        with_url_parts(pages.select("page_id", "url")), model.suffixes
    )
    scored_df = scored_df.withColumns(
        {"rule": _longest_matching_rule(rules), "score": score("features")}
    )
    verdict = coalesce(
        "rule.verdict", when(col("score") > threshold, "block").otherwise("allow")
    )
    return scored_df.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        verdict.alias("verdict"),
        "score",
    )


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Label each ``url`` as ``blocked`` or not according to the rules, for use when there are no human labels.

    A model trained on these weak labels generalizes the rules to URLs that resemble the blocked ones.
    """
    parsed_df = with_url_parts(pages.select("url").dropna())
    return parsed_df.select(
        "url",
        _longest_matching_rule(rules)["verdict"].eqNullSafe("block").alias("blocked"),
    )


def with_url_parts(df: DataFrame) -> DataFrame:
    """Parse ``url`` into non-null ``host`` (lowercased), ``suffix``, ``path``, ``section`` and ``query`` columns."""
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)\??([^#]*)", group)
        for group in (1, 2, 3)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = df.withColumns({"url": url, "host": host, "path": path, "query": query})
    suffix = substring_index("host", ".", -1)
    first_directory = regexp_extract("path", "^/([^/]*)/", 1)
    return parsed_df.withColumns(
        {"suffix": suffix, "section": concat_ws("/", suffix, first_directory)}
    )


def _with_features(parsed_df: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    enriched_df = parsed_df.withColumns(
        {"entropy": _entropy(col("url")), "host_entropy": _entropy(col("host"))}
    )
    features = array(*(expr(feature).cast("double") for feature in FEATURES.values()))
    for key in SUFFIXES:
        enriched_df = skew_safe_join(
            enriched_df,
            suffix_stats.toDF(key, f"{key}_share", f"{key}_excess"),
            [key],
            "left",
        )
    return enriched_df.withColumn("features", features)


def _entropy(text: Column) -> Column:
    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    return aggregate(
        array_remove(array_distinct(split(text, "")), ""), lit(0.0), add_entropy_term
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<name string, verdict string>"),
    )


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().reshape(-1, len(FEATURES))
