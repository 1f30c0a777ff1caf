"""URL filtering: explicit rules first, then gradient-boosted trees on URL features."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.llm.frames import (
    bounded_sample,
    pack_columns,
    unpack_columns,
    sanitize_text,
)
from sillon.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"

# Keywords common in the hostnames of pornography, gambling, drug sales and advertising sites.
SPAM_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# Patterns for the suffix features: the host's top-level domain and the path's file extension.
_SUFFIXES = {"host": r"\.([^.:]{1,24})(?::\d*)?$", "path": r"\.([^./]{1,8})$"}
_PRIOR_URLS = 20
_URLS_PER_TRAINING_TASK = 25_000


def _parsed(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Parse ``url`` into ``host`` (ASCII-lowercased) and ``path``; both are empty if it has no ``://``."""
    url = sanitize_text("url")
    host = F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    return df.select(
        *extra_cols, url.alias("url"), host.alias("host"), path.alias("path")
    )


def _with_matching_rule(parsed: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the longest matching ``rule`` and its ``verdict``; both are null if no rule matches."""
    rule_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        if rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(f"the verdict of {rule} must be {ALLOW} or {BLOCK}")
        host, slash, path = rule.partition("/")
        is_match = F.concat(F.lit("."), "host").endswith(f".{host.lower()}") & F.col(
            "path"
        ).startswith(slash + path)
        rule_exprs.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
                ),
            )
        )
    match = F.coalesce(
        *rule_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    return parsed.withColumn("match", match).select(*parsed.columns, "match.*")


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of ``text`` in bits per character."""
    characters = F.array_remove(F.array_distinct(F.split(text, "")), "")
    probs = F.transform(
        characters,
        lambda character: 1 - F.length(F.replace(text, character)) / F.length(text),
    )
    return F.aggregate(probs, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def lexical_features() -> dict[str, Column]:
    """Return the features derived only from ``url``, ``host`` and ``path``, keyed by name."""
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "url_digit_ratio": count_matches(url, "[0-9]")
        / F.greatest(F.length(url), F.lit(1)),
        "host_digit_ratio": count_matches(host, "[0-9]")
        / F.greatest(F.length(host), F.lit(1)),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&;]+"),
    }


def _suffix(part: str) -> Column:
    return F.lower(F.regexp_extract(part, _SUFFIXES[part], 1))


def _with_features(
    parsed: DataFrame, suffix_counts: DataFrame, total: int, blocked: int
) -> DataFrame:
    """Add the ``features`` vector: lexical features plus each suffix's frequency and smoothed block rate."""
    df, feature_cols = parsed, list(lexical_features().values())
    for part in _SUFFIXES:
        # Safe to broadcast: at most one small row per training URL, and the training set is capped.
        lookup = suffix_counts.where(F.col("part") == part).select(
            F.struct("*").alias(f"{part}_counts")
        )
        counts = F.col(f"{part}_counts")
        df = df.join(F.broadcast(lookup), _suffix(part) == counts["suffix"], "left")
        suffix_total, suffix_blocked = (
            F.coalesce(counts[name], F.lit(0)) for name in ("total", "blocked")
        )
        feature_cols += [
            suffix_total / total,
            (suffix_blocked + _PRIOR_URLS * blocked / total)
            / (suffix_total + _PRIOR_URLS),
        ]
    features = array_to_vector(
        F.array(*(feature.cast("double") for feature in feature_cols))
    )
    return df.select(*parsed.columns, features.alias("features"))


@dataclass(frozen=True)
class UrlModel:
    """A GBT classifier and its training-set counts. ``trees`` is None unless both classes were present."""

    trees: GBTClassificationModel | None
    suffix_counts: DataFrame
    total: int
    blocked: int

    def score(self, parsed: DataFrame) -> DataFrame:
        if self.trees is None:
            return parsed.withColumn("score", F.lit(self.blocked / max(self.total, 1)))
        predictions = self.trees.transform(
            _with_features(parsed, self.suffix_counts, self.total, self.blocked)
        )
        return predictions.select(
            *parsed.columns, vector_to_array("probability")[1].alias("score")
        )


def generate_weak_labels(
    pages: DataFrame, rules: Mapping[str, str], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Generate heuristic ``url, blocked`` labels for an unlabelled crawl.

    A matching rule's verdict is the label. Other URLs are labelled blocked if a host token is in ``spam_words``,
    and allowed otherwise: on their own, the few URLs covered by rules would be a biased sample.
    """
    is_spam = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(spam_words)).cast("array<string>")
    )
    with_rules = _with_matching_rule(
        _parsed(pages.where(F.col("url").isNotNull())), rules
    )
    return with_rules.select(
        "url", F.coalesce(F.col("verdict") == BLOCK, is_spam).alias("blocked")
    )


def train_url_model(
    labelled: DataFrame,
    *,
    max_training_urls: int = 200_000,
    trees: int = 20,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Train on ``url, blocked`` rows, sampling down to at most ``max_training_urls`` distinct URLs.

    Rows with nulls are dropped. URLs are deduplicated, and a URL is labelled blocked if any of its rows is.
    With a single class the model returns a constant score; with no training rows it returns 0.
    """
    deduped = (
        labelled.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    sample = bounded_sample(
        materialize(deduped), F.col("url"), F.lit(1), max_training_urls
    )
    examples = materialize(_parsed(sample, F.col("blocked").cast("int").alias("label")))
    counts = [
        F.count("*").alias("total"),
        F.count_if(F.col("label") == 1).alias("blocked"),
    ]
    suffixes = F.array(
        *(
            F.struct(F.lit(part).alias("part"), _suffix(part).alias("suffix"))
            for part in _SUFFIXES
        )
    )
    suffix_counts = materialize(
        examples.select("label", F.inline(suffixes))
        .groupBy("part", "suffix")
        .agg(*counts)
    )
    total, blocked = examples.agg(*counts).first()
    if not 0 < blocked < total:
        return UrlModel(None, suffix_counts, total, blocked)
    # Boosting scans the data once per level of each tree, so coalesce to avoid many tiny tasks.
    train_df = _with_features(examples, suffix_counts, total, blocked).select(
        "label", "features"
    )
    train_df = materialize(train_df).coalesce(-(-total // _URLS_PER_TRAINING_TASK))
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.2,
        minInstancesPerNode=3,
        seed=seed,
    )
    return UrlModel(classifier.fit(train_df), suffix_counts, total, blocked)


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel,
    *,
    threshold: float = 0.5,
    passthrough_cols: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Classify each ``url`` without a shuffle. Returns ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``rules`` maps a host and path prefix, such as ``example.net/en/``, to ``allow`` or ``block``. A rule matches
    that host and its subdomains. The longest match takes precedence, and ties go to ``block``. If no rule matches,
    a URL is blocked when its ``score`` is at least ``threshold``. A null URL, or one without ``://``, has an
    empty host and path and is scored as usual. Long URLs are not truncated, and duplicate rows are preserved.
    """
    scored = model.score(
        _with_matching_rule(_parsed(pages, pack_columns(passthrough_cols)), rules)
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    )
    return unpack_columns(
        scored.withColumn("verdict", verdict),
        "host",
        "path",
        "rule",
        "verdict",
        "score",
    )
