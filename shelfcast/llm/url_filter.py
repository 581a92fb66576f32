"""URL filtering with allow/block rules, falling back to a logistic regression classifier."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
)

from shelfcast.llm.columns import unique_column_name

NGRAM_LENGTHS = (3, 4, 5)
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow/block rule for a lowercase host and its subdomains, limited to paths starting with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path in one, such as `example.net/en/`."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return df.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def _ngrams(col_name: str) -> Column:
    """Extract a column's character n-grams, including boundary markers, and prefix each with the column name."""
    padded = concat(lit("^"), col_name, lit("$"))
    ngrams = concat(
        *[
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))."))
            for n in NGRAM_LENGTHS
        ]
    )
    return transform(ngrams, lambda ngram: concat(lit(col_name), ngram))


def _with_features(urls_df: DataFrame, output_col: str, n_features: int) -> DataFrame:
    ngrams_col = unique_column_name(urls_df, "_ngrams")
    tf = HashingTF(
        inputCol=ngrams_col, outputCol=output_col, numFeatures=n_features, binary=True
    )
    return tf.transform(
        urls_df.withColumn(ngrams_col, concat(_ngrams("host"), _ngrams("path")))
    ).drop(ngrams_col)


@dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression on hashed character n-grams of host and path; without a model it blocks nothing."""

    model: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, n_features: int = 2**16, reg_param: float = 0.001
    ) -> UrlClassifier:
        """Train on all rows of a DataFrame with a `url` column and a `blocked` label.

        Rows with a null in either column are ignored, and duplicates add weight. If only one class is present,
        that class is always predicted. If there are no training rows, `model` is None.
        """
        train_df = labelled_df.select(
            "url", col("blocked").cast("double").alias("label")
        ).dropna()
        if train_df.isEmpty():
            return cls(None)
        # Disable standardization so that rare n-grams can't get large coefficients with little penalty.
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, tol=1e-4
        )
        return cls(
            estimator.fit(
                _with_features(_with_host_and_path(train_df), "features", n_features)
            )
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `host`, `path` and `block_probability` columns for each `url`."""
        urls_df = _with_host_and_path(df)
        if self.model is None:
            return urls_df.withColumn("block_probability", lit(0.0))
        features_col = unique_column_name(df, "_features")
        prob_col = unique_column_name(df, "_probabilities")
        model = (
            self.model.copy().setFeaturesCol(features_col).setProbabilityCol(prob_col)
        )
        model.setPredictionCol("").setRawPredictionCol("")
        scored = model.transform(
            _with_features(urls_df, features_col, model.numFeatures)
        )
        return scored.withColumn(
            "block_probability", vector_to_array(col(prob_col))[1]
        ).drop(features_col, prob_col)


def classify_urls(
    df: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `block_probability`, `rule` and `verdict` for each `url`, without a shuffle or Python UDF.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path follows, up to
    `?` or `#`. Both are empty if the URL is null or has no `://`; such rows are still scored by the classifier.
    The longest matching rule takes precedence, with ties going to the earlier rule. If none matches, `rule` is null
    and the page is blocked if its probability exceeds `threshold`. Rules are inlined in the query plan, so use them
    for overrides rather than full blocklists. Duplicate rows get the same verdict; empty input gives empty output.
    """
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    conditions = [(rule, rule.fits(col("host"), col("path"))) for rule in sorted_rules]
    predicted_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return classifier.score(df).withColumns(
        {
            "rule": coalesce(
                *[when(matches, rule.name) for rule, matches in conditions],
                lit(None).cast("string"),
            ),
            "verdict": coalesce(
                *[when(matches, rule.verdict) for rule, matches in conditions],
                predicted_verdict,
            ),
        }
    )
