"""The full model input of listings as one sparse table of (key, feature, value) rows.

Numbers are imputed and scaled, flags are taken as they are, every category
value and every term of the text vocabularies is a feature of its own. All
fitted statistics come from training rows: one row of medians, one of spreads,
a table of categories and a small vocabulary for each text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.text import lower_or_empty, nan_to_null
from lodgelens.operators import encoders as E
from lodgelens.operators.metrics import overall_percentiles


@dataclass
class MatrixColumns:
    """Input columns by treatment; ``texts`` gives the least number of rows and the most terms of a vocabulary."""

    numbers: list[str]
    flags: list[str]
    categories: list[str]
    texts: dict[str, tuple[int, int]]


@dataclass
class FeatureMatrix:
    """Fitted on training rows; ``transform`` gives the features of any rows with the same columns."""

    columns: MatrixColumns
    medians: dict[str, float | None]
    spreads: dict[str, float | None]
    categories: DataFrame
    terms: dict[str, dict[str, float]]

    def transform(self, df: DataFrame, key: str) -> DataFrame:
        """(key, feature, value) of every value that is neither null nor 0."""
        c = self.columns
        rows = E.scale(_filled(df, self.medians, c), self.spreads)
        measured = rows.select(key, F.explode(F.array(*[
            F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value")) for name in c.numbers + c.flags])).alias("f")) \
            .select(key, "f.*").where("value <> 0")
        # The vocabulary has one row per value: Spark broadcasts it while it is small and splits hot values otherwise.
        named = _named(rows, key, c.categories).join(self.categories, "feature", "left_semi").select(key, "feature", F.lit(1.0).alias("value"))
        result = measured.unionByName(named)
        for name, vocabulary in self.terms.items():
            weights = E.weigh_terms(df, key, lower_or_empty(name), vocabulary)
            result = result.unionByName(weights.select(
                key, F.concat(F.lit(f"{name}:"), "term").alias("feature"), F.col("weight").alias("value")))
        return result


def _named(df: DataFrame, key: str, categories: list[str]) -> DataFrame:
    return df.select(key, F.explode(F.array(*[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in categories])).alias("feature"))


def _filled(df: DataFrame, medians: dict[str, float | None], columns: MatrixColumns) -> DataFrame:
    numbers = df.withColumns({c: nan_to_null(F.col(c).cast("double")) for c in columns.numbers})
    return E.impute(numbers, medians, columns.flags, columns.categories)


def fit(train: DataFrame, columns: MatrixColumns, key: str) -> FeatureMatrix:
    """Medians, spreads, category values and vocabularies of the ``train`` rows."""
    medians = overall_percentiles(train, [(c, nan_to_null(F.col(c).cast("double")), 0.5) for c in columns.numbers])
    filled = _filled(train, medians, columns)
    # Rows are counted along with the spreads, for the weights of terms.
    rows, *spreads = filled.agg(F.count("*"), *[F.stddev_pop(c) for c in columns.numbers]).first()
    return FeatureMatrix(columns, medians, dict(zip(columns.numbers, spreads)), _named(filled, key, columns.categories).select("feature").distinct(),
                         {c: E.fit_terms(train, lower_or_empty(c), *size, rows) for c, size in columns.texts.items()})
