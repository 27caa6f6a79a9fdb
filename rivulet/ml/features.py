"""Feature preparation: categorical indexes, salutation recoding, filling,
derived counts and flags, vector assembly, scaling and reproducible splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.records import md5_bucket
from rivulet.operators.ordered import number_rows

# Rare salutations folded into common ones; any other salutation is kept.
SALUTATION_GROUPS = {
    "Mlle": "Miss", "Mme": "Miss", "Ms": "Miss",
    "Dr": "Mr", "Major": "Mr", "Capt": "Mr", "Sir": "Mr", "Don": "Mr",
    "Lady": "Mrs", "Countess": "Mrs",
    "Jonkheer": "Other", "Col": "Other", "Rev": "Other",
}

# Age given to a passenger with no age, by recoded salutation.
AGE_BY_SALUTATION = {"Miss": 22.0, "Mr": 33.0, "Mrs": 36.0, "Other": 46.0, "Master": 5.0}


def index_strings(df: DataFrame, cols: Sequence[str], outs: Sequence[str]) -> DataFrame:
    """Number each column's distinct values from 0 by descending frequency,
    ties alphabetical, as doubles.  One multi-column indexer fits all columns
    in a single pass; only the value counts reach the driver."""
    model = StringIndexer(inputCols=list(cols), outputCols=list(outs),
                          stringOrderType="frequencyDesc").fit(df)
    return model.transform(df)


def extract_salutation(name: Column) -> Column:
    """The first run of ASCII letters followed by a dot ('' when none)."""
    return F.regexp_extract(name, r"([A-Za-z]+)\.", 1)


def recode_values(col: Column, mapping: Mapping[str, str]) -> Column:
    """Replace listed values of one column; other values pass through."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.element_at(lookup, col), col) if mapping else col


def fill_by_group(value: Column, group: Column, fills: Mapping[str, float]) -> Column:
    """Fill nulls of ``value`` from a per-group table of constants."""
    lookup = F.create_map(*[F.lit(x) for kv in fills.items() for x in kv])
    return F.coalesce(value, F.element_at(lookup, group))


def group_mean_fill(df: DataFrame, value: str, group: str, filled: str, digits: int = 0) -> DataFrame:
    """Fills missing (null or NaN) ``value`` with the rounded mean of its ``group``.

    Adds ``filled``: whether a mean was put in.  A group without values stays null.
    """
    known = F.nanvl(value, F.lit(None).cast("double"))
    means = df.groupBy(F.col(group).alias("_group")).agg(F.round(F.avg(known), digits).alias("_mean"))
    joined = df.join(means, F.col(group).eqNullSafe(F.col("_group")))
    return joined.withColumns({filled: known.isNull() & F.col("_mean").isNotNull(),
                               value: F.coalesce(known, "_mean")}).drop("_group", "_mean")


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack named numeric columns, in order, into one vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def feature_pipeline(df: DataFrame, stages: Sequence) -> DataFrame:
    """Fit a chain of feature stages on ``df`` and apply it."""
    return Pipeline(stages=list(stages)).fit(df).transform(df)


def scale_features(df: DataFrame, col: str = "features", out: str = "scaled") -> DataFrame:
    """Divide each feature by its sample standard deviation, without centring."""
    return feature_pipeline(df, [StandardScaler(inputCol=col, outputCol=out, withMean=False, withStd=True)])


def holdout_bucket(key: Column) -> Column:
    """Bucket 0-99 from the MD5 of the key's text; stable across runs,
    partitionings and engines."""
    return md5_bucket(key.cast("string"), 100)


def frequency_index(df: DataFrame, col: str, out: str, count_col: str = "count") -> DataFrame:
    """One row per distinct value of ``col`` with its row count and a 0-based
    index by count descending, ties by value ascending (binary order).

    Unlike a fitted string indexer nothing reaches the driver, so it suits columns with
    millions of distinct values.
    """
    order = [F.col(count_col).desc(), F.col(col).asc()]
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    return number_rows(counts, order, out).withColumn(out, F.col(out).cast("double"))
