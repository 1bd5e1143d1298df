"""Learn whether a production/UAT value difference is formatting or real.

Features are computed by native Spark expressions from the column name and
the two values only: for each normaliser, whether both values become equal
after it, plus length and character-class differences.  A tree ensemble from
Spark ML learns from analyst verdicts ('format' or 'real') how those signals
combine per column; training and scoring are distributed Spark jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.compare import loose_text
from tidemark.functions.normalize import (
    canonical_decimal,
    normalize_text,
    pad_fraction,
    pad_sort_tokens,
    strip_token_zeros,
    strip_zero_fraction,
    to_ascii,
    trim_fraction_zeros,
)

LABELS = ("format", "real")
# Normalisers whose agreement is a feature.
SIGNALS = {
    "loose": loose_text,
    "text": normalize_text,
    "ascii": to_ascii,
    "decimal": canonical_decimal,
    "token_zeros": strip_token_zeros,
    "sorted_tokens": pad_sort_tokens,
    "nanos": pad_fraction,
    "fraction_zeros": trim_fraction_zeros,
    "zero_fraction": strip_zero_fraction,
}


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False)).cast("double")


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")


def _token_values(c: Column) -> Column:
    """Sorted canonical decimals of the non-empty '|'-separated tokens."""
    tokens = F.filter(F.split(c, r"\|", -1), lambda t: t != "")
    return F.array_sort(F.transform(tokens, lambda t: canonical_decimal(t)))


def with_features(df: DataFrame, a: str = "production", b: str = "uat") -> DataFrame:
    """Add numeric feature columns comparing ``a`` and ``b``."""
    pa, pb = F.col(a), F.col(b)
    feats = {f"f_{name}": _flag(fn(pa) == fn(pb)) for name, fn in SIGNALS.items()}
    feats["f_digits"] = _flag(_digits(pa) == _digits(pb))
    feats["f_sorted_digits"] = _flag(
        F.array_sort(F.split(F.regexp_replace(F.coalesce(pa, F.lit("")), r"[^0-9|]", ""), r"\|"))
        == F.array_sort(F.split(F.regexp_replace(F.coalesce(pb, F.lit("")), r"[^0-9|]", ""), r"\|"))
    )
    feats["f_head"] = _flag(F.substring_index(pa, ".", 1) == F.substring_index(pb, ".", 1))
    feats["f_token_values"] = _flag(_token_values(pa) == _token_values(pb))
    feats["f_len_diff"] = F.log1p(F.abs(F.length(pa) - F.length(pb))).cast("double")
    feats["f_len"] = F.log1p(F.greatest(F.length(pa), F.length(pb))).cast("double")
    return df.withColumns({k: F.coalesce(v, F.lit(0.0)) for k, v in feats.items()})


def feature_names() -> list[str]:
    return [f"f_{n}" for n in SIGNALS] + ["f_digits", "f_sorted_digits", "f_head", "f_token_values", "f_len_diff", "f_len"]


def train_triage(labelled: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit the triage model on rows with ``reviewer_label`` set."""
    rows = with_features(labelled.filter(F.col("reviewer_label").isin(*LABELS)))
    rows = rows.withColumn("label", (F.col("reviewer_label") == "real").cast("double"))
    stages = [
        StringIndexer(inputCol="column_name", outputCol="column_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["column_index"], outputCols=["column_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["column_vec", *feature_names()], outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60, maxDepth=8, seed=seed),
    ]
    return Pipeline(stages=stages).fit(rows)


def score_triage(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``p_real`` and ``predicted_label`` ('real' when p_real >= 0.5)."""
    scored = model.transform(with_features(rows))
    p_real = vector_to_array(F.col("probability"))[1]
    keep = [c for c in rows.columns]
    return scored.select(*keep, p_real.alias("p_real")).withColumn(
        "predicted_label", F.when(F.col("p_real") >= 0.5, F.lit("real")).otherwise(F.lit("format"))
    )


def differing_pairs(cells: DataFrame) -> DataFrame:
    """Rows whose two values are both present and unequal as text."""
    return cells.filter(F.col("production").isNotNull() & F.col("uat").isNotNull() & (F.col("production") != F.col("uat")))


def save_triage(model: PipelineModel, path: str) -> None:
    """Store a trained triage model (overwriting an earlier one at ``path``)."""
    model.write().overwrite().save(path)


def load_triage(path: str) -> PipelineModel:
    """A stored triage model, ready for ``score_triage``."""
    return PipelineModel.load(path)
