"""Bank type classifier trained on hand-labelled names, for banks that keyword rules misclassify."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.functions.banks import tokenise_name
from paytally.functions.text import strip, strip_to_null
from paytally.models.store import save_model
from paytally.operators.selection import last_per_key
from paytally.operators.skew import lookup_join
from paytally.schemas import INPUT_SCHEMAS
from paytally.storage.tables import TableSpec

log = logging.getLogger(__name__)

NUM_HASH_FEATURES = 2**16

CLASSIFIED_BANKS = TableSpec(
    "typed_banks",
    INPUT_SCHEMAS["stored_banks"]
    | dict.fromkeys(["source", "bank_type", "predicted_type"], "string"),
    key=("bank_id",),
)


def _extract_terms() -> Column:
    """Extract unigrams and bigrams from ``bank_name``. Bigrams include start and end markers."""
    # Uppercase first to normalise letters that have two lowercase forms.
    tokens = tokenise_name(F.upper("bank_name"))
    bigrams = F.zip_with(
        F.array_prepend(tokens, "^"),
        F.array_append(tokens, "$"),
        lambda first, second: F.concat_ws(" ", first, second),
    )
    return F.concat(tokens, bigrams)


def clean_labels(bank_labels: DataFrame) -> DataFrame:
    """Trim bank names and drop labels with a missing name or type."""
    stripped = bank_labels.withColumn("bank_name", strip_to_null("bank_name"))
    return stripped.dropna(subset=["bank_name", "bank_type"])


def train(labels: DataFrame, num_features: int = NUM_HASH_FEATURES) -> PipelineModel:
    """Fit a multinomial logistic regression on the terms of the labelled names.

    Uses feature hashing, so no term is dropped regardless of vocabulary size.
    """
    stages = [
        StringIndexer(inputCol="bank_type", outputCol="label"),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        # Disable standardization so a term seen only once cannot outweigh common terms.
        LogisticRegression(
            family="multinomial",
            regParam=0.003,
            standardization=False,
            maxIter=25,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(
        labels.select("bank_type", _extract_terms().alias("terms"))
    )


def classify(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a ``predicted_type`` column based on each row's ``bank_name``."""
    indexer, vectorizer, classifier = model.stages
    scored = classifier.transform(
        vectorizer.transform(df.withColumn("terms", _extract_terms()))
    )
    predicted_type = F.lit(list(indexer.labelsArray[0]))[
        F.col("prediction").cast("int")
    ]
    return scored.select(*df.columns, predicted_type.alias("predicted_type"))


def train_and_evaluate(
    bank_labels: DataFrame, cutoff_date: date, model_path: str
) -> DataFrame:
    """Train on labels before ``cutoff_date``, predict the rest, and save the model and accuracy."""
    labels = clean_labels(bank_labels)
    train_df = labels.filter(F.col("labelled_on") < cutoff_date)
    test_df = labels.filter(F.col("labelled_on") >= cutoff_date).select(
        "label_id", "bank_name", F.col("bank_type").alias("actual_type")
    )
    if train_df.isEmpty():
        log.warning("no labels before %s, so no model was trained", cutoff_date)
        return test_df.withColumn("predicted_type", F.lit(None).cast("string"))

    model = train(train_df)
    predictions = classify(model, test_df)
    is_correct = (F.col("predicted_type") == F.col("actual_type")).cast("double")
    metrics = predictions.agg(
        F.count("*").alias("rows"), F.avg(is_correct).alias("accuracy")
    )
    save_model(labels.sparkSession, model, model_path, metrics.first().asDict())
    return predictions


def reclassify_banks(
    model_path: str | None,
    banks: DataFrame,
    known_banks: DataFrame,
    bank_labels: DataFrame,
) -> DataFrame:
    """Resolve each bank's type and record its ``source``.

    Precedence is ``known_banks``, then the latest label, then the model prediction. Both lookups
    require an exact match on the stored name. Without a saved model, unmatched banks get a null
    type.
    """
    bank_names = banks.select("bank_id", F.col("bank_name").alias("stored_name"))
    if model_path is None:
        scored = bank_names.withColumn("predicted_type", F.lit(None))
    else:
        stripped = bank_names.withColumn("bank_name", strip("stored_name"))
        scored = classify(PipelineModel.load(model_path), stripped)

    latest_labels = last_per_key(
        clean_labels(bank_labels), ["bank_name"], ["labelled_on", "label_id"]
    )
    df = scored.withColumn("bank_name", F.col("stored_name"))
    for source, source_df in {"known": known_banks, "label": latest_labels}.items():
        lookup_df = source_df.select("bank_name", F.col("bank_type").alias(source))
        df = lookup_join(df, lookup_df, ["bank_name"], "left")
    resolved_columns = {
        "source": F.when(F.isnotnull("known"), "known")
        .when(F.isnotnull("label"), "label")
        .otherwise("model"),
        "bank_type": F.coalesce("known", "label", "predicted_type"),
    }
    return CLASSIFIED_BANKS.fit(df.withColumns(resolved_columns))
