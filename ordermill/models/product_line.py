"""Predict a product's line from its name, using naive Bayes over unigrams and bigrams."""

from functools import partial, reduce

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.names import damage_mask
from ordermill.functions.text import words
from ordermill.session import run_concurrently
from ordermill.storage import eager_checkpoint

_NUM_FEATURES = 1 << 12
_SMOOTHING = 0.1
_PRODUCT_COLUMNS = ("product_code", "product_name", "known_line_id")


def predict_product_line(
    lines: DataFrame, product: DataFrame, num_folds: int = 3
) -> DataFrame:
    """Predict the product line, with its probability, for each distinct code and name in ``lines``.

    Predictions are out-of-fold: codes are split into folds, each scored by a model trained on the
    others. Rows with a ``known_line_id`` thus give a fair estimate of accuracy on new products.
    """
    product_names = (
        lines.selectExpr("product_code", "product_name", "true AS on_lines")
        .union(product.selectExpr("product_code", "product_name", "false"))
        .dropna()
        .groupBy("product_code", "product_name")
        .agg(F.expr("any(on_lines) AS on_lines"))
        .join(
            product.selectExpr("product_code", "line_id AS known_line_id"),
            "product_code",
            "left",
        )
        .selectExpr("*", f"pmod(xxhash64(product_code), {num_folds}) AS fold")
    )
    examples = eager_checkpoint(_with_features(product_names))
    fold_labels = examples.select("fold", "known_line_id").dropna().distinct().collect()
    fallback_line_id = product.selectExpr("min(line_id)").scalar()

    def predict_fold(fold: int) -> DataFrame:
        held_out = examples.filter(f"on_lines AND fold = {fold}")
        line_ids = sorted(
            {line_id for label_fold, line_id in fold_labels if label_fold != fold}
        )
        if not line_ids:
            return held_out.select(*_PRODUCT_COLUMNS, fallback_line_id, F.lit(0.0))
        return _fit_and_predict(examples.filter(f"fold <> {fold}"), held_out, line_ids)

    predictions = run_concurrently(
        lines.sparkSession, *(partial(predict_fold, fold) for fold in range(num_folds))
    )
    return reduce(DataFrame.union, predictions).toDF(
        *_PRODUCT_COLUMNS, "predicted_line_id", "confidence"
    )


def _with_features(product_names: DataFrame) -> DataFrame:
    """Add hashed unigram and bigram features, masking names so clean and font-damaged spellings match."""
    bigrams_sql = "transform(words, (word, i) -> concat_ws(' ', word, nvl(get(words, i + 1), '')))"
    terms = product_names.withColumn(
        "words", words(damage_mask("product_name"))
    ).selectExpr("* EXCEPT (words)", f"concat(words, {bigrams_sql}) AS terms")
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hashing_tf.transform(terms).drop("terms")


def _fit_and_predict(
    training: DataFrame, held_out: DataFrame, line_ids: list[int]
) -> DataFrame:
    classes_sql = f"array({', '.join(f'{line_id}L' for line_id in line_ids)})"
    labelled = training.filter("known_line_id IS NOT NULL").selectExpr(
        "features", f"double(array_position({classes_sql}, known_line_id) - 1) AS label"
    )
    model = NaiveBayes(smoothing=_SMOOTHING).fit(labelled)
    return model.transform(held_out).select(
        *_PRODUCT_COLUMNS,
        F.expr(f"{classes_sql}[int(prediction)]"),
        F.array_max(vector_to_array(F.col("probability"))),
    )
