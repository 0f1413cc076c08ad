"""Predict the dealer name in email bodies that the label rules can't parse."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.extraction.customer import body_columns
from ordermill.functions.text import clean_text, trim, words
from ordermill.operators.rows import filter_without_pushdown
from ordermill.storage import pin_counted

_NUM_FEATURES = 1 << 12
_MIN_CONFIDENCE = 0.5

# A name never spans a line break, an HTML tag or a colon.
_SEGMENT_BOUNDARY_PATTERN = r"\R|</?[A-Za-z][^<>]*+>|[:：]"
# Letters that can carry an accent. Masking them makes accented, unaccented and decomposed words match.
_ACCENTABLE_PATTERN = r"(?i)[adeiouy\p{M}[\p{L}&&[^a-z]]]+"

# Features of the segment alone. The preceding field label is excluded to avoid target leakage: the
# model would learn nothing else, and the unparsed bodies lack those labels.
_FEATURES_SQL = r"""
    array(
        concat('first ', get(words, 0)),
        concat('opening ', concat_ws(' ', get(words, 0), get(words, 1))),
        concat('words ', least(array_size(words) DIV 2, 8)),
        concat('lower case ', piece RLIKE r'\p{Ll}', array_size(words) > 2),
        concat('digits ', piece RLIKE '[0-9]'),
        concat('punctuation ', piece RLIKE '[,.;!?]')
    )
"""


def predict_body_name(docs: DataFrame) -> DataFrame:
    """Predict which segment is the dealer name in each non-blank body without a known field label.

    The rules supply the training data: in each body they can parse, the extracted segment is a positive
    example and the rest are negatives. Both result columns are null if no segment exceeds ``_MIN_CONFIDENCE``.
    """
    bodies = docs.select("path", "body_text").withColumns(body_columns())
    examples = (
        _split_body_segments(filter_without_pushdown(bodies, "body_name <> ''"))
        .groupBy("traits", (clean_text("piece") == F.col("body_name")).alias("label"))
        .agg(F.expr("count(*) AS weight"))
    )
    unparsed_bodies = filter_without_pushdown(
        bodies, F.isnull("body_name") & (trim("body_text") != "")
    )
    best_segment_sql = f"""
        max(struct(confidence, -place AS earliness, piece))
        FILTER (WHERE piece IS NOT NULL AND confidence > {_MIN_CONFIDENCE}) AS best
    """
    return (
        _with_confidence(_split_body_segments(unparsed_bodies), examples)
        .groupBy("path")
        .agg(F.expr(best_segment_sql))
        .selectExpr("path", "best.piece AS predicted_name", "best.confidence")
    )


def _with_confidence(segments: DataFrame, examples: DataFrame) -> DataFrame:
    """Add each segment's naive Bayes probability of being a name, or 0 if there are no training examples."""
    examples, example_count = pin_counted(examples)
    if example_count == 0:
        return segments.selectExpr("*", "0D AS confidence")
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_FEATURES
    )
    training = hashing_tf.transform(examples).selectExpr(
        "features", "double(label) AS label", "weight"
    )
    scored = (
        NaiveBayes(weightCol="weight")
        .fit(training)
        .transform(hashing_tf.transform(segments))
    )
    return scored.withColumn(
        "confidence", F.get(vector_to_array(F.col("probability")), 1)
    )


def _split_body_segments(bodies: DataFrame) -> DataFrame:
    """Return one row per non-blank segment, with its features. A body with none yields one null segment."""
    segments = F.array_remove(
        F.transform(F.split("body_text", _SEGMENT_BOUNDARY_PATTERN), trim), ""
    )
    return (
        bodies.select(
            "path", "body_name", F.posexplode_outer(segments).alias("place", "piece")
        )
        .withColumn(
            "words", words(F.lower(F.regexp_replace("piece", _ACCENTABLE_PATTERN, "*")))
        )
        .selectExpr("* EXCEPT (words)", f"{_FEATURES_SQL} AS traits")
    )
