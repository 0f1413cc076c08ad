"""Fuzzy matching for mistyped product codes and font-damaged product names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.names import damage_mask
from ordermill.functions.text import words
from ordermill.operators.edit_distance import edit_distance_join
from ordermill.operators.joins import lookup_join
from ordermill.operators.rows import mode_by_key


def find_nearest_product_codes(
    codes: DataFrame, product: DataFrame, max_edits: int = 1
) -> DataFrame:
    """Match each distinct ``product_code`` to the nearest master code within ``max_edits``, ignoring case."""
    input_codes = codes.selectExpr("product_code", "upper(product_code) AS probe")
    master_codes = product.groupBy(F.expr("upper(product_code) AS target")).agg(
        F.expr("min(product_code) AS code")
    )
    pairs = edit_distance_join(
        input_codes.select("probe").distinct(), master_codes.select("target"), max_edits
    )
    best_matches = (
        pairs.join(master_codes, "target")
        .groupBy("probe")
        .agg(F.expr("min_by(code, struct(distance, code)) AS suggested_code"))
    )
    return input_codes.join(best_matches, "probe").drop("probe")


def repair_garbled_product_names(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Suggest a corrected spelling for each distinct product name, word by word.

    The vocabulary comes from active product names. An out-of-vocabulary word is replaced by the most
    frequent word with the same damage mask. This also works for new products, which reuse existing words.
    """
    master_words = product.filter("is_active").select(
        F.explode(words("product_name")).alias("word")
    )
    word_by_mask = mode_by_key(
        master_words.withColumn("mask", damage_mask("word")), "mask", "word"
    )
    input_words = (
        lines.select("product_name")
        .dropna()
        .distinct()
        .select(
            "product_name",
            F.posexplode_outer(words("product_name")).alias("place", "word"),
        )
        .withColumn("mask", damage_mask("word"))
    )
    input_words = lookup_join(
        input_words, master_words.distinct().selectExpr("word", "word AS known"), "word"
    )
    input_words = lookup_join(input_words, word_by_mask.toDF("mask", "meant"), "mask")
    ordered_words_sql = "array_sort(collect_list(struct(place, coalesce(known, meant, word) AS word))).word"
    return input_words.groupBy("product_name").agg(
        F.expr(f"array_join({ordered_words_sql}, ' ') AS repaired_name"),
        F.expr("int(count(meant) - count(known)) AS changed_words"),
        F.expr("int(count(word) - count(meant)) AS unknown_words"),
    )
