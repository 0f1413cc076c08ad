"""Match addresses to provinces by name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.names import normalize_lower_nfc
from ordermill.operators.joins import lookup_join, materialize_and_broadcast_if_small
from ordermill.operators.rows import deduplicate_by_key

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"


def match_address_provinces(dealers: DataFrame, province: DataFrame) -> DataFrame:
    """Return ``customer_code`` and ``province_id`` for each dealer whose address contains a province name.

    A name matches if no letter or digit adjoins it, ignoring case, spacing and Unicode form.
    Streets are also named after provinces, so the match that ends last is chosen, with ties broken by
    longest name, then lowest id. Candidates are limited to provinces whose first word is in the address.
    """
    word_pattern = F.lit(f"{_LETTER_OR_DIGIT}+")
    names = province.select(
        "province_id", normalize_lower_nfc("province_name").alias("name")
    ).filter("name <> ''")
    first_words = materialize_and_broadcast_if_small(
        names.withColumn(
            "word", F.nvl(F.regexp_substr("name", word_pattern), F.lit(""))
        )
    )
    addresses = dealers.select(
        "customer_code", normalize_lower_nfc("address").alias("address")
    ).withColumn(
        "word",
        F.explode_outer(
            F.array_union(F.regexp_extract_all("address", word_pattern, 0), F.lit([""]))
        ),
    )
    escaped_name = F.regexp_replace("name", r"\p{Punct}", r"\\$0")
    last_match_pattern = F.format_string(
        rf"(?s)\A.*(?<!{_LETTER_OR_DIGIT})%s(?!{_LETTER_OR_DIGIT})", escaped_name
    )
    match_end = F.length(F.regexp_substr("address", last_match_pattern)).alias("reach")
    candidates = lookup_join(addresses, first_words, "word", "inner")
    matches = candidates.select("customer_code", "province_id", "name", match_end)
    best_matches = deduplicate_by_key(
        matches.dropna(), "customer_code", ["-reach", "-length(name)", "province_id"]
    )
    return best_matches.select("customer_code", "province_id")
