"""Small test corpora. All texts are synthetic, including the low-quality and malformed ones."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row doc_key kept words size shard digest salt place origin start home excerpt ids n_words".split(),
    *"line lines position dropped keeper parts fragment groups key weight score rank".split(),
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "two  words\r\n\r\ntwo  words\r\n",
    "It's   they'RE 1234,5 o'clock...\n\n\n  x ",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|>. <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "no\N{NO-BREAK SPACE}break \N{NO-BREAK SPACE} em\N{EM SPACE} \x85 \x1c \N{IDEOGRAPHIC SPACE}z",
    "İSTANBUL ΟΔΟΣ ẞ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} ﬁ ▁marked ▁▁ 🚲🚲 日本語。𐍈",
    "nul\0inside " + "\0" * 250,
    "=" * 700 + " " * 90 + "ab" * 400,
    "MIT\nlicense; (cc-by) CC_BY, mit licensed, émit license, Apache  License",
]

_SYLLABLES = "ba ken lo mir ta sun vel or pi dra ne stu".split()
_COMMON_WORDS = (
    "the the the the of of and and to to a in is that for it was on with as".split()
)


def generate_prose(seed: int, num_words: int) -> str:
    """Generate pseudo-English sentences with ``num_words`` words in total."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(_SYLLABLES)
    return " ".join(words)


def make_repetitive_corpus() -> list[tuple[int, str]]:
    """Build a corpus with random ids where a third of the texts are near-duplicates and a third share a passage."""
    rng = random.Random(5)
    texts = [
        apply_random_edits(generate_prose(0, 150), seed, seed % 6) for seed in range(60)
    ]
    texts += [
        f"{generate_prose(i, 25)} {rng.choice('xy')} {generate_prose(1, 60)} {rng.choice('xy')}"
        for i in range(2, 62)
    ]
    texts += [
        " ".join(rng.choices("abé", weights=(20, 2, 1), k=rng.randrange(90)))
        for _ in range(30)
    ]
    texts += [generate_prose(seed, 70) for seed in range(100, 130)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


TARGET_TEXTS = [generate_prose(2, 80), generate_prose(900, 200), None, "Ünï-code, 42"]


def create_texts_df(spark: SparkSession, texts) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", texts)


def create_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame with the full documents schema, null values, and extra columns with conflicting names."""
    rows = (
        (
            doc_id,
            text,
            (None, "en")[i % 2],
            ("a", "B", None)[i % 3],
            None if text is None else len(text),
        )
        for i, (doc_id, text) in enumerate(texts)
    )
    return create_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def write_data_folder(documents_df: DataFrame, folder) -> str:
    documents_df.write.parquet(f"{folder}/documents.parquet")
    targets_df = create_df(
        documents_df.sparkSession,
        "item_id bigint, text string",
        enumerate(TARGET_TEXTS),
    )
    targets_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)
