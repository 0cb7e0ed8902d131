"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "row",
    "kept",
    "words",
    "lines",
    "key",
    "count",
    "clean_text",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Éa éa K k İ ß Σ. no break space\x85\x1f",
    "😀 \x00 𝄞 <s> </s> <|endoftext|> ▁ <0x41>",
    "日本語のテキスト。\n\n",
]


def random_words(seed, length):
    """Return a list of random words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklé", k=rng.randint(2, 11)))
        for _ in range(length)
    ]


def random_sentence(seed, length):
    """Return a sentence of random words, ending in a full stop."""
    return " ".join(random_words(seed, length)) + "."


def replace_random_words(words, seed, n_replacements):
    """Join the words into a text, replacing ``n_replacements`` of them at random."""
    words = list(words)
    indices = random.Random(seed).sample(range(len(words)), n_replacements)
    for index, word in zip(
        indices, random_words(f"other {seed}", n_replacements), strict=True
    ):
        words[index] = word
    return " ".join(words)


def make_document_rows(texts):
    """Return (doc_id, text) rows with unique, randomly ordered ids that may be negative."""
    ids = random.Random(0).sample(range(-5, 3 * len(texts)), len(texts))
    return list(zip(ids, texts, strict=True))


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    """Build a 3-partition DataFrame with extra conflicting columns; pad short rows with nulls."""
    names = [field.split()[0] for field in schema.split(",")]
    columns = {
        n: [row[i] if i < len(row) else None for row in rows]
        for i, n in enumerate(names)
    }
    df = spark.createDataFrame(pa.table(columns), schema).repartition(3)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )
