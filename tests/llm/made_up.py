"""Synthetic texts and vectors, including edge cases that every operator must handle."""

import random

import numpy as np
from pyspark.sql import functions as F

from clientela.operators.frames import create_local_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "tu", "ro", "si", "pe"],
    "bb": ["sch", "ung", "ein", "ärz", "keit", "pf", "öt", "er"],
    "cc": ["да", "но", "ст", "ви", "пре", "ок", "ру", "ль"],
}
# Column names that operators use internally.
CLASHING_COLUMNS = (
    "anchor bytes classes component_id copies count digest document found group id_key ids kept "
    "label lang_pred length node offset rank removed row score shard spans start task text_key "
    "turn_no unique vector word"
).split()


def generate_text(num_words, seed, language="aa"):
    """Generate a text of ``num_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, num_edits, seed):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "1234 !?"),
    (-5, "It's ÉÑ é 漢字 🙂 x\x00y <|endoftext|>  two,  spaces.\n\n"),
    (-6, generate_text(30_000, "long")),
    (-7, "x" * 3_000),
    (-8, generate_text(60, "twice")),
    (-8, generate_text(60, "twice")),
    (-8, generate_text(60, "same id")),
    (None, generate_text(60, "no id")),
    (None, None),
]


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("clash") for name in CLASHING_COLUMNS})


def make_documents_df(spark, rows, schema="doc_id long, text string"):
    """Create a two-partition DataFrame with extra columns named like operators' internal ones."""
    return with_clashing_columns(create_local_df(spark, rows, schema).coalesce(2))


def make_embeddings_df(spark, rows):
    return make_documents_df(spark, rows, "vec_id long, embedding array<double>")


def generate_clustered_vectors(num_vectors, dim, seed, noise_std=0.3):
    """Generate vectors of varying magnitude around twelve cluster centres."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dim))
    points = centres[rng.integers(12, size=num_vectors)] + noise_std * rng.normal(
        size=(num_vectors, dim)
    )
    return points * rng.uniform(0.7, 1.3, size=(num_vectors, 1))


def make_invalid_vectors(dim):
    padding = [1.0] * (dim - 1)
    invalid_vectors = [
        None,
        [None, *padding],
        [float("nan"), *padding],
        [float("-inf"), *padding],
    ]
    return [
        (None, [1.0, *padding]),
        *((-10 * index, v) for index, v in enumerate(invalid_vectors, start=1)),
    ]
