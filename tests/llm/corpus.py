"""Helpers for generating small test corpora. All prose, languages, junk text and insults are synthetic."""

import random

from tests.support import make_df
from tocsin.llm.tables import SCHEMAS

SYLLABLES = {
    "aa": "ka lo mi tu ren sa vo pel ni da".split(),
    "bb": "schö ter ung wä ich ber keit zu ft en".split(),
    "cc": "ла ко ми ст ро ве ны ща ду ге".split(),
}

# Names that operators use for temporary and output columns.
COLLIDING_COLUMNS = "row _row _ROW_ _file _position _note _unit _plan _metadata note salt hash count size kept ids links".split()


def words(count, seed, language="aa"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def sentences(count, seed, language="aa", length=8):
    return [
        " ".join(words(length, f"{seed} {i}", language)).capitalize() + "."
        for i in range(count)
    ]


def generate_text(num_sentences, seed, language="aa"):
    """Generate a text with the given number of sentences."""
    return " ".join(sentences(num_sentences, seed, language))


def junk(seed):
    tokens = words(60, seed)
    return [
        " ".join(f"{word.upper()}!!" for word in tokens),
        " | ".join(tokens),
        f"{tokens[0]} " * 60,
    ][seed % 3]


def replace_random_words(text, num_replacements, seed):
    """Replace ``num_replacements`` randomly chosen words with random tokens."""
    rng, tokens = random.Random(seed), text.split()
    for i in rng.sample(range(len(tokens)), num_replacements):
        tokens[i] = f"x{rng.getrandbits(30)}"
    return " ".join(tokens)


def make_documents_df(spark, rows, clashing=False):
    """Build a documents DataFrame from tuples of its leading columns.

    If ``clashing`` is set, add ``COLLIDING_COLUMNS``, each filled with its own name.
    """
    extra_columns = {name: name for name in COLLIDING_COLUMNS if clashing}
    schema = ", ".join(
        [SCHEMAS["documents"], *(f"{name} string" for name in extra_columns)]
    )
    return make_df(
        spark,
        schema,
        [
            dict(zip(["doc_id", "text", "lang", "source"], row)) | extra_columns
            for row in rows
        ],
    )


def assert_extra_columns_preserved(rows, *overwritten_columns):
    assert all(
        row[name] == name
        for row in rows
        for name in COLLIDING_COLUMNS
        if name not in overwritten_columns
    )
