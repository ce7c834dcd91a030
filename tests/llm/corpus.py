"""Synthetic text data and helpers for testing the corpus operators."""

import random

import duckdb

DOC_SCHEMA = "doc_id bigint, text string"


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic sequence of random words that is unique to the seed."""
    rng = random.Random(seed)
    syllables = "an be ci do ét fu ga hö ki lu me ño pa".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [f"new{seed}x{i}"], [words[pos], f"more{seed}x{i}"]]
        )
    return " ".join(words)


def make_repetitive_rows() -> list[tuple]:
    """Build rows with exact and near duplicates, a passage shared by a third of them, periodic text and edge cases."""
    passage = generate_text(1, 60)
    original = generate_text(2, 300)
    texts = [
        original,
        original,
        apply_random_edits(original, 4, 1),
        apply_random_edits(original, 12, 2),
        original.replace(" ", " \n\t"),
    ]
    texts += [
        f"{generate_text(100 + n, n)} {passage} {generate_text(200 + n, 40 - n)}"
        for n in range(40)
    ]
    texts += [generate_text(300 + n, 3 * n) for n in range(60)]
    texts += [
        None,
        "",
        " \n ",
        "a" * 100,
        "b" * 101,
        "ab " * 500,
        "x y z " * 13,
        "\x00" * 130,
        "漢字 " * 36,
    ]
    texts += [
        generate_text(3, 50) + " | " + generate_text(3, 50),
        generate_text(4, 20_000),
        "w" * 5000 + " " + passage,
    ]
    ids = random.Random(0).sample(range(-50, 10_000), len(texts))
    duplicate_row = (10_001, generate_text(5, 80))
    return [
        *zip(ids, texts),
        duplicate_row,
        duplicate_row,
        (10_002, generate_text(6, 80)),
        (10_002, generate_text(7, 80)),
        (None, original),
    ]


def run_sql_on(sql: str, **tables) -> list[dict]:
    """Run a query in DuckDB, registering each DataFrame as a table named after its keyword argument."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table().to_pylist()


def with_clashing_columns(docs):
    """Add columns whose names collide with the operators' internal columns."""
    names = "row doc variant spans id node component cut score toxic n_words length ids host shard salt".split()
    return docs.selectExpr("*", *(f"'own {name}' as {name}" for name in names))
