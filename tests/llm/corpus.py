"""Small test corpora. All texts, including any credentials in them, are synthetic."""

import random

import duckdb

from tests.support.results import collect_dicts

# Names that collide with the operators' intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "given digest size serial rank key version lines Shard kept class_id ids secrets bucket total score statistics "
    "label _hash _may_match _slice a.b"
).split()

_SYLLABLES = "an be co du el fi go hu in jo ka lu mi no or pa qu re si tu".split()
_STOP_WORDS = "the of and to in a is".split()


def words(seed, count):
    """Generate pseudo-random words. Sequences from different seeds rarely share a 5-gram."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(count)
    ]


def generate_text(seed, word_count=120):
    """Generate text with ten words per sentence and four sentences per line."""
    tokens = words(seed, word_count)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "."
        for i in range(0, word_count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, generate_text("long", 150_000)),
    (5, generate_text("twice")),
    (5, generate_text("twice")),
    (6, generate_text("one id")),
    (6, generate_text("two texts")),
    (None, generate_text("no id")),
    (None, generate_text("twice")),
    (None, None),
    (-(2**63), "Ünïcödé 😀 İ\x00ſ\r\n\N{LINE SEPARATOR}日本語"),
    (2**63 - 1, "x"),
]


def documents(spark, rows, clashing=False):
    """Create a (doc_id, text) DataFrame with at most three partitions.

    If ``clashing`` is set, add ``CONFLICTING_COLUMNS``, each populated with its own name.
    """
    extra_columns = CONFLICTING_COLUMNS if clashing else []
    schema = ", ".join(
        [
            "doc_id bigint",
            "text string",
            *(f"`{name}` string" for name in extra_columns),
        ]
    )
    return spark.createDataFrame(
        [(*row, *extra_columns) for row in rows], schema
    ).coalesce(3)


def collect_and_check_passthrough(df, *overwritten):
    """Collect rows, asserting that column names are unique and conflicting columns are unchanged unless overwritten."""
    column_names = [name.lower() for name in df.columns]
    assert len(set(column_names)) == len(column_names)
    rows = collect_dicts(df)
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name.lower() not in overwritten
    )
    return rows


def run_sql(query, table):
    """Run a DuckDB query on an Arrow table registered as ``documents`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        return (
            connection.register("documents", table)
            .sql(query)
            .to_arrow_table()
            .to_pylist()
        )
