"""Helpers for building test documents. All texts, hosts and addresses are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.sites import MAX_ID, MIN_ID, make_arrow_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TEXT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "en": "th er on an ing ed ly sh wh ea".split(),
    "de": "sch ung ein keit ü ä pf tz ge zu".split(),
    "fr": "eau é oi que ment è ç aux ier la".split(),
}
# Names that the operators use for internal temporary columns.
COLLIDING_COLUMN_NAMES = (
    "key row cut lines site size node lot id count n before first".split()
)


def generate_words(n: int, seed, lang: str = "en") -> list[str]:
    rng = random.Random(f"{lang} {seed}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(n)
    ]


def generate_text(n_words: int, seed, lang: str = "en", sentence: int = 8) -> str:
    words = generate_words(n_words, seed, lang)
    return " ".join(
        " ".join(words[i : i + sentence]) + "." for i in range(0, n_words, sentence)
    )


def make_document(doc_id, text, lang="en", source="a") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "A",
    "12345 !!! ???",
    "It's  two   spaces,\n\n\ta tab  and　 more  . ",
    "Ünïcödé é Привет 世界。再见！ 🙂👩‍👩‍👧 \x00\x1c\x85 ﻿�",
    "<|endoftext|> isn't special, we'll see.",
    "x" * 5000,
]
EDGE_CASE_DOCUMENTS = [
    *(make_document(900 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    make_document(MAX_ID, generate_text(30_000, "long")),
    make_document(MIN_ID, generate_text(40, "no labels"), lang=None, source=None),
    make_document(None, generate_text(40, "no id")),
    make_document(None, generate_text(40, "no id either")),
    *[make_document(950, generate_text(40, "repeated row"))] * 2,
    make_document(951, generate_text(40, "one id")),
    make_document(951, generate_text(40, "two texts")),
]


def write_documents(
    data_dir: Path, rows: list[tuple], extra: Sequence[str] = ()
) -> str:
    schema = ", ".join([DOCUMENT_SCHEMA, *(f"{name} int" for name in extra)])
    table = make_arrow_table([(*row, *[7] * len(extra)) for row in rows], schema)
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


def read_documents(data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]


def query_duckdb(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return connection.sql(sql).fetchall()


def brute_force_connected_components(ids: list, has_edge) -> list[tuple]:
    """Return (id, min id in component, degree) per row; ``has_edge`` takes two row indices."""
    nodes = range(len(ids))
    neighbours = [
        {other for other in nodes if other != node and has_edge(node, other)}
        for node in nodes
    ]
    result = []
    for node in nodes:
        visited, frontier = set(), {node}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[other] for other in frontier)) - visited
        non_null_ids = [ids[other] for other in visited if ids[other] is not None]
        result.append(
            (ids[node], min(non_null_ids, default=None), len(neighbours[node]))
        )
    return result
