"""Synthetic test documents and pages covering edge cases found in real corpora."""

import random
from collections.abc import Iterable
from itertools import chain, cycle, repeat
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
PAGES = pa.schema({"page_id": "int64", "url": "string", "html": "string"})

# Names the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "row",
    "id",
    "key",
    "digest",
    "page",
    "site",
    "content",
    "range",
    "n_rows",
    "a.b",
)


def random_text(n_words: int, seed: int, alphabet: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def edge_case_texts() -> list[str | None]:
    long_text = random_text(40_000, 1)
    base_text = random_text(120, 2)
    footer = "Made-up footer"
    return [
        *(
            None,
            None,
            "",
            " \t\r\n",
            "\n\n",
            "1234 !?",
            "one",
            "One",
            "one two",
            "ONE\ttwo\n",
        ),
        *(
            "Ünï çödé 中文 😀",
            "ünï çödé 中文 😀",
            "no break",
            "nul\x00byte",
            "a <|endoftext|> b",
        ),
        *(
            long_text,
            long_text + " end",
            base_text,
            base_text,
            base_text.upper(),
            base_text + " more",
        ),
        *(
            footer,
            f"{base_text}\n {footer}\r",
            f"{footer}\n\nbody\n{footer}",
            f"other\n{footer}\n",
        ),
    ]


def edge_case_documents() -> list[tuple]:
    ids = [-(2**63), 2**63 - 1, *range(-3, 100)]
    languages = cycle(["xx", "xx", "xx", None])
    sources = chain([None] * 10, repeat("site"))
    rows = zip(ids, edge_case_texts(), languages, sources, strict=False)
    return [(*row, len(row[1] or "")) for row in rows]


def edge_case_pages() -> list[tuple]:
    urls = [
        *(None, "", "example.com/en/", "://", "http://", "http:///en/"),
        *("http://com", "http://com/"),
        *(
            "HTTP://WWW.Example.COM/en/a",
            "http://www.example.com/EN/",
            "http://a.example.com/en/",
        ),
        *(
            "http://notexample.com/en/",
            "http://example.com/en",
            "http://example.com:80/en/",
        ),
        *(
            "http://a.net?x=/es/",
            "http://a.net/es/#/fr/",
            "http://a.net/de/?u=http://b.net/es/",
        ),
        *(
            "http://É.net/fr/é\n",
            "http://a.com./",
            "http://" + "a." * 5000 + "net/fr" + "/" * 5000,
        ),
    ]
    return [(page_id, url, None) for page_id, url in enumerate(urls)]


def write_corpus(
    corpus_dir: Path, documents: Iterable[tuple], pages: Iterable[tuple]
) -> str:
    for name, rows, schema in (
        ("documents", documents, DOCUMENTS),
        ("pages", pages, PAGES),
    ):
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", *enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES))


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES
    )
