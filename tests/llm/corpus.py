"""Helpers for building small test corpora. All texts, hosts and pages are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT, _LONG = pa.string(), pa.int64()
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": _LONG,
            "text": _TEXT,
            "lang": _TEXT,
            "source": _TEXT,
            "n_chars": _LONG,
        }
    ),
    "pages": pa.schema({"page_id": _LONG, "url": _TEXT, "html": _TEXT}),
    "labels": pa.schema({"doc_id": _LONG, "quality": pa.int32(), "toxic": pa.int32()}),
}
_SYLLABLES = "ba co di fe gu ha ki lo mu ne pa ré si tü vo".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def make_prose(n_words, seed, words_per_line=25):
    """Generate text that passes the quality rules when ``n_words`` is at least 50."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(["the", "of", "And"])
            if n % 5 == 0
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for n in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def make_document(doc_id, text, source="a", lang="en"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_page(page_id, url, html=""):
    return {"page_id": page_id, "url": url, "html": html}


def make_edge_case_documents():
    """Cover nulls in every column, empty and very long texts, unusual characters, ties, and duplicate IDs and rows."""
    texts = [
        *(
            None,
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "One two",
            "one two three",
            "a a a a",
            "É é İ ß",
            "x y  z\u0085 w",
        ),
        *(
            "\x00 \x1c",
            "😀 𝒳  漢字 ",
            "a <|endoftext|> b  <|endoftext|>",
            "it's  we'll \n 'd",
            "x" * 70_000,
        ),
        *(
            make_prose(40_000, 1),
            make_prose(80, 2),
            make_prose(80, 2),
            make_prose(80, 2).replace(" ", "  "),
            make_prose(80, 2).upper(),
        ),
    ]
    rows = [
        make_document(doc_id, text, source=["a", "B", None, ""][doc_id % 4])
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        make_document(
            100 + n,
            f"Sign up for the news\n{make_prose(60 + 37 * n, 100 + n)}",
            "ab"[n % 3 > 0],
        )
        for n in range(24)
    ]
    rows += [
        make_document(-(2**63), make_prose(70, 3), lang=None),
        make_document(2**63 - 1, make_prose(70, 4)),
        make_document(None, make_prose(70, 5)),
    ]
    return [
        *rows,
        make_document(None, None, None, None),
        make_document(105, make_prose(90, 6)),
        rows[20],
        rows[20],
        rows[3],
    ]


def make_edge_case_pages():
    article_template = "<article><h1>Title</h1><p>{}</p></article>"
    rows = [
        make_page(
            1,
            "https://a.example.org/en/100",
            article_template.format(make_prose(40_000, 1)),
        ),
        make_page(2, "https://a.example.org/en/101.html", None),
        make_page(3, None, article_template.format("No address")),
        make_page(4, "no scheme", ""),
        make_page(
            None,
            "HTTP://B.Example.NET/fr/99999999999999999999",
            article_template.format("No id"),
        ),
    ]
    return [*rows, rows[-1]]


def write_corpus(folder, **tables):
    """Write the corpus tables to ``folder`` as Parquet files. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def read_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def make_df(spark, rows, table_name="documents"):
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table_name]))
