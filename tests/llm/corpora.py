"""Small test corpora. All text, personal data and credentials in them are synthetic."""

import hashlib
import random
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_LONG, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _LONG,
    },
    "labels": {"doc_id": _LONG, "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": _LONG, "text": _TEXT},
}
SYLLABLES = {
    "aa": "ka lo mi nu ta re so vi".split(),
    "bb": "zür ech öst pfy ung wäx dje".split(),
}


def prose(seed, words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)
    )


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def in_fold(doc_id: int | None, fold_index: int, num_folds: int) -> bool:
    return (
        doc_id is not None
        and zlib.crc32(str(doc_id).encode()) % num_folds == fold_index
    )


PASSAGE = prose("passage", 25)
BENCHMARK_ITEMS = [
    (2, PASSAGE),
    (10, " ".join(PASSAGE.split()[8:20]).upper()),
    (10, "Blue, moon!"),
    (3, "Zebra"),
    (4, "one two three four five"),
    (5, "ha " * 12),
    (None, "nobody owns this"),
    (6, None),
    (7, " ?! "),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "Zebra",
    "12345 ... !!!",
    "BLUE\nmoon, blue moons; nobody owns this",
    "ÉCOLE İstanbul straße \u00a0 \u2003 \x1c \x85 中文 😀😀 a\x00b K",
    "one two three four, five six one two three four",
    "ha " * 60,
    "same line\nsame line\n\n \n \nsame line\r\n<a> #1 | 50% & $5 *",
    f"{prose(1)} {PASSAGE.title()}. {prose(2)}",
    " ".join(PASSAGE.split()[:9]),
    "é😀 a.b@example.com_c@example.org 192.0.2.1 999.1.1.1.7 0001.2.3.4 x@y",
    "4111 1111 1111 1111, 4111-1111-1111-1112, +1 (202) 555-0100, +12 34",
    "+1 (202) 555-0101 4111111111111111",
    f'😀 ApiKey": \'{"ab12" * 7}\' token=short token=secret=1 ſecret=abcdefg AKIA{"X" * 16} AKIAX',
    "it's <|endoftext|>  <|endoftext|> they'll   \n\n go <|endoftext",
    f"{prose('long', 30_000)} zebra z@example.com password=at-the-very-end",
    "x" * 70_000,
]
EDGE_CASE_DOCS = [
    *((100 + n, prose(n, lang=lang), lang) for n, lang in enumerate(["aa", "bb"] * 12)),
    *((n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(50, prose("twice"), "aa")] * 2,
    (50, prose("namesake"), "aa"),
    (-7, prose("twice").upper(), None),
    *[(None, f"{prose('unnamed')} u@example.com", "aa")] * 2,
    (None, None, None),
]
EDGE_CASE_LABELS = [
    *((100 + n, 1, 0) for n in range(20)),
    *[
        (0, 0, 0),
        (1, None, None),
        (8, 0, 1),
        (8, 0, 0),
        (9, 0, 1),
        (None, 1, 1),
        (999, 1, 1),
    ],
]


def write_corpus(folder: Path, documents=(), labels=(), benchmark=()) -> str:
    """Write a corpus as Parquet tables. Each document is a ``(doc_id, text, lang)`` tuple."""
    documents = [
        (*row, None, None if row[1] is None else len(row[1])) for row in documents
    ]
    for (name, columns), rows in zip(SCHEMAS.items(), (documents, labels, benchmark)):
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part, chunk in enumerate(
            [table[: len(rows) // 2], table[len(rows) // 2 :]]
        ):
            pq.write_table(chunk, folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)


def create_corpus_df(spark: SparkSession, texts, **columns) -> DataFrame:
    """Create a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    table = {
        "doc_id": pa.array(range(len(texts)), _LONG),
        "text": pa.array(texts, _TEXT),
    }
    return spark.createDataFrame(pa.table(table | columns)).coalesce(2)


def column(df: DataFrame, name: str) -> list:
    return [row[1] for row in sorted(df.select("doc_id", name).collect())]
