"""Small synthetic test corpora and pure-Python reference implementations of the shared text helpers."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ka ki ko ta ti mo mu na ni ra".split(),
    "bb": "sch ung ber ein ü ver keit ö tz lich".split(),
    "cc": "да ни ко ст ва ли пр ой ть же".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two\tWORDS",
    "É é İ 字 😀\x1c\x85 á",
    "a a a a a a a",
    "\n\nx\n x\nx\n",
]


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_documents(spark, texts: list, **columns: list) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at zero. Other columns default to null."""
    defaults = {name: [None] * len(texts) for name in DOCUMENTS.names} | {
        "doc_id": range(len(texts)),
        "text": texts,
    }
    return spark.createDataFrame(pa.table(defaults | columns, DOCUMENTS)).coalesce(2)


def rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_columns or ["doc_id"]])
        .to_pylist()
    )
