"""Table fixtures for the corpus query tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENTS, EDGE_CASE_TEXTS, generate_text

LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})
EMBEDDINGS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
CONFLICTING_COLUMNS = "score size key value kind fingerprint count draw hot_key held_out words position target label a.b".split()


def _write_tables(folder, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    schemas = {"documents": DOCUMENTS, "labels": LABELS, "embeddings": EMBEDDINGS}
    return _write_tables(
        tmp_path_factory.mktemp("corpus"),
        **{name: schema.empty_table() for name, schema in schemas.items()},
    )


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Nulls in every column, duplicate rows and ids, a very long text, and columns that collide with internal ones."""
    # The email address and password are fake test values.
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        "to kim@example.com password=0123abcd",
        *(generate_text(n, 40) for n in range(1, 21)),
    ]
    docs = [
        {
            "doc_id": n,
            "text": text,
            "lang": ["aa", None][n % 2],
            "source": ["x", "y", None][n % 3],
            "n_chars": None,
        }
        for n, text in enumerate(texts)
    ]
    docs += [
        docs[12],
        docs[12],
        docs[13] | {"text": generate_text(77, 30)},
        {"text": generate_text(78, 30)},
        {},
    ]
    labels = [
        {"doc_id": n, "quality": [1, 0, None][n % 3], "toxic": [0, 0, None, 1][n % 4]}
        for n in range(40)
    ]
    vectors = [
        [1.0, 2.0],
        [0.5, -1.0],
        None,
        [None, 1.0],
        [float("nan"), 0.0],
        [float("inf"), 0.0],
        [1.0, 2.0],
    ]
    embeddings = [
        {"vec_id": 25 * n, "embedding": vector} for n, vector in enumerate(vectors)
    ]
    tables = {
        "documents": pa.Table.from_pylist(docs, DOCUMENTS),
        "labels": pa.Table.from_pylist(
            [*labels, labels[3], {"quality": 1, "toxic": 1}], LABELS
        ),
        "embeddings": pa.Table.from_pylist(
            [*embeddings, *embeddings[:2], {"embedding": [9.0, 9.0]}], EMBEDDINGS
        ),
    }
    for column in CONFLICTING_COLUMNS:
        tables = {
            name: table.append_column(column, [["extra"] * len(table)])
            for name, table in tables.items()
        }
    return _write_tables(tmp_path_factory.mktemp("corpus"), **tables)
