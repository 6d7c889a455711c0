"""Fixtures that provide directories of sample and edge-case corpus tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_DOCS
from tests.support import get_data_dir

TEXTS = [
    *EDGE_CASE_DOCS,
    (20, "a b c a b c a b\n# <x> |\n\n \n# <x> |\n \n# <x> |\r\nc a b"),
    (21, "a a a a"),
    (22, "CC BY-NC cc by nc, Under the MIT License; cc by"),
    (
        23,
        "APACHE_license(version)2.0 apache license version 20 écc by nc under the mİt license",
    ),
    (24, "mit license"),
]
URLS = [
    None,
    "",
    "no scheme/en/",
    "://",
    "http://com",
    "http://a.com?x=/en/",
    "HTTP://WWW.Example.COM/en/x#y",
    "https://m.example.com/en/?q",
    "https://badexample.com/en/",
    "https://example.com:80/en/",
    "https://example.com/EN/",
    "x://É.net/fr/\nhttp://a.com/",
    "https://a.net/es/" + "x" * 100_000,
]


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    doc_ids, texts = map(list, zip(*TEXTS))
    categories = [None, "a", "b"] * len(doc_ids)
    tables = {
        "documents": {
            "doc_id": doc_ids,
            "text": texts,
            "lang": categories[: len(doc_ids)],
            "source": categories[1 : len(doc_ids) + 1],
            "n_chars": [text and len(text) or None for text in texts],
            "kept": texts,
        },
        "labels": {
            "doc_id": [1, 4, None, 7],
            "quality": pa.nulls(4, pa.int32()),
            "toxic": pa.array([0, None, 1, 0], pa.int32()),
        },
        "pages": {"page_id": range(len(URLS)), "url": URLS, "html": URLS},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(params=["sample", "awkward"])
def corpus(request, awkward_corpus):
    return awkward_corpus if request.param == "awkward" else get_data_dir("sf0.01")
