import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://",
    "HTTP://WWW.Example.NET/en/a?b=/c#d",
    "http://example.net",
    "http://example.net?x=/en/",
    "http://notexample.net/en/",
    "http://net/",
    "http://example.net:80/",
    "a://b.org/fr/://c\n",
    "http://example.com/DE/",
    "http://x.example.com/de/" + "a.b" * 5000,
]


@pytest.fixture(scope="session")
def corpus_dir(test_data, tmp_path_factory) -> str:
    """Write the smallest corpus tables with synthetic edge-case rows and return the directory."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 30_000),
        "CC-BY cc by\nCC  BY the MIT,license; apache licenses",
    ]
    extra_rows = {
        "documents": [
            {"doc_id": 10**12 - 7 * n, "text": text} for n, text in enumerate(texts * 2)
        ],
        "pages": [
            {"page_id": -n, "url": url} for n, url in enumerate(EDGE_CASE_URLS, 1)
        ],
        "benchmark": [
            {"item_id": item_id, "text": text}
            for item_id, text in [
                (100, None),
                (101, "?"),
                (102, "ONE"),
                (99, "one"),
                (99, "cc by"),
            ]
        ],
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in extra_rows.items():
        table = pq.read_table(test_data / "sf0.001" / f"{name}.parquet")
        table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=64)
    return str(output_dir)
