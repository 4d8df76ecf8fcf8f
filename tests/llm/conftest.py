"""Fixtures for the corpus tests."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from vergence.llm import tasks


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    """Copy the sample corpus, injecting nulls into every column except the IDs."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "benchmark", "conversations", "embeddings"):
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        for col_idx, field in enumerate(list(table.schema)[1:], 1):
            indices = pa.array(
                [None if row % 37 == col_idx else row for row in range(len(table))]
            )
            table = table.set_column(col_idx, field, table[col_idx].take(indices))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture
def few_broadcasts(no_auto_broadcast, monkeypatch) -> None:
    """Lower the broadcast row limit to simulate joins on a large corpus."""
    monkeypatch.setattr(tasks, "BROADCAST_ROWS", 1)
