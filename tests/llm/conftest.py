from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from strongroom.llm.queries import END_ID, tokenizer_path
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_frame(cluster):
    """Return edge-case documents in three partitions, with columns named like internal ones."""
    df = cluster.createDataFrame(make_edge_case_documents(), DOCUMENT_SCHEMA).coalesce(
        3
    )
    return with_conflicting_columns(
        df, "n_removed", "fingerprint", "score", "start", "ids"
    )


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that calls the tokenizer directly and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
