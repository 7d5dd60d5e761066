"""The token encoder's arrays stay small beside the texts of a slice."""

import os
import tracemalloc

import pyarrow as pa

from roster_engine.llm import tokens
from tests.llm.rows import prose


def test_ids_are_put_together_a_few_texts_at_a_time():
    texts = pa.array([" ".join(prose(i, 2000)) for i in range(800)])
    encoder = tokens.PieceEncoder.of(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    tracemalloc.start()
    try:
        for _ in encoder.encode(texts, 0):
            pass
        _, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert most < 8 * texts.nbytes
