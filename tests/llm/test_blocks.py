"""Tests that texts are sent to Python workers in size-limited Arrow batches."""

import pyarrow as pa
import pytest

from marquee.llm.blocks import BATCH_BYTES_CONF, BLOCK_BYTES, map_wide_rows

TEXT_BYTES = 100_000


@pytest.mark.parametrize("configured", [None, 3 * BLOCK_BYTES])
def test_batch_size_defaults_to_block_size_unless_configured(spark, configured):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})

    session = spark.newSession()
    if configured:
        session.conf.set(BATCH_BYTES_CONF, str(configured))
    texts = session.range(0, 100, 1, 1).selectExpr(f"repeat('x', {TEXT_BYTES}) as text")
    n_rows, n_bytes = zip(
        *map_wide_rows(texts, measure_batches, "n_rows long, n_bytes long").collect()
    )
    assert sum(n_rows) == 100
    assert max(n_bytes) == pytest.approx(configured or BLOCK_BYTES, abs=2 * TEXT_BYTES)
