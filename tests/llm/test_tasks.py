"""Tests for the size of Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lpad

from tarnhouse.llm.tasks import make_udf, map_rows

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
STEPS = {
    "column": lambda df: df.select(make_udf(len, "long")("text")),
    "rows": lambda df: map_rows(df, lambda text: [(len(text),)], "size long"),
}


@pytest.fixture
def long_texts(spark):
    return spark.range(2000, numPartitions=1).select(
        lpad(col("id").cast("string"), 10_000, "x").alias("text")
    )


@pytest.mark.parametrize("step", STEPS)
def test_limits_arrow_batch_size_for_long_texts(spark, long_texts, step):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    spark.conf.unset(BATCH_BYTES_CONF)
    assert STEPS[step](long_texts).collect() == [(10_000,)] * 2000
    assert (
        max(
            size
            for (size,) in long_texts.mapInArrow(get_batch_sizes, "size long").collect()
        )
        < 3 * 1024**2
    )


@pytest.mark.parametrize("step", STEPS)
def test_does_not_override_session_batch_limit(spark, settings, long_texts, step):
    settings({BATCH_BYTES_CONF: "16m"})
    STEPS[step](long_texts)
    assert spark.conf.get(BATCH_BYTES_CONF) == "16m"
