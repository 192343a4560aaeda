import pyarrow as pa

from ledgerlake.llm.steps import small_batches, stored


def test_wide_rows_come_in_small_batches(spark, tmp_path):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    wide = spark.range(0, 400, 1, 1).selectExpr("repeat('x', 100000) AS text")
    with small_batches(spark):
        found = [r.size for r in stored(wide.mapInArrow(sizes, "size long"), str(tmp_path / "sizes")).collect()]
    assert sum(found) > 40_000_000
    assert max(found) < 2**23
