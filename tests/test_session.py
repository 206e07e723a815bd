import pyarrow as pa
import pytest

from ordermill.session import small_batches

def test_small_batches_bound_the_rows_a_worker_gets_and_restore_the_setting(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    counted = spark.range(1000, numPartitions=1).mapInArrow(sizes, "rows long")
    with pytest.raises(ValueError), small_batches(spark, 100):
        assert {row["rows"] for row in counted.collect()} == {100}
        raise ValueError
    assert spark.conf.get(setting) == before
