"""File streams on small invented rows."""

from reelcraft.streaming.common import file_stream, run_until_drained


def test_many_small_files_make_one_micro_batch(spark, tmp_path):
    spark.range(40).repartition(20).write.parquet(f"{tmp_path}/in")
    sizes = []
    stream = file_stream(spark, f"{tmp_path}/in", spark.range(1).schema)
    run_until_drained(stream.writeStream.foreachBatch(lambda rows, _: sizes.append(rows.count()))
                      .option("checkpointLocation", f"{tmp_path}/progress"))
    assert sizes == [40]
