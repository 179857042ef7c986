"""CSV round trips, snapshot upserts and dump resharding on small invented rows."""

import datetime as dt
import gzip
import os

from reelcraft.plans import ratings
from reelcraft.sources.files import read_csv, write_csv


def test_csv_keeps_quotes_commas_newlines_empties_and_nulls(spark, tmp_path):
    rows = [("a", 'say "hi", then\nleave', " padded ", 1.5), ("b", "", None, None), ("c", None, "\tx\r\n", 2.0)]
    schema = "k string, t string, u string, d double"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "csv")
    write_csv(df, path, header=True, max_records=1)
    back = read_csv(spark, path, df.schema, header=True)
    assert sorted(back.collect()) == sorted(df.collect())
    files = [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")]
    assert all(read_csv(spark, f, df.schema, header=True).count() <= 1 for f in files)


def test_critic_feed_counts_rows_without_a_key(spark, tmp_path):
    t0 = dt.datetime(2020, 1, 1)
    rows = [("tt1", "m/a", 4.0, t0), ("tt1", "m/a", 5.0, t0 + dt.timedelta(1)), (None, "m/b", 1.0, t0), (None, "m/b", 1.0, t0), ("tt2", None, 2.0, t0)]
    spark.createDataFrame(rows, "title_id string, critic_site_id string, critic_average double, updated_at timestamp").write.parquet(
        f"{tmp_path}/critic_ratings.parquet")
    for _ in range(2):  # a repeated load changes nothing
        loaded = ratings.load_critic_ratings(spark, str(tmp_path), f"{tmp_path}/store").collect()
        assert [(r.title_id, r.critic_average) for r in loaded] == [("tt1", 5.0)]
        refused = ratings.refused_ratings(spark, f"{tmp_path}/store").read().collect()
        assert sorted((r.title_id or "", r.critic_site_id or "", r.copies) for r in refused) == [("", "m/b", 2), ("tt2", "", 1)]
