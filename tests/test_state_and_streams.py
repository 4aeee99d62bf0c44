import datetime as dt

from pyspark.sql import functions as F
from lumenstat.plans import listings as L
from lumenstat.sources import tables
from lumenstat.streaming import jobs

from helpers import rows_of

SCHEMA = "listing_id long, host_id long, price string, scraped_at timestamp, source_file string, line_no long"


def _t(day, hour=0):
    return dt.datetime(2026, 5, day, hour)


def _rows(spark):
    # Made-up export lines for three files.
    rows = [
        (1, 10, "100", _t(1), "f1", 2), (2, 10, "50", _t(1), "f1", 3),
        (1, 10, "120", _t(5), "f2", 2), (3, 11, "70", _t(5), "f2", 3),
        (1, 10, "90", _t(3), "f3", 2),            # late: older than f2's capture of listing 1
        (2, 10, "55", _t(1), "f3", 9),            # same time as f1's line: greater file wins
        (2, 10, "55", _t(1), "f3", 9),            # an identical repeated line
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _expected(df):
    from pyspark.sql import Window
    w = Window.partitionBy("listing_id").orderBy(F.desc("scraped_at"), F.desc("source_file"),
                                                 F.desc("line_no"))
    return df.withColumn("rk", F.row_number().over(w)).where("rk = 1").drop("rk")


def test_current_state_any_order_and_idempotent(spark, scratch):
    df = _rows(spark)
    expected = rows_of(_expected(df).collect())
    orders = [[["f1"], ["f2"], ["f3"]], [["f3"], ["f2"], ["f1"]], [["f2", "f3"], ["f1", "f2"]],
              None]
    for k, order in enumerate(orders):
        files = order and [F.col("source_file").isin(names) for names in order]
        state = L.merge_latest(spark, df, f"{scratch}/s{k}", files)
        assert rows_of(state.select(*df.columns).collect()) == expected


def _chunks(spark, df, root, n):
    """Write ``df`` as ``n`` files in ``root``/staged, to be released one by one."""
    ordered = df.withColumn("__k", F.monotonically_increasing_id())
    parts = []
    bounds = ordered.select("__k").orderBy("__k").collect()
    size = -(-len(bounds) // n)
    for i in range(n):
        lo = bounds[i * size]["__k"] if i * size < len(bounds) else None
        if lo is None:
            break
        hi = bounds[min(len(bounds), (i + 1) * size) - 1]["__k"]
        part = ordered.where((F.col("__k") >= lo) & (F.col("__k") <= hi)).drop("__k")
        parts.append(part)
    return parts


def _release(part, source, i):
    part.coalesce(1).write.mode("append").parquet(source)


def test_stream_price_moments_restart_equals_batch(spark, small_dir, scratch):
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt"
    df = tables.listings(spark, small_dir, ["source_file", "line_no", "scraped_at", "price"])
    parts = _chunks(spark, df, scratch, 4)
    for i, p in enumerate(parts[:2]):
        _release(p, src, i)
    jobs.stream_price_moments(spark, src, sink, ckpt)
    for i, p in enumerate(parts[2:], start=2):
        _release(p, src, i)
    got = jobs.stream_price_moments(spark, src, sink, ckpt)
    # Running again with nothing new changes nothing.
    again = jobs.stream_price_moments(spark, src, sink, ckpt)
    batch = L.grouped_moments(
        df.dropDuplicates(["source_file", "line_no"]).withColumn("day", L.utc_day("scraped_at"))
          .withColumn("value", L.price_value("price")), ["day"], "value")
    assert rows_of(got.collect()) == rows_of(batch.collect()) == rows_of(again.collect())


def test_stream_feature_scoring_scores_each_row_once(spark, small_dir, scratch):
    from lumenstat.plans.regression import SCORING_INTERCEPT, SCORING_WEIGHTS, linear_predict
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt"
    df = tables.features(spark, small_dir)
    parts = _chunks(spark, df, scratch, 3)
    _release(parts[0], src, 0)
    jobs.stream_feature_scoring(spark, src, sink, ckpt, SCORING_WEIGHTS, SCORING_INTERCEPT)
    for i, p in enumerate(parts[1:], start=1):
        _release(p, src, i)
    _release(parts[0], src, 9)   # the first file delivered again
    got = jobs.stream_feature_scoring(spark, src, sink, ckpt, SCORING_WEIGHTS, SCORING_INTERCEPT)
    assert rows_of(got.collect()) == rows_of(linear_predict(spark, small_dir).collect())


def test_stream_page_counts_equal_batch(spark, small_dir, scratch):
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt"
    df = tables.comments(spark, small_dir, ["page_id", "toxic"])
    for i, p in enumerate(_chunks(spark, df, scratch, 3)):
        _release(p, src, i)
        got = jobs.stream_page_label_counts(spark, src, sink, ckpt)
    batch = df.groupBy("page_id").agg(F.count(F.lit(1)).alias("comments"),
                                      F.count_if(F.col("toxic").isin("0", "1")).alias("labelled"),
                                      F.count_if(F.col("toxic") == "1").alias("toxic"))
    assert rows_of(got.collect()) == rows_of(batch.collect())


def test_stream_comment_scoring_equals_batch(spark, small_dir, scratch):
    from lumenstat.plans import comments as C
    model_dir = f"{scratch}/model"
    C.toxicity_classifier_model(spark, small_dir).write().save(model_dir)
    from pyspark.ml import PipelineModel
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt"
    df = tables.comments(spark, small_dir, ["comment_id", "comment_text", "posted_at"])
    parts = _chunks(spark, df, scratch, 2)
    _release(parts[0], src, 0)
    jobs.stream_comment_scoring(spark, model_dir, src, sink, ckpt)
    _release(parts[1], src, 1)
    got = jobs.stream_comment_scoring(spark, model_dir, src, sink, ckpt)
    batch = C.score_comments(PipelineModel.load(model_dir), df, ["comment_id", "posted_at"])
    assert rows_of(got.collect()) == rows_of(batch.collect())


def test_sink_snapshot_holds_one_row_per_key(spark, scratch):
    import os
    from lumenstat.streaming.sinks import batch_writer, current_rows
    sink, schema = f"{scratch}/sink", "page_id bigint, comments bigint"
    assert current_rows(spark, sink, schema, ["page_id"]).count() == 0
    write = batch_writer(sink)
    write(spark.createDataFrame([(1, 1), (2, 1)], schema), 0)
    write(spark.createDataFrame([(1, 4)], schema), 1)
    assert rows_of(current_rows(spark, sink, schema, ["page_id"]).collect()) == [(1, 4), (2, 1)]
    write(spark.createDataFrame([(3, 1), (2, 7)], schema), 2)
    # Imitate a run that stopped while writing a snapshot.
    os.mkdir(f"{sink}-current/000000000009-stopped")
    expected = [(1, 4), (2, 7), (3, 1)]
    assert rows_of(current_rows(spark, sink, schema, ["page_id"]).collect()) == expected
    folders = sorted(os.listdir(f"{sink}-current"))
    assert len(folders) == 3 and spark.read.parquet(f"{sink}-current/{folders[1]}").count() == 3
    assert rows_of(current_rows(spark, sink, schema, ["page_id"]).collect()) == expected
    assert sorted(os.listdir(f"{sink}-current")) == folders


def test_replayed_batch_replaces_its_rows(spark, scratch):
    from lumenstat.streaming.sinks import batch_writer, read_sink
    write = batch_writer(f"{scratch}/sink")
    for batch, values in [(0, [1, 2]), (1, [3]), (1, [3, 4]), (2, [5])]:
        write(spark.createDataFrame([(v,) for v in values], "v bigint"), batch)
    assert rows_of(read_sink(spark, f"{scratch}/sink", "v bigint").collect()) == [(1, 0), (2, 0), (3, 1), (4, 1), (5, 2)]
