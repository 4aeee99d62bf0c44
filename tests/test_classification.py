import random

import pytest
from pyspark.sql import functions as F
from lumenstat.functions.text import clean_text
from lumenstat.plans import comments as C


def _corpus(spark, n=240, seed=5):
    # Made-up comments: positives contain the token "zzbad", negatives never do.
    rnd = random.Random(seed)
    words = ["river", "house", "green", "quiet", "window", "coffee", "paper", "train"]
    rows = []
    for i in range(n):
        label = "1" if i % 4 == 0 else "0"
        text = " ".join(rnd.choice(words) for _ in range(6))
        if label == "1":
            text += " zzbad"
        other = rnd.choice(["0", "1", "-1", None])
        rows.append((f"{i:016x}", text, label, other, "0", "0", "0"))
    schema = "comment_id string, comment_text string, toxic string, obscene string, " \
             "threat string, insult string, identity_hate string"
    return clean_text(spark.createDataFrame(rows, schema))


def test_classifier_scores_every_row(spark, small_dir):
    from lumenstat.sources import tables
    out = C.toxicity_classifier(spark, small_dir)
    assert out.count() == tables.comments(spark, small_dir).count()
    r = out.agg(F.min("probability").alias("lo"), F.max("probability").alias("hi")).first()
    assert 0.0 <= r.lo and r.hi <= 1.0
    text = tables.comments(spark, small_dir, ["comment_id", "comment_text"])
    per_text = (out.join(text.dropDuplicates(["comment_id"]), "comment_id")
                   .groupBy("comment_text").agg(F.countDistinct("probability").alias("k")))
    assert per_text.where("k > 1").count() == 0


def test_metrics_written_and_read_back(spark, scratch):
    cleaned = _corpus(spark)
    table, _ = C.sweep(spark, cleaned.select("comment_id", "filtered", *C.LABELS),
                       labels=["toxic", "obscene"], grid=[10, 50])
    from lumenstat.sources.csv_files import write_text
    write_text(table, f"{scratch}/m", header=True, partition_by=["target"])
    wide = {r.target: r for r in C.read_metrics(spark, f"{scratch}/m", grid=[10, 50]).collect()}
    for r in table.collect():
        assert getattr(wide[r.target], f"auc_{r.num_features}") == r.auc


def test_best_model_agrees_with_sweep(spark):
    cleaned = _corpus(spark).select("comment_id", "filtered", *C.LABELS)
    table, results = C.sweep(spark, cleaned, labels=["toxic", "obscene"], grid=[10, 50],
                             refit=True)
    rows = table.collect()
    for t, result in results.items():
        best, auc = result.best()
        top = max((r for r in rows if r.target == t), key=lambda r: (r.auc, -r.num_features))
        assert (best, auc) == (top.num_features, top.auc)
        assert result.best_model.stages[0].getNumFeatures() == best


def test_unlabelled_scoring_covers_unlabelled_rows(spark, odd_dir):
    from lumenstat.sources import tables
    comments = tables.comments(spark, odd_dir)
    unlabelled = comments.where(" AND ".join(f"{t} IS NULL" for t in C.LABELS)).count()
    out = C.toxicity_scoring_unlabeled(spark, odd_dir)
    assert out.count() == unlabelled
    for t in C.LABELS:
        r = out.agg(F.min(f"p_{t}").alias("lo"), F.max(f"p_{t}").alias("hi")).first()
        assert 0.0 <= r.lo <= r.hi <= 1.0


def test_saved_best_models_load_and_score(spark, small_dir, scratch):
    from pyspark.ml import PipelineModel
    from lumenstat.sources import tables
    best = {r.target: r for r in C.toxicity_best_model(spark, small_dir, f"{scratch}/models").collect()}
    assert set(best) == set(C.LABELS)
    models = {t: PipelineModel.load(f"{scratch}/models/{t}") for t in C.LABELS}
    assert all(models[t].stages[0].getNumFeatures() == r.best_num_features for t, r in best.items())
    scored = C.score_comments(models["toxic"], tables.comments(spark, small_dir), ["toxic"])
    mean = {r.toxic: r.p for r in scored.groupBy("toxic").agg(F.avg("probability").alias("p")).collect()}
    labelled = tables.comments(spark, small_dir, ["toxic"]).where("toxic in ('0', '1')")
    share = labelled.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    assert mean["1"] > share > mean["0"]


def test_more_labels_take_no_more_passes(spark):
    # Both labels are equal, so their models take the same steps.
    rows = _corpus(spark).withColumn("threat", F.col("obscene")).select("comment_id", "filtered", *C.LABELS).cache()
    tracker, jobs = spark.sparkContext.statusTracker(), []
    for labels in (["obscene"], ["obscene", "threat"]):
        before = set(tracker.getJobIdsForGroup(None))
        table, _ = C.sweep(spark, rows, labels=labels, grid=[10])
        jobs.append(len(set(tracker.getJobIdsForGroup(None)) - before))
    assert jobs[1] <= jobs[0] + 5
    assert len({r.auc for r in table.collect()}) == 1


def test_labels_without_both_classes_get_the_evaluators_bounds(spark):
    rows = _corpus(spark).withColumn("insult", F.lit("1")).withColumn("threat", F.lit(None).cast("string"))
    table, _ = C.sweep(spark, rows.select("comment_id", "filtered", *C.LABELS), labels=["identity_hate", "insult", "threat"], grid=[10])
    assert {r.target: r.auc for r in table.collect()} == {"identity_hate": 0.0, "insult": 1.0, "threat": 0.5}
