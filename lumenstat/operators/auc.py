"""Area under the ROC curve, exact and binned, for many labels at once.

Input is long form ``(target, score, label)`` with ``label`` 1 for positive and
0 for negative.  Rows are first folded to one row per ``(target, score)`` with
positive and negative counts — a partial aggregate, so a billion rows with few
distinct scores shrink to a few rows per task before any shuffle.  The exact
AUC is then

    sum over scores s of  pos(s) * (neg(< s) + neg(s) / 2)  /  (P * N)

(ties count one half), with ``neg(< s)`` a running sum over the scores of each
target.  Continuous scores are nearly all distinct, so that sum is taken range by range:
the counts are stored in ranges of scores, each task adds up one range, and no task sees
all scores of a target.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenstat.operators.numbering import store_ordered, with_sum_before
from lumenstat.session import work_dir


def score_counts(df: DataFrame, target: str = "target", score: str = "score",
                 label: str = "label") -> DataFrame:
    """``(target, score, pos, neg)``: label counts per distinct score."""
    return df.groupBy(target, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"))


def exact_auc(df: DataFrame, target: str = "target", score: str = "score",
              label: str = "label") -> DataFrame:
    """``(target, positives, negatives, auc)``; auc is null when a class is empty."""
    counts = store_ordered(score_counts(df, target, score, label), [target, score],
                           f"{work_dir(df.sparkSession, 'auc')}/scores")
    ranked = with_sum_before(counts, "neg", target, score, "neg_below")
    area = F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / F.lit(2.0)))
    return (ranked.groupBy(target)
                  .agg(F.sum("pos").cast("bigint").alias("positives"),
                       F.sum("neg").cast("bigint").alias("negatives"),
                       area.alias("__area"))
                  .select(target, "positives", "negatives",
                          F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                                 F.col("__area") / (F.col("positives").cast("double") * F.col("negatives")))
                           .alias("auc")))


def binned_auc(df: DataFrame, targets: list[str], num_bins: int = 1000, target: str = "target",
               score: str = "score", label: str = "label") -> DataFrame:
    """Per target, Spark ML's ROC AUC with the curve down-sampled to ``num_bins`` points.

    The evaluator runs on the per-score counts as weighted rows, so its sort
    touches one or two rows per distinct score instead of every input row.
    """
    spark = df.sparkSession
    counts = score_counts(df, target, score, label).persist()
    weighted = counts.select(
        target, score,
        F.inline(F.array(F.struct(F.lit(1.0).alias("label"), F.col("pos").cast("double").alias("w")),
                         F.struct(F.lit(0.0).alias("label"), F.col("neg").cast("double").alias("w"))))
    ).where(F.col("w") > 0)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label",
                                              weightCol="w", metricName="areaUnderROC",
                                              numBins=num_bins)
    totals = {r[target]: (int(r["p"]), int(r["n"])) for r in
              counts.groupBy(target).agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).collect()}
    rows = []
    for t in targets:
        p, n = totals.get(t, (0, 0))
        auc = None
        if p > 0 and n > 0:
            auc = evaluator.evaluate(weighted.where(F.col(target) == t)
                                     .withColumn(score, F.col(score).cast("double")))
        rows.append((t, p, n, auc))
    counts.unpersist()
    return spark.createDataFrame(rows, f"{target} string, positives bigint, negatives bigint, "
                                       f"auc double")
