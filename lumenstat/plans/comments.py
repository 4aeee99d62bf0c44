"""Text jobs over the labelled ``comments`` corpus.

Cleaning (tokens, stop words), hashed term counts and TF-IDF, label encodings
and audits, fold assignment, comment-length statistics and AUC, per-page
toxicity rates, and the cross-validated TF-IDF logistic-regression sweep.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenstat.functions.folds import key_fold, key_fold_sql
from lumenstat.functions.text import clean_text, stop_words_sql, tokenize, tokens_sql
from lumenstat.functions.vectors import vector_entries
from lumenstat.operators import classification as clf
from lumenstat.operators.auc import binned_auc, exact_auc
from lumenstat.operators.text_features import (bucket_document_frequency, idf,
                                               distinct_entries, term_counts)
from lumenstat.session import cached, work_dir
from lumenstat.sources import tables
from lumenstat.sources.csv_files import read_with_header, write_text
from lumenstat.sources.sinks import write_table

LOG = logging.getLogger(__name__)

LABELS = tables.LABELS
NUM_FEATURES = 200


def _comments(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return tables.comments(spark, data_dir, list(cols))


def _long_labels(df: DataFrame, *extra: str) -> DataFrame:
    """One row per (comment row, label): ``(extra..., target, value)``."""
    pairs = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("value")) for t in LABELS])
    return df.select(*extra, F.inline(pairs))


# --------------------------------------------------------------------------- tokens


def comment_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased white-space tokens of every comment row."""
    return tokenize(_comments(spark, data_dir, "comment_id", "comment_text")) \
        .select("comment_id", "words")


COMMENT_TOKENS_SQL = f"SELECT comment_id, {tokens_sql('comment_text')} AS words FROM comments"


def clean_corpus(corpus: DataFrame) -> DataFrame:
    """The cleaning step on a corpus frame: adds ``words`` and ``filtered``."""
    return clean_text(corpus, "comment_text", "words", "filtered")


def comment_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and stop-word-free tokens of every comment row."""
    return clean_corpus(_comments(spark, data_dir, "comment_id", "comment_text")) \
        .select("comment_id", "words", "filtered")


def clean_text_job(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Read the corpus CSV (header, quoted multi-line fields, all text) and clean it."""
    return clean_corpus(read_with_header(spark, corpus_path)).select("comment_id", "words",
                                                                      "filtered")


COMMENT_CLEAN_TEXT_SQL = f"""
SELECT comment_id, words,
       list_filter(words, lambda w: NOT list_contains({stop_words_sql()}, lower(w))) AS filtered
FROM (SELECT comment_id, {tokens_sql('comment_text')} AS words FROM comments)
"""

# --------------------------------------------------------------------------- hashed features


def _counts(spark: SparkSession, data_dir: str, num_features: int) -> DataFrame:
    cleaned = clean_corpus(_comments(spark, data_dir, "comment_id", "comment_text"))
    return term_counts(cleaned, num_features, "filtered", "raw_features")


def comment_term_counts(spark: SparkSession, data_dir: str,
                        num_features: int = NUM_FEATURES) -> DataFrame:
    """The set of ``(comment_id, bucket, count)`` with a positive count."""
    counts = _counts(spark, data_dir, num_features)
    return distinct_entries(counts, "comment_id", "raw_features")


def bucket_idf(spark: SparkSession, data_dir: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Document frequency and IDF of every bucket over all comment rows."""
    return bucket_document_frequency(_counts(spark, data_dir, num_features), "raw_features",
                                     num_features)


def comment_tfidf(spark: SparkSession, data_dir: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """The set of ``(comment_id, bucket, weight)``, weight = count * idf, for positive counts."""
    counts = _counts(spark, data_dir, num_features)
    weighted = idf("raw_features", "features").fit(counts).transform(counts)
    return distinct_entries(weighted, "comment_id", "raw_features", "features", value_name="weight")


def bucket_terms(spark: SparkSession, data_dir: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Every cleaned term with its hash bucket, the rows that hold it and how often it occurs."""
    tokens = clean_corpus(_comments(spark, data_dir, "comment_id", "comment_text")).select("filtered")
    # One pass: a term counts once per row among the distinct tokens, and once per token.
    seen = tokens.select(F.inline(F.concat(
        F.transform(F.array_distinct("filtered"), lambda t: F.struct(t.alias("term"), F.lit(1).alias("row"), F.lit(0).alias("token"))),
        F.transform("filtered", lambda t: F.struct(t.alias("term"), F.lit(0).alias("row"), F.lit(1).alias("token"))))))
    terms = seen.groupBy("term").agg(F.sum("row").alias("documents"), F.sum("token").alias("occurrences"))
    hashed = term_counts(terms.withColumn("terms", F.array("term")), num_features, "terms", "hashed")
    return hashed.select("term", vector_entries("hashed")[0].getItem(0).alias("bucket"), "documents", "occurrences")


# --------------------------------------------------------------------------- labels


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, distinct non-null texts indexed by falling count (ties alphabetical)."""
    long = _long_labels(_comments(spark, data_dir, *LABELS)).where(F.col("value").isNotNull())
    counts = long.groupBy("target", "value").agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy("target").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("double"))


LABEL_INDEX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS target, value, count, CAST(row_number() OVER (ORDER BY count DESC, value) - 1 AS DOUBLE) AS index "
    f"FROM (SELECT {t} AS value, count(*) AS count FROM comments WHERE {t} IS NOT NULL GROUP BY 1)"
    for t in LABELS)


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: positives, negatives, unscored, unlabelled and other rows."""
    v = F.col("value")
    long = _long_labels(_comments(spark, data_dir, *LABELS))
    return long.groupBy("target").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(v == "1").alias("positives"),
        F.count_if(v == "0").alias("negatives"),
        F.count_if(v == "-1").alias("unscored"),
        F.count_if(v.isNull()).alias("unlabelled"),
        F.count_if(~v.isin("0", "1", "-1")).alias("other"))


LABEL_PREVALENCE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS target, count(*) AS total_rows, "
    f"CAST(count_if({t} = '1') AS BIGINT) AS positives, "
    f"CAST(count_if({t} = '0') AS BIGINT) AS negatives, "
    f"CAST(count_if({t} = '-1') AS BIGINT) AS unscored, "
    f"CAST(count_if({t} IS NULL) AS BIGINT) AS unlabelled, "
    f"CAST(count_if({t} NOT IN ('0', '1', '-1')) AS BIGINT) AS other FROM comments"
    for t in LABELS)


def kfold_assign(spark: SparkSession, data_dir: str, k: int = clf.FOLDS,
                 seed: int = clf.SEED) -> DataFrame:
    """Fold 0..k-1 of every comment row, a function of (seed, comment_id) only."""
    df = _comments(spark, data_dir, "comment_id")
    return df.select("comment_id", key_fold("comment_id", k, seed).alias("fold"))


KFOLD_ASSIGN_SQL = (f"SELECT comment_id, {key_fold_sql('comment_id', clf.FOLDS, clf.SEED)} AS fold "
                    f"FROM comments")


def _label_status(df: DataFrame) -> DataFrame:
    all_clean = F.lit(True)
    all_null = F.lit(True)
    all_unscored = F.lit(True)
    for t in LABELS:
        c = F.col(t)
        all_clean = all_clean & F.coalesce(c.isin("0", "1"), F.lit(False))
        all_null = all_null & c.isNull()
        all_unscored = all_unscored & F.coalesce(c == "-1", F.lit(False))
    return (df.withColumn("status", F.when(all_clean, "accepted").otherwise("rejected"))
              .withColumn("reason", F.when(all_clean, F.lit(None).cast("string"))
                          .when(all_null, "unlabelled")
                          .when(all_unscored, "unscored")
                          .otherwise("invalid")))


def label_quarantine_job(spark: SparkSession, comments: DataFrame, output_root: str) -> dict:
    """Write accepted rows (training table) and rejected rows with a reason in one pass."""
    write_table(_label_status(comments), output_root, partition_by=["status"])
    stored = spark.read.parquet(output_root)
    counts = {r["status"]: r["count"] for r in stored.groupBy("status").count().collect()}
    return {"training": f"{output_root}/status=accepted",
            "quarantine": f"{output_root}/status=rejected",
            "accepted": counts.get("accepted", 0), "rejected": counts.get("rejected", 0)}


def comment_label_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and reason per comment row; accepted and rejected rows are stored."""
    root = work_dir(spark, "comment_label_quarantine")
    label_quarantine_job(spark, tables.comments(spark, data_dir), root)
    return spark.read.parquet(root).select("comment_id", "status", "reason")


COMMENT_LABEL_QUARANTINE_SQL = f"""
SELECT comment_id,
       CASE WHEN {' AND '.join(f"coalesce({t} IN ('0', '1'), false)" for t in LABELS)}
            THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN {' AND '.join(f"coalesce({t} IN ('0', '1'), false)" for t in LABELS)} THEN NULL
            WHEN {' AND '.join(f"{t} IS NULL" for t in LABELS)} THEN 'unlabelled'
            WHEN {' AND '.join(f"coalesce({t} = '-1', false)" for t in LABELS)} THEN 'unscored'
            ELSE 'invalid' END AS reason
FROM comments
"""

# --------------------------------------------------------------------------- length statistics


def comment_length_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean and var_pop of text length per label and label text '0' / '1' (10 rows)."""
    df = _comments(spark, data_dir, "comment_text", *LABELS)
    length = F.length("comment_text")
    aggs, groups = [], []
    for t in LABELS:
        for v in ("0", "1"):
            x = F.when(F.col(t) == v, length)
            p = f"{t}__{v}__"
            aggs += [F.count(x).alias(p + "n"), F.avg(x).alias(p + "mean"),
                     F.var_pop(x).alias(p + "var")]
            groups.append(F.struct(F.lit(t).alias("target"), F.lit(v).alias("value"),
                                   F.col(p + "n").alias("n"), F.col(p + "mean").alias("mean"),
                                   F.col(p + "var").alias("var_pop")))
    return df.agg(*aggs).select(F.inline(F.array(*groups)))


COMMENT_LENGTH_MOMENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS target, '{v}' AS value, count(x) AS n, avg(x) AS mean, var_pop(x) AS var_pop "
    f"FROM (SELECT CASE WHEN {t} = '{v}' THEN length(comment_text) END AS x FROM comments)"
    for t in LABELS for v in ("0", "1"))


def _length_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _comments(spark, data_dir, "comment_text", *LABELS)
    long = _long_labels(df.withColumn("score", F.coalesce(F.length("comment_text"), F.lit(0))),
                        "score")
    return (long.where(F.col("value").isin("0", "1"))
                .select("target", "score", F.col("value").cast("int").alias("label")))


def length_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of comment length per label (ties count one half)."""
    return exact_auc(_length_scores(spark, data_dir))


LENGTH_AUC_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS target, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
      FROM (SELECT coalesce(length(comment_text), 0) AS score,
                   count_if({t} = '1') AS pos, count_if({t} = '0') AS neg
            FROM comments WHERE {t} IN ('0', '1') GROUP BY 1))""" for t in LABELS)


def length_auc_binned(spark: SparkSession, data_dir: str, num_bins: int = 1000) -> DataFrame:
    """ROC AUC of comment length per label from at most ``num_bins`` thresholds."""
    return binned_auc(_length_scores(spark, data_dir), LABELS, num_bins)


# --------------------------------------------------------------------------- pages


def page_toxicity_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: labelled rows, toxic rows and their ratio.

    The hot page is folded by the partial aggregate on every task, so it needs
    no salting."""
    df = _comments(spark, data_dir, "page_id", "toxic")
    out = df.groupBy("page_id").agg(F.count_if(F.col("toxic").isin("0", "1")).alias("labelled"),
                                    F.count_if(F.col("toxic") == "1").alias("toxic"))
    return out.withColumn("rate", F.try_divide(F.col("toxic").cast("double"), F.col("labelled")))


PAGE_TOXICITY_RATE_SQL = """
SELECT page_id, labelled, toxic, CASE WHEN labelled > 0 THEN toxic / labelled END AS rate
FROM (SELECT page_id, CAST(sum(CASE WHEN toxic IN ('0', '1') THEN 1 ELSE 0 END) AS BIGINT) AS labelled,
             CAST(sum(CASE WHEN toxic = '1' THEN 1 ELSE 0 END) AS BIGINT) AS toxic
      FROM comments GROUP BY page_id)
"""

# --------------------------------------------------------------------------- CSV round trip


def utc_text(column: str) -> Column:
    """ISO-8601 text in UTC with microseconds, counted from the epoch.

    Formatting functions use the session's time zone, in which some hours do not exist.
    """
    micros, day = F.unix_micros(column), 86_400_000_000
    rest = F.pmod(micros, F.lit(day))
    date = F.date_add(F.lit("1970-01-01").cast("date"), ((micros - rest) / day).cast("int"))
    parts = [F.floor(rest / 3_600_000_000), F.floor(rest / 60_000_000) % 60, F.floor(rest / 1_000_000) % 60, rest % 1_000_000]
    return F.format_string("%sT%02d:%02d:%02d.%06dZ", date.cast("string"), *parts)


def comment_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as CSV with a header and read it back, all columns as text."""
    df = tables.comments(spark, data_dir, tables.COMMENT_COLUMNS).select(
        *[F.col(c) for c in tables.COMMENT_COLUMNS[:-2]],
        F.col("page_id").cast("string").alias("page_id"),
        utc_text("posted_at").alias("posted_at"))
    path = work_dir(spark, "comment_csv_roundtrip")
    write_text(df, path, header=True)
    return read_with_header(spark, path)


COMMENT_CSV_ROUNDTRIP_SQL = """
SELECT comment_id, comment_text, toxic, obscene, threat, insult, identity_hate,
       CAST(page_id AS VARCHAR) AS page_id,
       strftime(timezone('UTC', posted_at), '%Y-%m-%dT%H:%M:%S.%fZ') AS posted_at
FROM comments
"""

# --------------------------------------------------------------------------- classifiers


def cleaned_for_training(corpus: DataFrame) -> DataFrame:
    """Clean the corpus once; keep only what the classifiers read."""
    corpus = corpus.select("comment_id", "comment_text", *LABELS)
    return clean_corpus(corpus).select("comment_id", "filtered", *LABELS)


def sweep(spark: SparkSession, cleaned: DataFrame, labels=LABELS, grid=clf.GRID,
          refit: bool = False, max_fits: int = clf.MAX_FITS):
    """Cross-validate every label on the same cleaned rows; returns metrics and results.

    With ``refit`` the folds and hashed counts are cached, and ``max_fits`` models are refitted at once.
    """
    folded = cleaned.withColumn("fold", key_fold("comment_id", clf.FOLDS, clf.SEED))
    hashed = clf.with_hashed_counts(folded, grid).drop("filtered", "comment_id")
    used = F.array(*[F.when(F.col(t).isin("0", "1"), F.col(t).cast("double")) for t in labels])
    with cached(hashed) if refit else nullcontext(hashed) as rows:
        results = clf.cross_validate_table(rows.withColumn("labels", used), labels, grid)
        if refit:
            clf.refit_best(results, {t: clf.labelled_rows(rows, t) for t in labels}, max_workers=max_fits)
    rows = [row for t in labels for row in clf.grid_rows(results[t], t)]
    table = spark.createDataFrame(rows, "target string, num_features int, auc double")
    return table, results


def toxicity_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated AUC of the TF-IDF classifier for ``toxic`` per bucket count."""
    table, _ = sweep(spark, cleaned_for_training(tables.comments(spark, data_dir)), ["toxic"])
    return table.select("num_features", "auc")


def multilabel_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-validated bucket-count sweep for each of the five labels."""
    table, _ = sweep(spark, cleaned_for_training(tables.comments(spark, data_dir)))
    return table


def toxicity_sweep_job(spark: SparkSession, corpus_path: str, metrics_root: str) -> DataFrame:
    """Read the corpus CSV, clean once, sweep all labels, write one metrics file per label.

    Metrics land in ``metrics_root/target=<label>/`` as CSV with a header
    (``num_features, auc``).
    """
    corpus = read_with_header(spark, corpus_path)
    table, _ = sweep(spark, cleaned_for_training(corpus))
    write_text(table.repartition("target"), metrics_root, header=True, partition_by=["target"])
    return table


def read_metrics(spark: SparkSession, metrics_root: str, grid=clf.GRID) -> DataFrame:
    """Read every label's metrics file from one root and lay AUC out by bucket count."""
    back = (spark.read.option("header", True)
            .schema("num_features int, auc double, target string").csv(metrics_root))
    wide = back.groupBy("target").pivot("num_features", list(grid)).agg(F.first("auc"))
    return wide.select("target", *[F.col(str(g)).alias(f"auc_{g}") for g in grid])


def toxicity_best_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Per label, the best bucket count by mean fold AUC.

    Its refit is saved for scoring as ``<model_dir>/<label>``, by default in a new work
    folder, which the log names.
    """
    _, results = sweep(spark, cleaned_for_training(tables.comments(spark, data_dir)), refit=True)
    root = model_dir or work_dir(spark, "toxicity_best_model")
    LOG.info("The models are in %s", root)
    rows = []
    for t, result in results.items():
        best, auc = result.best()
        result.best_model.write().save(f"{root}/{t}")
        rows.append((t, best, auc))
    return spark.createDataFrame(rows, "target string, best_num_features int, auc double")


def toxicity_classifier_model(spark: SparkSession, data_dir: str, target: str = "toxic",
                              num_features: int = NUM_FEATURES) -> PipelineModel:
    """Fit the TF-IDF classifier of ``target`` on all its labelled comment rows."""
    cleaned = cleaned_for_training(tables.comments(spark, data_dir))
    hashed = clf.with_hashed_counts(clf.labelled_rows(cleaned, target), [num_features])
    with cached(hashed.select("label", clf.hashed_col_name(num_features))) as rows:
        return clf.fit_on_counts(rows, num_features)


def score_comments(model: PipelineModel, comments: DataFrame, keep: list[str]) -> DataFrame:
    """Probability of '1' for every comment row under a fitted classifier."""
    scored = model.transform(clean_corpus(comments))
    return scored.select(*keep, clf.positive_probability("probability").alias("probability"))


def toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ``toxic`` classifier (200 buckets) and score every comment row."""
    model = toxicity_classifier_model(spark, data_dir)
    return score_comments(model, _comments(spark, data_dir, "comment_id", "comment_text"),
                          ["comment_id"])


def toxicity_scoring_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score not-yet-labelled comments with one classifier per label; stored as a table."""
    comments = tables.comments(spark, data_dir)
    cleaned = cleaned_for_training(comments)
    unlabelled = F.lit(True)
    for t in LABELS:
        unlabelled = unlabelled & F.col(t).isNull()
    scored = clean_corpus(comments.where(unlabelled).select("comment_id", "comment_text"))
    with cached(cleaned) as rows, ThreadPoolExecutor(max_workers=len(LABELS)) as pool:
        futures = {t: pool.submit(clf.fit_classifier, clf.labelled_rows(rows, t),
                                  NUM_FEATURES, "filtered", f"_{t}") for t in LABELS}
        models = {t: f.result() for t, f in futures.items()}
    for t in LABELS:
        scored = models[t].transform(scored).withColumn(
            f"p_{t}", clf.positive_probability(f"probability_{t}"))
    out = scored.select("comment_id", *[f"p_{t}" for t in LABELS])
    path = work_dir(spark, "toxicity_scoring_unlabeled")
    write_table(out, path)
    return spark.read.parquet(path)
