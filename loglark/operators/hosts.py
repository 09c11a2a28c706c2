"""Per-host behaviour: analyst labels, features, bot scoring and clustering.

Features are aggregates of each host's parsed rows (shares of methods,
statuses, resource kinds, protocols and hours, volume and spread), computed in
one grouped aggregation with map-side combining. Learning uses Spark ML, so
model fitting runs as distributed aggregations over one row per host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglark.functions import resource_of


# Resource suffixes of page assets (images, styles, scripts, fonts).
ASSET_SUFFIXES = r"\.(?:png|jpe?g|gif|svg|webp|ico|css|js|woff2?|ttf)$"
# Paths that automated clients typically fetch.
CRAWLER_PATHS = ("/robots.txt", "/sitemap.xml", "/server-status", "/.env", "/wp-login.php", "/favicon.ico")

FEATURE_COLUMNS = (
    "log_requests", "path_diversity", "share_get", "share_head", "share_post", "share_other_method",
    "share_2xx", "share_3xx", "share_304", "share_4xx", "share_5xx", "share_query", "share_asset",
    "share_crawler_path", "share_root", "share_http10", "share_http2", "share_night", "hour_spread",
    "share_undated", "share_ident", "share_user", "log_mean_size", "share_zero_size", "days_active_ratio",
    "log_requests_per_session", "mean_log_gap", "sd_log_gap", "share_fast_gaps",
)


def current_verdicts(labels: DataFrame) -> DataFrame:
    """Per labelled host: ``verdict`` (label of its latest day, NULL when that
    day holds both labels) and ``verdicts`` (its number of label rows)."""
    per_day = labels.groupBy("host", "labelled_on").agg(
        F.min("label").alias("lo"), F.max("label").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    per_host = per_day.groupBy("host").agg(
        F.max_by(F.struct("lo", "hi"), "labelled_on").alias("latest"),
        F.sum("n").alias("verdicts"),
    )
    return per_host.select(
        "host",
        F.when(F.col("latest.lo") == F.col("latest.hi"), F.col("latest.lo")).alias("verdict"),
        F.col("verdicts").cast("bigint").alias("verdicts"),
    )


def label_coverage(labels: DataFrame, parsed: DataFrame) -> DataFrame:
    """Labelled hosts with their current verdict, label count and parsed rows."""
    requests = parsed.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    return current_verdicts(labels).join(requests, "host", "left").select(
        "host", "verdict", "verdicts", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")
    )


def _stored(rows: DataFrame) -> DataFrame:
    from loglark.sources.scratch import scratch_path

    path = scratch_path(rows.sparkSession, "requests")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def host_features(parsed: DataFrame) -> DataFrame:
    """One row per host with the behaviour features in ``FEATURE_COLUMNS``.

    Request mix and timing both read the parsed rows, which are stored first, so
    that the log is parsed once."""
    parsed = _stored(parsed.select(
        "line_id", "host", "identity", "user", "datetime", "offset_seconds", "method", "path", "protocol", "status", "size"))

    def share(cond):
        return F.count(F.when(cond, F.lit(1))) / F.count(F.lit(1))

    method = F.upper(F.col("method"))
    hour = F.hour("datetime")
    # As a date, not as text: Spark sorts all rows for the least or largest text of a group.
    day = F.col("datetime").cast("date")
    resource = resource_of(F.col("path"))
    agg = parsed.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("path").alias("paths"),
        F.count_distinct(day).alias("days"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        share(method == "GET").alias("share_get"),
        share(method == "HEAD").alias("share_head"),
        share(method == "POST").alias("share_post"),
        share(~method.isin("GET", "HEAD", "POST") | method.isNull()).alias("share_other_method"),
        share((F.col("status") >= 200) & (F.col("status") < 300)).alias("share_2xx"),
        share((F.col("status") >= 300) & (F.col("status") < 400)).alias("share_3xx"),
        share(F.col("status") == 304).alias("share_304"),
        share((F.col("status") >= 400) & (F.col("status") < 500)).alias("share_4xx"),
        share(F.col("status") >= 500).alias("share_5xx"),
        share(F.col("path").contains("?")).alias("share_query"),
        share(F.lower(resource).rlike(ASSET_SUFFIXES)).alias("share_asset"),
        share(resource.isin(*CRAWLER_PATHS)).alias("share_crawler_path"),
        share(resource == "/").alias("share_root"),
        share(F.col("protocol") == "HTTP/1.0").alias("share_http10"),
        share(F.col("protocol") == "HTTP/2.0").alias("share_http2"),
        share(hour < 6).alias("share_night"),
        F.coalesce(F.stddev_pop(hour), F.lit(0.0)).alias("hour_spread"),
        share(F.col("datetime").isNull()).alias("share_undated"),
        share(F.col("identity") != "-").alias("share_ident"),
        share(F.col("user") != "-").alias("share_user"),
        F.coalesce(F.avg("size"), F.lit(0.0)).alias("mean_size"),
        share(F.coalesce(F.col("size"), F.lit(0)) <= 0).alias("share_zero_size"),
    )
    span = F.datediff("last_date", "first_date") + 1
    # Request timing comes from the host's consecutive requests, ordered with
    # the skew-safe session windows.
    from loglark.operators.sessions import session_rows

    log_gap = F.log1p(F.col("gap_seconds").cast("double"))
    timing = session_rows(parsed).groupBy("host").agg(
        F.max("session_no").alias("sessions"),
        F.avg(log_gap).alias("mean_log_gap"),
        F.stddev_pop(log_gap).alias("sd_log_gap"),
        F.try_divide(F.count(F.when(F.col("gap_seconds") <= 60, F.lit(1))), F.count(F.col("gap_seconds"))).alias(
            "share_fast_gaps"),
    )
    agg = agg.join(timing, "host", "left")
    return agg.select(
        "host",
        "requests",
        F.log1p("requests").alias("log_requests"),
        (F.col("paths") / F.col("requests")).alias("path_diversity"),
        *[c for c in FEATURE_COLUMNS if (c.startswith("share_") or c == "hour_spread") and c != "share_fast_gaps"],
        F.log1p(F.greatest(F.col("mean_size"), F.lit(0.0))).alias("log_mean_size"),
        F.coalesce(F.col("days") / span, F.lit(0.0)).alias("days_active_ratio"),
        F.log1p(F.coalesce(F.col("requests") / F.col("sessions"), F.col("requests").cast("double"))).alias(
            "log_requests_per_session"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("mean_log_gap", "sd_log_gap", "share_fast_gaps")],
    )


def materialised_features(parsed: DataFrame) -> DataFrame:
    """Host features written once to the shared checkpoint folder.

    Model fitting passes over its input many times (k-means iterations, one
    pass per tree level); reading one row per host from a checkpoint keeps
    each pass from parsing the log again.
    """
    from loglark.sources.scratch import checkpoint_root

    features = host_features(parsed)
    checkpoint_root(features.sparkSession)
    return features.checkpoint()


def holdout_fold(host, folds: int = 5):
    """The fold (0 .. folds-1) of a host, by a stable hash of its name."""
    return F.pmod(F.xxhash64(host), F.lit(folds))


def train_bot_classifier(features: DataFrame, labels: DataFrame, holdout: int | None = 0, folds: int = 5):
    """Fit a random-forest classifier on labelled hosts outside the held-out
    fold. Returns ``(model, held_out_accuracy)``.

    Training runs on one row per labelled host; the trees are grown by Spark
    ML's distributed aggregation of split statistics."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    verdicts = current_verdicts(labels).where(F.col("verdict").isNotNull())
    labelled = features.join(verdicts, "host").withColumn(
        "label", (F.col("verdict") == "automated").cast("double")
    ).withColumn("fold", holdout_fold(F.col("host"), folds))
    if holdout is None:
        train, test = labelled, labelled.limit(0)
    else:
        train = labelled.where(F.col("fold") != holdout)
        test = labelled.where(F.col("fold") == holdout)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=200, maxDepth=8, seed=7),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    acc_row = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
    return model, (acc_row["acc"] if acc_row else None)


def score_hosts(model, features: DataFrame) -> DataFrame:
    """``host, p_automated, predicted`` for every host with features."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features)
    p = vector_to_array("probability")[1]
    return scored.select(
        "host",
        p.alias("p_automated"),
        F.when(p >= 0.5, F.lit("automated")).otherwise(F.lit("human")).alias("predicted"),
    )


def cluster_hosts(features: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """K-means clusters of standardised host features: ``host, cluster`` and
    the distance to the cluster centre."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", k=k, seed=seed, predictionCol="cluster"),
    ])
    model = pipeline.fit(features)
    centres = model.stages[-1].clusterCenters()
    out = model.transform(features)
    from pyspark.ml.functions import vector_to_array

    vec = vector_to_array("features")
    dist_sq = None
    # The centres are k small vectors (k * features doubles), a fixed size.
    for ci, centre in enumerate(centres):
        d = sum(((vec[j] - F.lit(float(x))) ** 2 for j, x in enumerate(centre)), F.lit(0.0))
        dist_sq = F.when(F.col("cluster") == ci, d) if dist_sq is None else dist_sq.when(F.col("cluster") == ci, d)
    return out.select(
        "host", F.col("cluster").cast("int").alias("cluster"), "requests",
        F.sqrt(dist_sq).alias("distance_to_centre"),
    )
