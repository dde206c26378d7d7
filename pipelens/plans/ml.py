"""Learning over config features: health prediction, template clusters and anomaly scores.

Features are read from each job's latest usable config with JVM-side
expressions (sizes and sums over ``processorsList``, restart settings,
schedule frequency), assembled into vectors, and fed to Spark ML estimators,
which train on the executors.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipelens.functions import jsonpath as J
from pipelens.functions.cron import runs_per_day
from pipelens.plans.configs import usable

HEALTH_LABELS = ("HEALTHY", "DEGRADED", "UNHEALTHY")
TRAIN_BEFORE = "2026-08-01T00:00:00+00:00"
SEED = 17
N_CLUSTERS = 8

NUMERIC = (
    "n_processors",
    "total_cores",
    "total_memory_mb",
    "args_length",
    "restart_times",
    "restart_on_error",
    "max_concurrent",
    "sla_duration",
    "runs_per_day",
    "sox",
    "live",
)
CATEGORICAL = ("runtime_engine", "environment")


def _memory_mb(p):
    mem = J.get_string(p, "$.podContext.requestMemory")
    amount = F.regexp_extract(mem, r"^([0-9]+)([MG])$", 1).try_cast("double")
    unit = F.regexp_extract(mem, r"^([0-9]+)([MG])$", 2)
    return F.when(unit == "M", amount).when(unit == "G", amount * 1024)


def _sum_over(arr, f):
    return F.aggregate(F.transform(arr, f), F.lit(0.0).cast("double"), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))


def config_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and categorical features of every job's latest usable config."""
    v = F.col("v")
    procs = J.get_array(v, "$.processorsList")
    cal = "$.executionContext.schedulerInfo.calendar"
    f = usable(spark, data_dir).select(
        "pipeline_name",
        "fetched_at",
        J.get_string(v, "$.health").alias("health"),
        F.coalesce(F.array_size(procs), F.lit(0)).cast("double").alias("n_processors"),
        F.coalesce(_sum_over(procs, lambda p: J.get_double(p, "$.podContext.requestCores")), F.lit(0.0)).alias("total_cores"),
        F.coalesce(_sum_over(procs, _memory_mb), F.lit(0.0)).alias("total_memory_mb"),
        F.coalesce(
            _sum_over(procs, lambda p: F.char_length(J.get_string(p, "$.runtimeConfiguration.runtimeArguments")).cast("double")),
            F.lit(0.0),
        ).alias("args_length"),
        J.get_long(v, "$.restartProcessorsTimes").cast("double").alias("restart_times"),
        J.get_boolean(v, "$.restartProcessorsOnError").cast("double").alias("restart_on_error"),
        J.get_long(v, "$.maxConcurrentProcessors").cast("double").alias("max_concurrent"),
        J.get_long(v, "$.slaDuration").cast("double").alias("sla_duration"),
        J.get_boolean(v, "$.soxPipeline").cast("double").alias("sox"),
        J.get_boolean(v, "$.live").cast("double").alias("live"),
        J.get_string(v, f"{cal}.minute").alias("_mi"),
        J.get_string(v, f"{cal}.hour").alias("_h"),
        J.get_string(v, f"{cal}.dayOfMonth").alias("_dom"),
        J.get_string(v, f"{cal}.month").alias("_mo"),
        J.get_string(v, f"{cal}.dayOfWeek").alias("_dow"),
        F.coalesce(J.get_string(v, "$.runtimeConfiguration.runtimeEngine"), F.lit("none")).alias("runtime_engine"),
        F.coalesce(J.get_string(v, "$.runtimeConfiguration.environment"), F.lit("none")).alias("environment"),
    )
    f = f.withColumn("runs_per_day", runs_per_day("_mi", "_h", "_dom", "_mo", "_dow").cast("double"))
    f = f.drop("_mi", "_h", "_dom", "_mo", "_dow")
    # Missing numeric values become -1, a value no real setting takes.
    return f.fillna(-1.0, subset=list(NUMERIC))


def _encoded(cols=CATEGORICAL):
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in cols]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}_vec" for c in cols], handleInvalid="keep")
    return idx + [ohe], [f"{c}_vec" for c in cols]


def job_health_classifier(spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Health label predicted from config settings, trained on configs fetched before ``train_before``."""
    cut = F.lit(datetime.fromisoformat(train_before))
    feats = config_features(spark, data_dir).where(F.col("health").isin(*HEALTH_LABELS))
    train = feats.where(F.col("fetched_at") < cut)
    test = feats.where(F.col("fetched_at") >= cut)
    stages, vecs = _encoded()
    label = StringIndexer(inputCol="health", outputCol="label").fit(train)
    assemble = VectorAssembler(inputCols=list(NUMERIC) + vecs, outputCol="features")
    forest = RandomForestClassifier(numTrees=120, maxDepth=8, seed=SEED, featureSubsetStrategy="sqrt")
    back = IndexToString(inputCol="prediction", outputCol="predicted_health", labels=label.labels)
    model = Pipeline(stages=[*stages, label, assemble, forest, back]).fit(train)
    return model.transform(test).select("pipeline_name", "predicted_health")


def job_config_clusters(spark: SparkSession, data_dir: str, k: int = N_CLUSTERS) -> DataFrame:
    """Jobs grouped into ``k`` clusters of similar resources, schedule and engines (k-means on scaled features).

    Returns the cluster of every job, its distance to the cluster centre and the
    cluster's size, so that the largest clusters suggest config templates and
    the farthest members the jobs that deviate from them.
    """
    feats = config_features(spark, data_dir)
    stages, vecs = _encoded()
    assemble = VectorAssembler(inputCols=list(NUMERIC) + vecs, outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster_id", maxIter=40)
    model = Pipeline(stages=[*stages, assemble, scale, km]).fit(feats)
    out = model.transform(feats)
    centres = model.stages[-1].clusterCenters()
    centre_rows = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster_id int, centre array<double>"
    )
    diff = F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    scored = out.join(F.broadcast(centre_rows), "cluster_id").select(
        "pipeline_name", F.col("cluster_id").cast("int"), dist.alias("distance")
    )
    sizes = scored.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return scored.join(sizes, "cluster_id").select("pipeline_name", "cluster_id", "distance", "cluster_size")


ANOMALY_FEATURES = ("n_processors", "total_cores", "total_memory_mb", "args_length", "max_concurrent", "sla_duration", "runs_per_day")


def config_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusual settings per job relative to peers with the same environment and runtime engine.

    For each feature, the robust z-score ``|x - median| / (1.4826 * MAD)`` is
    computed within the peer group (approximate median and MAD, combined
    map-side); the job's score is its largest z-score, reported with the
    feature and value that produced it.
    """
    feats = config_features(spark, data_dir)
    peers = ["environment", "runtime_engine"]
    acc = 1000
    med = feats.groupBy(*peers).agg(
        *[F.percentile_approx(c, 0.5, acc).alias(f"{c}_med") for c in ANOMALY_FEATURES]
    )
    dev = feats.join(med, peers).select(
        "pipeline_name", *peers, *ANOMALY_FEATURES,
        *[F.abs(F.col(c) - F.col(f"{c}_med")).alias(f"{c}_dev") for c in ANOMALY_FEATURES],
        *[F.col(f"{c}_med") for c in ANOMALY_FEATURES],
    )
    mad = dev.groupBy(*peers).agg(
        *[F.percentile_approx(f"{c}_dev", 0.5, acc).alias(f"{c}_mad") for c in ANOMALY_FEATURES],
        *[F.avg(f"{c}_dev").alias(f"{c}_mean_dev") for c in ANOMALY_FEATURES],
    )
    z = dev.join(mad, peers)

    def robust_z(c):
        # MAD scale; the mean absolute deviation stands in when more than half the peers agree exactly.
        scale = F.when(F.col(f"{c}_mad") > 0, F.col(f"{c}_mad") * 1.4826).otherwise(F.col(f"{c}_mean_dev") * 1.2533)
        return F.when(scale > 0, F.col(f"{c}_dev") / scale).otherwise(F.lit(0.0))

    scores = [
        F.struct(
            robust_z(c).alias("z"),
            F.lit(c).alias("feature"),
            F.col(c).alias("value"),
        )
        for c in ANOMALY_FEATURES
    ]
    top = F.greatest(*scores)
    return z.select(
        "pipeline_name",
        top["z"].alias("anomaly_score"),
        top["feature"].alias("top_feature"),
        top["value"].alias("top_value"),
    )
