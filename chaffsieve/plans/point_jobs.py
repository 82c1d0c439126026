"""Jobs over the numeric demo tables: vector points (k-means) and labeled points (regression)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import regression as reg
from ..operators.clustering import (
    assign_nearest,
    cost_column,
    fit_kmeans,
    kmeans_cost,
    predict_clusters,
)
from ..session import cut_lineage, read_table, work_dir
from ..sources.libsvm import read_libsvm, write_libsvm as write_libsvm_files
from ..sources.points import parse_labeled_points, parse_vectors

N_FEATURES = 8
DIMENSION = 3

# What the point parsers return, stated in SQL over the tables (DuckDB dialect); tests
# compare the jobs with these statements.
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

SCAN_VECTORS_SQL = f"""
WITH t AS (
  SELECT line_no, string_split_regex(trim(value, ' ' || chr(9)), '[ \t]+') AS toks
  FROM vector_lines
)
SELECT line_no, list_transform(toks, lambda x: TRY_CAST(x AS DOUBLE)) AS features
FROM t
WHERE len(toks) = 3
  AND list_bool_and(list_transform(toks, lambda x: regexp_full_match(x, '{_NUMBER}')))
  AND list_bool_and(list_transform(toks, lambda x: coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false)))
"""

SCAN_LABELED_POINTS_SQL = f"""
WITH t AS (
  SELECT line_no, string_split(value, ',') AS parts FROM labeled_lines
), u AS (
  SELECT line_no, trim(parts[1], ' ' || chr(9)) AS lab,
         string_split_regex(trim(parts[2], ' ' || chr(9)), ' +') AS toks
  FROM t WHERE len(parts) = 2
)
SELECT line_no, TRY_CAST(lab AS DOUBLE) AS label,
       list_transform(toks, lambda x: TRY_CAST(x AS DOUBLE)) AS features
FROM u
WHERE regexp_full_match(lab, '{_NUMBER}')
  AND coalesce(isfinite(TRY_CAST(lab AS DOUBLE)), false)
  AND len(toks) = 8
  AND list_bool_and(list_transform(toks, lambda x: regexp_full_match(x, '{_NUMBER}')))
  AND list_bool_and(list_transform(toks, lambda x: coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false)))
"""

COUNT_EXAMPLES_SQL = f"SELECT count(*) AS examples FROM ({SCAN_LABELED_POINTS_SQL}) p"

VECTOR_CLUSTERS = 2
VECTOR_ITERATIONS = 20


def _vectors(spark, tables_dir):
    return parse_vectors(read_table(spark, tables_dir, "vector_lines"), DIMENSION)


def _labeled(spark, tables_dir):
    return parse_labeled_points(read_table(spark, tables_dir, "labeled_lines"), N_FEATURES)


def scan_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``x1 x2 x3`` lines parsed into dense points (rejects set aside)."""
    return _vectors(spark, tables_dir)[0]


def scan_vector_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vector lines that are not three finite numbers."""
    return _vectors(spark, tables_dir)[1]


def scan_labeled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``label,x1 … x8`` lines parsed into labeled points (rejects set aside)."""
    return _labeled(spark, tables_dir)[0]


def scan_labeled_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled lines that do not parse."""
    return _labeled(spark, tables_dir)[1]


def count_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of valid labeled points."""
    return scan_labeled_points(spark, tables_dir).agg(F.count(F.lit(1)).alias("examples"))


def _fit(spark, tables_dir):
    points = scan_labeled_points(spark, tables_dir)
    return points, reg.gradient_descent(points, N_FEATURES, iterations=100, step=1.0)


def linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights from full-batch gradient descent (at most 100 iterations, step 1/sqrt(t))."""
    _, fit = _fit(spark, tables_dir)
    return reg.weights_table(spark, fit.weights)


def linear_fit_sampled(spark: SparkSession, tables_dir: str, fraction: float = 0.5) -> DataFrame:
    """Weights from gradient descent that sees a fresh random part of the points in each iteration."""
    points = scan_labeled_points(spark, tables_dir)
    fit = reg.gradient_descent(points, N_FEATURES, iterations=100, step=1.0, fraction=fraction, row_id="line_no")
    return reg.weights_table(spark, fit.weights)


def regression_test_error(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Error of the regression on points it was not fitted on, for each of ``folds`` parts of the lines."""
    points = cut_lineage(scan_labeled_points(spark, tables_dir))
    return reg.cross_validated(points, N_FEATURES, F.pmod("line_no", F.lit(folds)), folds)


def least_squares_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact least-squares weights without intercept."""
    points = scan_labeled_points(spark, tables_dir)
    return reg.weights_table(spark, reg.least_squares(points, N_FEATURES))


def linear_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labeled point scored with the fitted weights, beside its own label."""
    points, fit = _fit(spark, tables_dir)
    return reg.predict(points, fit.weights).select("line_no", "label", "prediction")


def preview_predictions(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` scored points with the lowest line numbers (a top-n, not a sample)."""
    scored = linear_predict(spark, tables_dir)
    return scored.orderBy("line_no").limit(n).select("line_no", "prediction", "label")


def regression_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared error of the fitted weights over all points."""
    points, fit = _fit(spark, tables_dir)
    return reg.rmse(reg.predict(points, fit.weights))


def regression_demo(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse, count, fit by descent, preview and evaluate, reported as one row.

    Columns: examples, iterations (run before the stop rule or the cap), weights, rmse.
    The lines that do not parse are written to ``rejects`` under ``out_dir``, and the first 50
    predictions with their labels to ``preview``.
    """
    out = out_dir or work_dir(spark, "regression-demo")
    points, rejects = _labeled(spark, tables_dir)
    rejects.write.parquet(f"{out}/rejects")
    points = cut_lineage(points)
    fit = reg.gradient_descent(points, N_FEATURES, iterations=100, step=1.0)
    scored = reg.predict(points, fit.weights)
    scored.orderBy("line_no").limit(50).select("line_no", "prediction", "label").write.parquet(f"{out}/preview")
    summary = reg.rmse(scored)
    return summary.select(
        F.col("examples").cast("bigint").alias("examples"),
        F.lit(fit.iterations).cast("int").alias("iterations"),
        F.array(*[F.lit(float(w)) for w in fit.weights]).alias("weights"),
        "rmse",
    )


def cluster_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means with k = 2 and at most 20 iterations: cluster, size and centre."""
    points = scan_vectors(spark, tables_dir)
    model = fit_kmeans(points, VECTOR_CLUSTERS, max_iter=VECTOR_ITERATIONS)
    scored = predict_clusters(model, points)
    centres = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre array<double>",
    )
    sizes = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return sizes.join(F.broadcast(centres), "cluster").select("cluster", "size", "centre")


def assign_clusters(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Label each point with its nearest centre (ties to the lowest number) and distance."""
    return assign_nearest(points, centres).select("line_no", "cluster", "distance")


def cost_of(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """The k-means cost of ``points`` against a table of centres, with the point count."""
    return kmeans_cost(points, centres)


def model_roundtrip(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit k = 2, save the model, reload it in a new session; compare assignments per point.

    ``model_dir`` must not exist yet; by default a fresh folder is used.
    """
    points = scan_vectors(spark, tables_dir)
    model = fit_kmeans(points, VECTOR_CLUSTERS, max_iter=VECTOR_ITERATIONS)
    path = model_dir or f"{work_dir(spark, 'kmeans-model')}/model"
    model.write().save(path)
    before = predict_clusters(model, points, out="cluster_before").select(
        "line_no", "cluster_before"
    )
    fresh = spark.newSession()
    reloaded = KMeansModel.read().session(fresh).load(path)
    fresh_points = scan_vectors(fresh, tables_dir)
    after = predict_clusters(reloaded, fresh_points, out="cluster_after").select(
        "line_no", "cluster_after"
    )
    return before.join(after, "line_no").select("line_no", "cluster_before", "cluster_after")


def kmeans_demo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse vectors, fit k = 2 (20 iterations), report the cost, save and reload.

    One row: points, rejected lines, the cost of the fitted centres over all points, and
    whether the reloaded model assigns every point as the fitted one does.
    """
    points, rejects = _vectors(spark, tables_dir)
    points = cut_lineage(points)
    model = fit_kmeans(points, VECTOR_CLUSTERS, max_iter=VECTOR_ITERATIONS)
    path = f"{work_dir(spark, 'kmeans-demo')}/model"
    model.write().save(path)
    reloaded = KMeansModel.load(path)
    centres = [[float(v) for v in c] for c in model.clusterCenters()]
    both = predict_clusters(reloaded, predict_clusters(model, points, "features", "c1"), out="c2")
    moved = F.sum(F.when(F.col("c1") != F.col("c2"), 1).otherwise(0))
    rejected = rejects.count()
    summary = both.agg(
        F.count(F.lit(1)).alias("points"),
        moved.alias("moved"),
        cost_column(centres).alias("cost"),
    )
    return summary.select(
        "points",
        F.lit(rejected).cast("bigint").alias("rejected"),
        "cost",
        (F.col("moved") == 0).alias("reload_agrees"),
        F.array(*[F.array(*[F.lit(v) for v in c]) for c in centres]).alias("centres"),
    )


def write_libsvm(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labeled points as LIBSVM lines and return the lines read back."""
    path = out_dir or f"{work_dir(spark, 'libsvm')}/points"
    write_libsvm_files(scan_labeled_points(spark, tables_dir), path)
    return spark.read.text(path).select("value")


def scan_libsvm(spark: SparkSession, path: str, n_features: int = N_FEATURES) -> DataFrame:
    """LIBSVM text read into (label, features) with a fixed feature count."""
    return read_libsvm(spark, path, n_features)
