"""Models over standardized cases: death risk, curve-shape clusters, forecasts and nowcasts.

Training and scoring run in Spark ML (distributed optimisers over partitioned feature
vectors). Series models work on one row per department and day or week, built with grouped
aggregates and windows; only model coefficients and cluster centres are small enough to be
held in one place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrail.functions import age_band
from casetrail.operators.epi import daily_cases, iso_monday
from casetrail.operators.ranks import equal_groups, ranked
from casetrail.session import shared_dir

DEPT = "codigo_departamento"
MISSING = "(sin dato)"
CATEGORICAL = ["sexo", DEPT, "tipo_contagio", "banda"]


# --- death risk -------------------------------------------------------------------------------

def risk_features(cases: DataFrame) -> DataFrame:
    """Labelled rows: cases with an age and a status; NULL categories are a value of their own."""
    rows = cases.where(F.col("edad_anios").isNotNull() & F.col("estado").isNotNull())
    return rows.select(
        "id_de_caso",
        F.col("edad_anios").cast("double").alias("edad"),
        (F.col("edad_anios").cast("double") ** 2 / F.lit(100.0)).alias("edad2"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c) for c in ["sexo", DEPT, "tipo_contagio"]],
        F.coalesce(age_band(F.col("edad_anios")).cast("string"), F.lit(MISSING)).alias("banda"),
        (F.col("estado") == "Fallecido").cast("double").alias("label"))


def held_out(df: DataFrame, modulus: int = 5) -> F.Column:
    return F.pmod(F.col("id_de_caso"), F.lit(modulus)) == 0


def risk_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["edad", "edad2", *[f"{c}_v" for c in CATEGORICAL]], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fit_death_risk(cases: DataFrame) -> PipelineModel:
    """Fit on cases whose id is not held out.

    The training rows are checkpointed once, so the indexers, the encoder and every optimiser
    iteration read the stored features instead of recomputing the cases.
    """
    shared_dir(cases.sparkSession)
    rows = risk_features(cases)
    return risk_pipeline().fit(rows.where(~held_out(rows)).checkpoint())


def score_death_risk(model: PipelineModel, cases: DataFrame, *more: str) -> DataFrame:
    """p_muerte for the held-out cases; ``more`` names further columns, such as the label."""
    rows = risk_features(cases)
    scored = model.transform(rows.where(held_out(rows)))
    return scored.select("id_de_caso", vector_to_array("probability")[1].alias("p_muerte"), *more)


def calibration(scored: DataFrame, groups: int = 10) -> DataFrame:
    """Observed and predicted death rates of equal groups of cases (p_muerte, label) by rising risk."""
    total = scored.agg(F.count(F.lit(1)).alias("_total"))  # one row
    decile = equal_groups(F.col("posicion"), F.col("_total"), groups)
    deaths = F.sum("label").cast("long")
    return (ranked(scored.select("p_muerte", "label"), "p_muerte").crossJoin(F.broadcast(total))
            .groupBy(decile.alias("decil"))
            .agg(F.count(F.lit(1)).alias("casos"), deaths.alias("muertes"), F.avg("p_muerte").alias("tasa_prevista"),
                 F.avg("label").alias("tasa_observada")))


# --- curve shapes ------------------------------------------------------------------------------

def weekly_shares(cases: DataFrame) -> DataFrame:
    """(department, week, share of the department's cases), every week of the national span."""
    dated = cases.where(F.col(DEPT).isNotNull() & F.col("fecha_notificacion").isNotNull())
    weekly = dated.groupBy(DEPT, iso_monday(F.col("fecha_notificacion")).alias("semana")).agg(
        F.count(F.lit(1)).alias("casos"))
    span = weekly.agg(F.min("semana").alias("a"), F.max("semana").alias("b"))
    weeks = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 7 DAYS"))).alias("semana"))
    depts = weekly.select(DEPT).distinct()
    grid = depts.crossJoin(F.broadcast(weeks))  # departments x calendar weeks: bounded by the code table
    dense = grid.join(weekly, [DEPT, "semana"], "left").fillna(0, ["casos"])
    total = F.sum("casos").over(Window.partitionBy(DEPT))
    return dense.withColumn("share", F.col("casos") / total)


def curve_vectors(shares: DataFrame) -> DataFrame:
    """One feature vector per department: its weekly shares in calendar order."""
    curves = shares.groupBy(DEPT).agg(F.sort_array(F.collect_list(F.struct("semana", "share"))).alias("c"))
    return curves.select(DEPT, array_to_vector(F.transform("c", lambda s: s["share"])).alias("features"))


def cluster_curves(cases: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """codigo_departamento, grupo (cluster id) and distancia (Euclidean distance to its centre)."""
    shared_dir(cases.sparkSession)
    vectors = curve_vectors(weekly_shares(cases)).checkpoint()  # one row per department, read once per iteration
    n = vectors.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="grupo").fit(vectors)
    centres = model.clusterCenters()
    out = model.transform(vectors)
    spark = out.sparkSession
    centre_df = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)],
                                      "grupo int, centro array<double>")
    joined = out.join(F.broadcast(centre_df), "grupo").withColumn("_v", vector_to_array("features"))
    dist = F.sqrt(F.aggregate(F.zip_with("_v", "centro", lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                              lambda acc, x: acc + x))
    return joined.select(DEPT, F.col("grupo").cast("int").alias("grupo"), dist.alias("distancia"))


# --- forecasting ---------------------------------------------------------------------------------

def forecast_from(daily: DataFrame, origins: DataFrame, horizon: int = 14, level_days: int = 14) -> DataFrame:
    """For each day ``corte`` of ``origins``, forecasts of the ``horizon`` days after it from what came up to it.

    ``daily`` has the cases of a department and day (fecha); days without a row had none. The
    forecast is the recent level (mean of the last ``level_days`` days) times a day-of-week factor
    (the weekday's share of the cases in all whole weeks up to the last day).
    """
    known = daily.crossJoin(F.broadcast(origins)).where(F.col("fecha") <= F.col("corte"))  # departments x days x cut-offs
    span = known.groupBy("corte").agg((F.datediff("corte", F.min("fecha")) + 1).alias("_span"))
    aged = known.join(F.broadcast(span), "corte").withColumn("_ago", F.datediff("corte", "fecha"))
    casos_if = lambda wanted: F.sum(F.when(wanted, F.col("casos")).otherwise(0))
    in_weeks = F.col("_ago") < F.col("_span") - F.col("_span") % 7
    weekday = F.pmod(-F.col("_ago"), F.lit(7))  # that of the last day is 0
    history = aged.groupBy("corte", DEPT).agg(
        (casos_if(F.col("_ago") < level_days) / F.lit(float(level_days))).alias("_level"),
        (casos_if(F.col("_ago") < 7) / F.lit(7.0)).alias("referencia"),
        casos_if(in_weeks).alias("_total"),
        F.array(*[casos_if(in_weeks & (weekday == i)) for i in range(7)]).alias("_by_weekday"))
    steps = history.withColumn("horizonte", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    factor = F.when(F.col("_total") > 0, 7 * F.get("_by_weekday", F.col("horizonte") % 7) / F.col("_total")).otherwise(1.0)
    return steps.select("corte", DEPT, F.date_add("corte", F.col("horizonte")).alias("fecha"), "horizonte", "referencia",
                        (F.col("_level") * factor).alias("prevision"))


def forecast_daily(cases: DataFrame, horizon: int = 14, level_days: int = 14, until: str | None = None) -> DataFrame:
    """Per department, daily forecasts for the ``horizon`` days after the last day of all (or up to ``until``)."""
    daily = daily_cases(cases).withColumnRenamed("fecha_notificacion", "fecha")
    if until:
        daily = daily.where(F.col("fecha") <= F.to_date(F.lit(until)))
    last = daily.agg(F.max("fecha").alias("corte"))
    return forecast_from(daily, last, horizon, level_days).select(DEPT, "fecha", "horizonte", "prevision")


def backtest_forecast(cases: DataFrame, horizon: int = 14, every: int = 28, history: int = 56) -> DataFrame:
    """What the forecast would have said at past days, beside the true counts and last week's average.

    Cut-offs go back from ``horizon`` days before the last day in steps of ``every`` days, while at
    least ``history`` days came before them. All are forecast in one plan.
    """
    daily = daily_cases(cases).withColumnRenamed("fecha_notificacion", "fecha")
    ends = daily.agg(F.date_add(F.min("fecha"), history).alias("a"), F.date_sub(F.max("fecha"), horizon).alias("b")).where("a <= b")
    origins = ends.select(F.explode(F.expr(f"sequence(b, a, INTERVAL '-{every}' DAY)")).alias("corte"))
    forecasts = forecast_from(daily, origins, horizon)
    return (forecasts.join(daily, [DEPT, "fecha"], "left")
            .select("corte", DEPT, "fecha", F.coalesce("casos", F.lit(0)).alias("casos"), "referencia", F.col("prevision").alias("pronostico")))


def nowcast(cases: DataFrame, as_of: str | None = None, recent_days: int = 28, max_delay: int = 60,
            history_days: int = 180) -> DataFrame:
    """Eventual case counts of recent notification days from the reporting-delay distribution.

    ``as_of`` defaults to the latest notification date. Only what was known at ``as_of``
    (cases published by then) is used. The delay distribution
    F(k) comes from notification days at least ``max_delay`` days before ``as_of``, which are
    complete; each recent day's observed count is divided by F(as_of - day). All of it is read from
    the counts per pair of days, which are stored, so the cases are worked out once.
    """
    shared_dir(cases.sparkSession)
    dated = (cases.where(F.col("fecha_notificacion").isNotNull() & F.col("fecha_reporte").isNotNull())
             .groupBy("fecha_notificacion", "fecha_reporte").agg(F.count(F.lit(1)).alias("casos")).checkpoint())
    t = F.to_date(F.lit(as_of)) if as_of else None
    if t is None:
        t_val = dated.agg(F.max("fecha_notificacion")).first()[0]
        t = F.lit(t_val)
    known = dated.where(F.col("fecha_reporte") <= t)
    delay = F.greatest(F.datediff("fecha_reporte", "fecha_notificacion"), F.lit(0))
    base = known.where((F.col("fecha_notificacion") <= F.date_sub(t, max_delay))
                       & (F.col("fecha_notificacion") > F.date_sub(t, max_delay + history_days)))
    hist = base.groupBy(F.least(delay, F.lit(max_delay)).alias("k")).agg(F.sum("casos").alias("n"))
    cdf = hist.select("k", (F.sum("n").over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0))
                            / F.sum("n").over(Window.partitionBy())).alias("F"))
    lags = F.broadcast(cdf)  # at most max_delay + 1 rows
    days = (known.where(F.col("fecha_notificacion") > F.date_sub(t, recent_days))
            .groupBy("fecha_notificacion").agg(F.sum("casos").alias("observados"))
            .withColumn("k", F.datediff(t, F.col("fecha_notificacion"))))
    # the fraction reported by lag k is the CDF at the largest observed delay not above k
    joined = days.join(lags.withColumnRenamed("k", "_k"), F.col("_k") <= F.col("k"), "left")
    best = joined.groupBy("fecha_notificacion", "observados").agg(F.max("F").alias("fraccion_reportada"))
    return best.withColumn("estimados", F.when(F.col("fraccion_reportada") > 0,
                                               F.col("observados") / F.col("fraccion_reportada"))
                           .otherwise(F.col("observados").cast("double")))
