"""Epidemiological summaries over standardized cases (one row per case).

All are grouped aggregates or windows over already-aggregated daily/weekly series. The heavy
step, counting cases per key, is a hash aggregation combined map-side, so a department that
holds a large share of the cases costs no more than any other. Windows then run over one row
per department and day (bounded by the calendar), never over case rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrail.functions import age_band
from casetrail.spec import DEATH, SERIAL_INTERVAL_PERCENT

DEPT = "codigo_departamento"


def _is_death() -> Column:
    return F.col("estado") == F.lit(DEATH)


def daily_cases(cases: DataFrame) -> DataFrame:
    """(codigo_departamento, fecha_notificacion, casos) for days with at least one case."""
    return (cases.where(F.col(DEPT).isNotNull() & F.col("fecha_notificacion").isNotNull())
            .groupBy(DEPT, "fecha_notificacion").agg(F.count(F.lit(1)).alias("casos")))


def dense_daily_cases(cases: DataFrame) -> DataFrame:
    """(codigo_departamento, fecha, casos) for every day from a department's first to last date, 0 if none."""
    daily = daily_cases(cases).withColumnRenamed("fecha_notificacion", "fecha")
    spans = daily.groupBy(DEPT).agg(F.min("fecha").alias("_a"), F.max("fecha").alias("_b"))
    days = spans.select(DEPT, F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 DAY"))).alias("fecha"))
    return (days.join(daily, [DEPT, "fecha"], "left")
            .select(DEPT, "fecha", F.coalesce("casos", F.lit(0)).cast("long").alias("casos")))


def cumulative_cases(cases: DataFrame) -> DataFrame:
    w = Window.partitionBy(DEPT).orderBy("fecha_notificacion").rowsBetween(Window.unboundedPreceding, 0)
    return daily_cases(cases).withColumn("casos_acumulados", F.sum("casos").over(w))


def rolling_7day(cases: DataFrame) -> DataFrame:
    w = Window.partitionBy(DEPT).orderBy("fecha").rowsBetween(-6, 0)
    return dense_daily_cases(cases).withColumn("media_7d", F.sum("casos").over(w) / F.lit(7.0))


def daily_count_anomalies(cases: DataFrame, days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Department days whose count is at least ``threshold`` population SDs above the previous ``days`` days.

    The variance is computed from integer sums, (n*sum(x^2) - sum(x)^2) / n^2, so a flat history
    gives exactly zero and is never flagged by rounding noise.
    """
    w = Window.partitionBy(DEPT).orderBy("fecha").rowsBetween(-days, -1)
    s = F.coalesce(F.sum("casos").over(w), F.lit(0))
    sq = F.coalesce(F.sum(F.col("casos") * F.col("casos")).over(w), F.lit(0))
    out = (dense_daily_cases(cases)
           .withColumn("_s", s).withColumn("_q", sq)
           .withColumn("media_28d", F.col("_s") / F.lit(float(days)))
           .withColumn("desv_28d", F.sqrt((F.lit(days) * F.col("_q") - F.col("_s") * F.col("_s")).cast("double"))
                       / F.lit(float(days)))
           .withColumn("z", (F.col("casos") - F.col("media_28d")) / F.col("desv_28d")))
    return (out.where((F.col("desv_28d") > 0) & (F.col("z") >= threshold))
            .select(DEPT, "fecha", "casos", "media_28d", "desv_28d", "z"))


def effective_reproduction(cases: DataFrame) -> DataFrame:
    """R_t = I(t) / sum_s w_s I(t - s) with the fixed seven-day serial interval."""
    w = Window.partitionBy(DEPT).orderBy("fecha")
    dense = dense_daily_cases(cases)
    weighted = sum((F.lit(p) * F.lag("casos", s, 0).over(w) for s, p in enumerate(SERIAL_INTERVAL_PERCENT, 1)),
                   F.lit(0))
    first = F.min("fecha").over(Window.partitionBy(DEPT))
    out = (dense.withColumn("_num", weighted).withColumn("_first", first)
           .withColumn("presion", F.col("_num") / F.lit(100.0))
           .withColumn("rt", F.when(F.col("_num") > 0, F.col("casos") * F.lit(100.0) / F.col("_num"))))
    return (out.where(F.col("fecha") >= F.date_add("_first", len(SERIAL_INTERVAL_PERCENT)))
            .select(DEPT, "fecha", "casos", "presion", "rt"))


def peak_day(cases: DataFrame) -> DataFrame:
    daily = daily_cases(cases)
    w = Window.partitionBy(DEPT).orderBy(F.col("casos").desc(), F.col("fecha_notificacion").asc())
    total = F.sum("casos").over(Window.partitionBy(DEPT))
    return (daily.withColumn("_r", F.row_number().over(w)).withColumn("total_casos", total)
            .where("_r = 1")
            .select(DEPT, F.col("fecha_notificacion").alias("fecha_pico"),
                    F.col("casos").alias("casos_pico"), "total_casos"))


def iso_monday(d: Column) -> Column:
    return F.date_trunc("week", d).cast("date")


def week_over_week(cases: DataFrame) -> DataFrame:
    weekly = (cases.where(F.col(DEPT).isNotNull() & F.col("fecha_notificacion").isNotNull())
              .groupBy(DEPT, iso_monday(F.col("fecha_notificacion")).alias("semana"))
              .agg(F.count(F.lit(1)).alias("casos")))
    spans = weekly.groupBy(DEPT).agg(F.min("semana").alias("_a"), F.max("semana").alias("_b"))
    weeks = spans.select(DEPT, F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 7 DAYS"))).alias("semana"))
    dense = (weeks.join(weekly, [DEPT, "semana"], "left")
             .select(DEPT, "semana", F.coalesce("casos", F.lit(0)).cast("long").alias("casos")))
    w = Window.partitionBy(DEPT).orderBy("semana")
    prev = F.lag("casos", 1, 0).over(w)
    return (dense.withColumn("casos_previos", prev.cast("long"))
            .withColumn("crecimiento", F.when(F.col("casos_previos") > 0,
                                              F.col("casos") / F.col("casos_previos"))))


def iso_year(d: Column) -> Column:
    """ISO 8601 week-numbering year: the calendar year of the week's Thursday."""
    return F.year(F.date_add(d, F.lit(3) - F.weekday(d)))


def weekly_epi_curve(cases: DataFrame) -> DataFrame:
    notified = cases.where(F.col("fecha_notificacion").isNotNull()).select(
        F.col("fecha_notificacion").alias("d"), F.lit(1).alias("c"), F.lit(0).alias("m"))
    deaths = cases.where(_is_death() & F.col("fecha_muerte").isNotNull()).select(
        F.col("fecha_muerte").alias("d"), F.lit(0).alias("c"), F.lit(1).alias("m"))
    both = notified.unionByName(deaths)
    return (both.groupBy(iso_year(F.col("d")).alias("iso_anio"), F.weekofyear("d").alias("iso_semana"))
            .agg(F.sum("c").cast("long").alias("casos"), F.sum("m").cast("long").alias("muertes")))


def active_cases_by_day(cases: DataFrame) -> DataFrame:
    """Active cases per day via +1/-1 events: active on [notified, end) when end is after notification.

    Events are summed per day before the running total, so the ordered window sees one row per
    calendar day (a few thousand), not one per case.
    """
    dated = cases.where(F.col("fecha_notificacion").isNotNull())
    end = F.least("fecha_muerte", "fecha_recuperacion")  # least() skips NULLs
    starts = dated.where(end.isNull() | (end > F.col("fecha_notificacion")))
    events = (starts.select(F.col("fecha_notificacion").alias("fecha"), F.lit(1).alias("delta"))
              .unionByName(starts.where(end.isNotNull()).select(end.alias("fecha"), F.lit(-1).alias("delta")))
              .groupBy("fecha").agg(F.sum("delta").alias("delta")))
    span = dated.agg(F.min("fecha_notificacion").alias("_a"), F.max("fecha_notificacion").alias("_b"))
    days = span.select(F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 DAY"))).alias("fecha"))
    # one row per calendar day of the notification span: a bounded single-partition window
    w = Window.orderBy("fecha").rowsBetween(Window.unboundedPreceding, 0)
    all_days = (days.join(events, "fecha", "full")
                .select("fecha", F.coalesce("delta", F.lit(0)).alias("delta")))
    running = all_days.withColumn("activos", F.sum("delta").over(w).cast("long"))
    return running.join(days, "fecha", "left_semi").select("fecha", "activos")


def case_fatality(cases: DataFrame) -> DataFrame:
    return (cases.where(F.col(DEPT).isNotNull()).groupBy(DEPT)
            .agg(F.count(F.lit(1)).alias("casos"), F.count_if(_is_death()).alias("muertes"))
            .withColumn("letalidad", F.col("muertes") / F.col("casos")))


def fatality_rank(cases: DataFrame) -> DataFrame:
    # one row per department: the global ordering window sees a few dozen rows
    w = Window.orderBy(F.col("letalidad").desc())
    return case_fatality(cases).select(DEPT, "letalidad", F.dense_rank().over(w).cast("int").alias("puesto"))


def banded(cases: DataFrame) -> DataFrame:
    return cases.withColumn("banda", age_band(F.col("edad_anios"))).where(F.col("banda").isNotNull())


def age_sex_pyramid(cases: DataFrame) -> DataFrame:
    return banded(cases).groupBy("banda", "sexo").agg(F.count(F.lit(1)).alias("casos"))


def deaths_by_age_band(cases: DataFrame) -> DataFrame:
    return (banded(cases).groupBy("banda")
            .agg(F.count(F.lit(1)).alias("casos"), F.count_if(_is_death()).alias("muertes"))
            .withColumn("letalidad", F.col("muertes") / F.col("casos")))


def age_standardized_fatality(cases: DataFrame) -> DataFrame:
    rows = banded(cases).where(F.col(DEPT).isNotNull())
    cells = rows.groupBy(DEPT, "banda").agg(F.count(F.lit(1)).alias("c"), F.count_if(_is_death()).alias("m"))
    national = cells.groupBy("banda").agg(F.sum("c").alias("n_b"))  # at most ten rows
    total = national.agg(F.sum("n_b").alias("n_total"))
    joined = cells.join(F.broadcast(national), "banda").crossJoin(F.broadcast(total))
    return (joined.groupBy(DEPT)
            .agg((F.sum("m") / F.sum("c")).alias("cruda"),
                 F.sum(F.col("m") / F.col("c") * F.col("n_b")).alias("_w"),
                 F.first("n_total").alias("_n"))
            .select(DEPT, "cruda", (F.col("_w") / F.col("_n")).alias("estandarizada")))


def transmission_mix(cases: DataFrame) -> DataFrame:
    counts = (cases.where(F.col(DEPT).isNotNull()).groupBy(DEPT, "tipo_contagio")
              .agg(F.count(F.lit(1)).alias("casos")))
    total = F.sum("casos").over(Window.partitionBy(DEPT))
    return counts.withColumn("proporcion", F.col("casos") / total)


def sex_ratio(cases: DataFrame) -> DataFrame:
    return (cases.where(F.col(DEPT).isNotNull()).groupBy(DEPT)
            .agg(F.count_if(F.col("sexo") == "F").alias("mujeres"), F.count_if(F.col("sexo") == "M").alias("hombres"))
            .withColumn("razon", F.when(F.col("mujeres") > 0, F.col("hombres") / F.col("mujeres"))))


def location_status(cases: DataFrame) -> DataFrame:
    return cases.groupBy("ubicacion", "estado").agg(F.count(F.lit(1)).alias("casos"))


def top_municipalities(cases: DataFrame, k: int = 3) -> DataFrame:
    counts = (cases.where(F.col(DEPT).isNotNull() & F.col("codigo_municipio").isNotNull())
              .groupBy(DEPT, "codigo_municipio").agg(F.count(F.lit(1)).alias("casos")))
    w = Window.partitionBy(DEPT).orderBy(F.col("casos").desc(), F.col("codigo_municipio").asc())
    return (counts.withColumn("puesto", F.row_number().over(w).cast("int")).where(F.col("puesto") <= k)
            .select(DEPT, "puesto", "codigo_municipio", "casos"))


def first_case_by_municipality(cases: DataFrame) -> DataFrame:
    per_day = (cases.where(F.col("codigo_municipio").isNotNull() & F.col("fecha_notificacion").isNotNull())
               .groupBy("codigo_municipio", "fecha_notificacion")
               .agg(F.count(F.lit(1)).alias("n"), F.min("id_de_caso").alias("first_id")))
    first = per_day.groupBy("codigo_municipio").agg(
        F.min(F.struct("fecha_notificacion", "n", "first_id")).alias("_f"))
    return first.select("codigo_municipio", F.col("_f.fecha_notificacion").alias("primera_fecha"),
                        F.col("_f.n").alias("casos_ese_dia"), F.col("_f.first_id").alias("primer_caso"))


def days_between(later: str, earlier: str) -> Column:
    return F.datediff(F.col(later), F.col(earlier))


def interval_summary(df: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """n, mean and exact median (mean of the two middle values when n is even) of ``value`` per key.

    ``percentile(v, 0.5)`` interpolates linearly, which is exactly that median.
    """
    return (df.withColumn("_v", value).groupBy(*keys)
            .agg(F.count("_v").alias("n"), F.avg("_v").alias("media"),
                 F.percentile(F.col("_v"), F.lit(0.5)).alias("mediana")))


def reporting_delay(cases: DataFrame) -> DataFrame:
    rows = cases.where(F.col(DEPT).isNotNull() & F.col("fecha_reporte").isNotNull()
                       & F.col("fecha_notificacion").isNotNull())
    delay = days_between("fecha_reporte", "fecha_notificacion")
    return (rows.withColumn("_v", delay).groupBy(DEPT)
            .agg(F.count(F.lit(1)).alias("n"), F.avg("_v").alias("media"),
                 F.percentile(F.col("_v"), F.lit(0.5)).alias("mediana"), F.max("_v").cast("int").alias("maximo")))


def onset_to_death(cases: DataFrame) -> DataFrame:
    rows = cases.where(_is_death() & F.col(DEPT).isNotNull() & F.col("fecha_inicio_sintomas").isNotNull()
                       & F.col("fecha_muerte").isNotNull())
    return interval_summary(rows, [DEPT], days_between("fecha_muerte", "fecha_inicio_sintomas"))


def recovery_time(cases: DataFrame) -> DataFrame:
    rows = cases.where(F.col("fecha_notificacion").isNotNull() & F.col("fecha_recuperacion").isNotNull())
    return interval_summary(rows, ["tipo_recuperacion"], days_between("fecha_recuperacion", "fecha_notificacion"))


def incidence_by_department(cases: DataFrame, divipola: DataFrame) -> DataFrame:
    depts = (divipola.groupBy(F.col("codigo_divipola_departamento").alias(DEPT))
             .agg(F.min("nombre_departamento").alias("nombre_departamento"),
                  F.sum("poblacion").alias("poblacion")))
    counts = cases.where(F.col(DEPT).isNotNull()).groupBy(DEPT).agg(F.count(F.lit(1)).alias("casos"))
    return (depts.join(counts, DEPT, "left")
            .select(DEPT, "nombre_departamento", "poblacion", F.coalesce("casos", F.lit(0)).alias("casos"))
            .withColumn("incidencia", F.col("casos") * F.lit(100000.0) / F.col("poblacion")))


def incidence_by_municipality(cases: DataFrame, divipola: DataFrame) -> DataFrame:
    munis = divipola.select(F.col("codigo_divipola_municipio").alias("codigo_municipio"),
                            "nombre_municipio", "poblacion")
    counts = (cases.where(F.col("codigo_municipio").isNotNull()).groupBy("codigo_municipio")
              .agg(F.count(F.lit(1)).alias("casos")))
    return (munis.join(counts, "codigo_municipio", "left")
            .select("codigo_municipio", "nombre_municipio", "poblacion",
                    F.coalesce("casos", F.lit(0)).alias("casos"))
            .withColumn("incidencia", F.col("casos") * F.lit(100000.0) / F.col("poblacion")))


def impute_missing_age(cases: DataFrame) -> DataFrame:
    """Unknown ages filled with the lower median of the (department, sex) group.

    The lower median is the value at position ceil(n/2); ``percentile_disc(0.5)`` returns exactly
    that element. Groups are aggregated first (a bounded number of rows), then joined back with a
    null-safe key so NULL department or sex are groups of their own.
    """
    keys = [DEPT, "sexo"]
    medians = (cases.where(F.col("edad_anios").isNotNull()).groupBy(*keys)
               .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY edad_anios)").cast("int").alias("_med")))
    cond = [cases[k].eqNullSafe(medians[k]) for k in keys]
    joined = cases.join(medians, cond, "left")
    return joined.select(
        cases["id_de_caso"],
        F.coalesce(cases["edad_anios"], F.col("_med")).alias("edad"),
        cases["edad_anios"].isNull().alias("imputada"))


def approx_median_age(cases: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = cases.where(F.col(DEPT).isNotNull() & F.col("edad_anios").isNotNull())
    return rows.groupBy(DEPT).agg(F.count(F.lit(1)).alias("n"),
                                  F.percentile_approx("edad_anios", 0.5, accuracy).cast("int").alias("mediana"))


def approx_delay_percentiles(cases: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = cases.where(F.col(DEPT).isNotNull() & F.col("fecha_reporte").isNotNull()
                       & F.col("fecha_notificacion").isNotNull())
    q = F.percentile_approx(days_between("fecha_reporte", "fecha_notificacion"), [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy(DEPT).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(DEPT, "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_municipalities(cases: DataFrame, share: float = 0.01) -> DataFrame:
    """Municipalities with at least ``share`` of all located cases.

    Counting per municipality is a hash aggregate over a key of bounded cardinality (the code
    table), so the counts are exact at no extra cost; exact counts satisfy any error bound.
    """
    rows = cases.where(F.col("codigo_municipio").isNotNull())
    counts = rows.groupBy("codigo_municipio").agg(F.count(F.lit(1)).alias("casos"))
    total = rows.agg(F.count(F.lit(1)).alias("_n"))
    return (counts.crossJoin(F.broadcast(total)).where(F.col("casos") >= F.col("_n") * F.lit(share))
            .select("codigo_municipio", "casos"))


def sample_cases(cases: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each case independently with probability ``fraction``, decided by a hash of (seed, id)."""
    buckets = 1_000_000
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("id_de_caso")), F.lit(buckets))
    return (cases.where(u < F.lit(int(round(fraction * buckets))))
            .select("id_de_caso", DEPT, "fecha_notificacion", "edad_anios", "estado"))


def reporting_completeness(cases: DataFrame, within: tuple[int, ...] = (7, 14, 28)) -> DataFrame:
    """Per notification week, the share of its cases published so many days after its Sunday.

    A share is NULL where the latest publication of all lies before that day.
    """
    dated = cases.where(F.col("fecha_notificacion").isNotNull() & F.col("fecha_reporte").isNotNull())
    waited = F.datediff("fecha_reporte", F.date_add("semana", 6))
    weekly = (dated.withColumn("semana", iso_monday(F.col("fecha_notificacion"))).groupBy("semana")
              .agg(F.count(F.lit(1)).alias("casos"), F.max("fecha_reporte").alias("_latest"),
                   *[F.count_if(waited <= d).alias(f"_{d}") for d in within]))
    latest = F.max("_latest").over(Window.partitionBy())  # over one row per calendar week
    return (weekly.withColumn("_latest", latest)
            .select("semana", "casos", *[F.when(F.col("_latest") >= F.date_add("semana", 6 + d), F.col(f"_{d}") / F.col("casos"))
                                         .alias(f"completo_{d}") for d in within]))


def outcome_risk(cases: DataFrame) -> DataFrame:
    """Per age band, the probability of having died, and of having recovered, by each day after notification.

    The two outcomes compete: nobody can recover after dying. Open cases count as at risk until the
    last date known of any case, so recent ones don't make either outcome look rare. The running
    sums are over one row per band and day.
    """
    died_first = F.col("fecha_muerte").isNotNull() & (F.col("fecha_recuperacion").isNull() | (F.col("fecha_muerte") <= F.col("fecha_recuperacion")))
    end = F.least("fecha_muerte", "fecha_recuperacion")
    dated = (banded(cases).where(F.col("banda").isNotNull() & F.col("fecha_notificacion").isNotNull())
             .select("banda", "fecha_notificacion", end.alias("fin"), died_first.alias("murio"),
                     F.greatest("fecha_notificacion", "fecha_muerte", "fecha_recuperacion").alias("visto")))
    last = dated.agg(F.max("visto").alias("_ultimo"))  # one row
    daily = (dated.crossJoin(F.broadcast(last))
             .withColumn("dia", F.datediff(F.coalesce("fin", "_ultimo"), "fecha_notificacion")).where("dia >= 0")
             .groupBy("banda", "dia").agg(F.count(F.lit(1)).alias("n"), F.count_if("murio").alias("muertes"),
                                          F.count_if(F.col("fin").isNotNull() & ~F.col("murio")).alias("recuperados")))
    later = Window.partitionBy("banda").orderBy(F.desc("dia"))
    by_day = Window.partitionBy("banda").orderBy("dia")
    ended = F.col("muertes") + F.col("recuperados")
    # the share still open before each day is a product, summed up as logarithms; only after the last
    # case could a factor be 0
    open_after = F.sum(F.log1p(-ended / F.col("en_riesgo"))).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    risk = lambda outcome: F.sum(F.col("_abiertos") * F.col(outcome) / F.col("en_riesgo")).over(by_day)
    return (daily.withColumn("en_riesgo", F.sum("n").over(later)).where(ended > 0)
            .withColumn("_abiertos", F.exp(F.coalesce(open_after, F.lit(0.0))))
            .select("banda", "dia", "en_riesgo", "muertes", "recuperados",
                    risk("muertes").alias("riesgo_muerte"), risk("recuperados").alias("riesgo_recuperacion")))


def outbreak_episodes(cases: DataFrame, gap_days: int = 28) -> DataFrame:
    """Outbreaks per municipality: days with cases that are at most ``gap_days`` apart.

    The default is two incubation periods without a case, after which an outbreak counts as over.
    """
    daily = (cases.where(F.col("codigo_municipio").isNotNull() & F.col("fecha_notificacion").isNotNull())
             .groupBy("codigo_municipio", F.col("fecha_notificacion").alias("fecha")).agg(F.count(F.lit(1)).alias("n")))
    by_day = Window.partitionBy("codigo_municipio").orderBy("fecha")
    new = F.coalesce(F.datediff("fecha", F.lag("fecha").over(by_day)) > gap_days, F.lit(True))
    last = daily.agg(F.max("fecha").alias("_ultimo"))  # one row
    peak = F.max(F.struct("n", (-F.unix_date("fecha")).alias("antes"), "fecha"))  # the earliest of equal days
    return (daily.withColumn("_nuevo", new.cast("int")).withColumn("brote", F.sum("_nuevo").over(by_day))
            .groupBy("codigo_municipio", "brote")
            .agg(F.min("fecha").alias("inicio"), F.max("fecha").alias("fin"), F.sum("n").alias("casos"), peak.alias("pico"))
            .crossJoin(F.broadcast(last))
            .select("codigo_municipio", "inicio", "fin", "casos", F.col("pico.fecha").alias("dia_pico"),
                    F.col("pico.n").alias("casos_pico"), (F.datediff("_ultimo", "fin") > gap_days).alias("terminado")))


def age_standardized_incidence(cases: DataFrame, population: DataFrame) -> DataFrame:
    """Incidence per 100,000 women and men of each department: crude, and as if all had the national ages.

    ``population`` has a row per department, age band and sex; repeated ones count once.
    """
    people = (population.select(F.col("codigo_divipola_departamento").alias(DEPT), F.col("edad_desde").cast("int").alias("banda"), "sexo", "poblacion")
              .dropDuplicates([DEPT, "banda", "sexo"]))
    national = people.groupBy("banda").agg(F.sum("poblacion").alias("_nacional"))
    counted = banded(cases).groupBy(DEPT, "banda", "sexo").agg(F.count(F.lit(1)).alias("n"))
    rows = (people.join(counted, [DEPT, "banda", "sexo"], "left").join(national, "banda")
            .withColumn("n", F.coalesce("n", F.lit(0))))
    lived_in = lambda c: F.sum(F.when(F.col("poblacion") > 0, c))
    return rows.groupBy(DEPT, "sexo").agg(
        F.coalesce(lived_in(F.col("n")), F.lit(0)).alias("casos"),
        (100000.0 * lived_in(F.col("n")) / lived_in(F.col("poblacion"))).alias("cruda"),
        (100000.0 * lived_in(F.col("_nacional") * F.col("n") / F.expr("nullif(poblacion, 0)")) / lived_in(F.col("_nacional"))).alias("estandarizada"))


CUBE = [DEPT, "mes", "banda", "sexo"]


def case_cube(cases: DataFrame) -> DataFrame:
    """Cases, deaths and median age for every combination of department, month, age band and sex, with all subtotals.

    ``desglose`` names the columns that a row is broken down by; in these, NULL means unknown.
    Cases are first counted by age, so what is multiplied for the subtotals doesn't grow with them.
    """
    age = F.when(F.col("edad_anios") >= 0, F.col("edad_anios"))
    counted = (cases.select(DEPT, F.trunc("fecha_notificacion", "month").alias("mes"), age_band(F.col("edad_anios")).alias("banda"), "sexo",
                            age.alias("_edad"), F.coalesce(_is_death(), F.lit(False)).alias("_muerte"))
               .groupBy(*CUBE, "_edad").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_muerte").alias("_m")))
    by = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    return (counted.cube(*CUBE).agg(by.alias("desglose"), F.sum("_n").alias("casos"), F.sum("_m").alias("muertes"),
                                    F.expr("percentile(_edad, 0.5D, _n)").alias("edad_mediana"))
            .select("desglose", *CUBE, "casos", "muertes", "edad_mediana"))


def death_disparity(cases: DataFrame) -> DataFrame:
    """Odds of dying in each ``grupo`` against all others of the same age band, sex and department.

    The strata are pooled by the Mantel-Haenszel odds ratio, its 95 % interval follows Robins,
    Breslow and Greenland. Both are NULL where no stratum allows a comparison.
    """
    strata = ["banda", "sexo", DEPT]
    counts = (cases.withColumn("banda", age_band(F.col("edad_anios"))).where("estado is not null and banda is not null and grupo is not null")
              .groupBy("grupo", *strata).agg(F.count(F.lit(1)).alias("casos"), F.count_if(_is_death()).alias("a")))
    alike = Window.partitionBy(*strata)  # a row for each group
    table = (counts.withColumn("n", F.sum("casos").over(alike)).withColumn("b", F.expr("casos - a"))
             .withColumn("c", F.sum("a").over(alike) - F.col("a")).withColumn("d", F.expr("n - a - b - c"))
             .selectExpr("grupo", "casos", "a", "a * d / n as r", "b * c / n as s", "(a + d) / n as p", "(b + c) / n as q"))
    sums = table.groupBy("grupo").agg(F.sum("casos").alias("casos"), F.sum("a").alias("muertes"), *[
        F.sum(F.expr(e)).alias(n) for n, e in (("R", "r"), ("S", "s"), ("pr", "p * r"), ("mixed", "p * s + q * r"), ("qs", "q * s"))])
    ratio = F.when((F.col("R") > 0) & (F.col("S") > 0), F.col("R") / F.col("S"))
    spread = F.expr("1.96D * sqrt(pr / nullif(2 * R * R, 0) + mixed / nullif(2 * R * S, 0) + qs / nullif(2 * S * S, 0))")
    return sums.select("grupo", "casos", "muertes", ratio.alias("razon"), (ratio * F.exp(-spread)).alias("ic_bajo"),
                       (ratio * F.exp(spread)).alias("ic_alto"))
