"""Reference SQL (DuckDB dialect) stating what the batch jobs compute.

Each constant is a complete query over the input tables registered as views under their own
names (api_case_rows, db_case_rows, divipola, case_status_updates). The tests run them in
DuckDB and compare the results with the Spark jobs of the same name. The shared rules (text
trimming, the lenient age, date parsing, one row per case) are spelled once as SQL fragments.
"""

from __future__ import annotations


def clean(x: str) -> str:
    """Trim U+0000-U+0020 at both ends, empty text to NULL."""
    return f"nullif(regexp_replace(CAST({x} AS VARCHAR), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')"


def lenient_int(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d*)\\s*') "
            f"THEN TRY_CAST(regexp_replace({x}, '^\\s*([+-]?)(\\d*).*$', '\\10\\2') AS INTEGER) END)")


def report_age(x: str) -> str:
    return lenient_int(f"nullif({x}, '0')")


def pad(x: str, width: int) -> str:
    t = clean(x)
    return (f"(CASE WHEN regexp_full_match({t}, '\\d+') THEN "
            f"(CASE WHEN length({t}) < {width} THEN lpad({t}, {width}, '0') ELSE {t} END) END)")


def parse_date(x: str) -> str:
    t = f"trim(CAST({x} AS VARCHAR))"
    return (f"(CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS DATE) "
            f"WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN CAST(try_strptime({t}, '%d/%m/%Y %H:%M:%S') AS DATE) "
            f"WHEN regexp_full_match({t}, '\\d{{1,15}}') "
            f"THEN DATE '1970-01-01' + CAST(floor(CAST({t} AS BIGINT) / 86400000) AS INTEGER) END)")


def age_years(age: str, unit: str) -> str:
    a = report_age(clean(age))
    u = lenient_int(clean(unit))
    return (f"(CASE WHEN {a} IS NULL THEN NULL WHEN {u} = 1 THEN {a} "
            f"WHEN {u} = 2 THEN CAST(floor({a} / 12.0) AS INTEGER) WHEN {u} = 3 THEN 0 END)")


def status(x: str) -> str:
    k = f"lower(trim({x}))"
    return (f"(CASE {k} WHEN 'leve' THEN 'Leve' WHEN 'moderado' THEN 'Moderado' WHEN 'grave' THEN 'Grave' "
            f"WHEN 'fallecido' THEN 'Fallecido' WHEN 'recuperado' THEN 'Recuperado' END)")


def typed_feed(source: str) -> str:
    """SELECT of the typed rows of one feed ('api' or 'db')."""
    if source == "api":
        rid = f"(CASE WHEN regexp_full_match(trim(id_de_caso), '\\d{{1,18}}') THEN CAST(trim(id_de_caso) AS BIGINT) END)"
        m = dict(dept="departamento", muni="ciudad_municipio", notif="fecha_de_notificaci_n", rec="fecha_recuperado",
                 unit="unidad_medida", cont="fuente_tipo_contagio", ubi="ubicacion", table="api_case_rows")
    else:
        rid = "CAST(id_de_caso AS BIGINT)"
        m = dict(dept="codigo_divipola_departamento", muni="codigo_divipola_municipio", notif="fecha_notificacion",
                 rec="fecha_recuperacion", unit="unidad_medida_edad", cont="tipo_contagio", ubi="ubicacion_caso",
                 table="db_case_rows")
    return f"""
    SELECT * FROM (SELECT {rid} AS id_de_caso, '{source}' AS fuente,
      {pad(m['dept'], 2)} AS codigo_departamento, {pad(m['muni'], 5)} AS codigo_municipio,
      {parse_date('fecha_reporte_web')} AS fecha_reporte, {parse_date(m['notif'])} AS fecha_notificacion,
      {parse_date('fecha_inicio_sintomas')} AS fecha_inicio_sintomas,
      {parse_date('fecha_diagnostico')} AS fecha_diagnostico, {parse_date('fecha_muerte')} AS fecha_muerte,
      {parse_date(m['rec'])} AS fecha_recuperacion, {age_years('edad', m['unit'])} AS edad_anios,
      upper({clean('sexo')}) AS sexo, {clean(m['cont'])} AS tipo_contagio, {clean(m['ubi'])} AS ubicacion,
      {status('estado')} AS estado, {clean('recuperado')} AS recuperado,
      {clean('tipo_recuperacion')} AS tipo_recuperacion
    FROM {m['table']}) WHERE id_de_caso IS NOT NULL"""


_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "codigo_departamento", "codigo_municipio", "fecha_notificacion", "fecha_inicio_sintomas", "fecha_diagnostico",
    "fecha_muerte", "fecha_recuperacion", "edad_anios", "sexo", "tipo_contagio", "ubicacion", "estado",
    "recuperado", "tipo_recuperacion", "fuente"])


def one_per_case(typed: str) -> str:
    return f"""
    SELECT * EXCLUDE (_rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY id_de_caso ORDER BY (fuente = 'db') DESC,
             fecha_reporte DESC NULLS LAST, {_TIE_ORDER}) AS _rn
      FROM ({typed})) WHERE _rn = 1"""


STANDARDIZED_CASES = f"""
SELECT c.id_de_caso, c.fuente, c.codigo_departamento, c.codigo_municipio, d.nombre_departamento,
       c.fecha_reporte, c.fecha_notificacion, c.fecha_inicio_sintomas, c.fecha_diagnostico, c.fecha_muerte,
       c.fecha_recuperacion, c.edad_anios, c.sexo, c.tipo_contagio, c.ubicacion, c.estado, c.recuperado,
       c.tipo_recuperacion
FROM ({one_per_case(typed_feed('api') + ' UNION ALL ' + typed_feed('db'))}) c
LEFT JOIN (SELECT codigo_divipola_departamento AS codigo_departamento, min(nombre_departamento) AS nombre_departamento
           FROM divipola GROUP BY 1) d USING (codigo_departamento)
"""


def over_cases(body: str) -> str:
    """A query over the standardized cases, available as relation ``s``."""
    return f"WITH s AS ({STANDARDIZED_CASES}) {body}"


_API_AS_TRUSTED = """
SELECT fecha_reporte_web, id_de_caso, fecha_de_notificaci_n AS fecha_notificacion,
       NULL::VARCHAR AS codigo_divipola_departamento, departamento_nom AS nombre_departamento,
       NULL::VARCHAR AS codigo_divipola_municipio, ciudad_municipio_nom AS nombre_municipio, edad,
       unidad_medida AS unidad_medida_edad, sexo, NULL::VARCHAR AS tipo_contagio, ubicacion AS ubicacion_caso,
       estado, recuperado, fecha_inicio_sintomas, fecha_muerte, fecha_diagnostico,
       fecha_recuperado AS fecha_recuperacion, tipo_recuperacion, per_etn_ AS pertenencia_etnica,
       nom_grupo_ AS nombre_grupo_etnico, pais_viajo_1_cod AS codigo_iso_pais, pais_viajo_1_nom AS nombre_pais
FROM api_case_rows"""

TRUSTED_COLUMNS_SQL = [
    "fecha_reporte_web", "id_de_caso", "fecha_notificacion", "codigo_divipola_departamento",
    "nombre_departamento", "codigo_divipola_municipio", "nombre_municipio", "edad",
    "unidad_medida_edad", "sexo", "tipo_contagio", "ubicacion_caso", "estado",
    "recuperado", "fecha_inicio_sintomas", "fecha_muerte", "fecha_diagnostico",
    "fecha_recuperacion", "tipo_recuperacion", "pertenencia_etnica", "nombre_grupo_etnico",
    "codigo_iso_pais", "nombre_pais",
]

CONFORMED_DB_FEED = "SELECT " + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in TRUSTED_COLUMNS_SQL) + \
    " FROM db_case_rows"

TRUSTED_CASES = "SELECT " + ", ".join(
    f"{clean(f'nullif({c}, ' + repr('0000-00-00 00:00:00') + ')')} AS {c}" for c in TRUSTED_COLUMNS_SQL) + \
    f" FROM ({_API_AS_TRUSTED} UNION ALL {CONFORMED_DB_FEED})"


def over_valid_trusted(body: str) -> str:
    """A query over trusted rows that pass the id rules, available as relation ``v``."""
    return (f"WITH t AS ({TRUSTED_CASES}), v AS (SELECT * FROM t WHERE id_de_caso IS NOT NULL "
            f"AND id_de_caso <> 'id_de_caso') {body}")


DEPARTMENT_REPORT = over_valid_trusted(f"""
SELECT nombre_departamento, count(*) AS total_casos, avg({report_age('edad')}) AS edad_promedio,
       count(*) FILTER (WHERE estado = 'Fallecido') AS total_fallecidos,
       count(*) FILTER (WHERE estado = 'Recuperado') AS total_recuperados
FROM v GROUP BY nombre_departamento""")

COUNT_CASES_BY_DEPARTMENT = over_valid_trusted(
    "SELECT nombre_departamento, count(*) AS total_casos FROM v GROUP BY 1")
MEAN_AGE_BY_DEPARTMENT = over_valid_trusted(
    f"SELECT nombre_departamento, avg({report_age('edad')}) AS edad_promedio FROM v GROUP BY 1")
OUTCOMES_BY_DEPARTMENT = over_valid_trusted("""
SELECT nombre_departamento, count(*) FILTER (WHERE estado = 'Fallecido') AS total_fallecidos,
       count(*) FILTER (WHERE estado = 'Recuperado') AS total_recuperados FROM v GROUP BY 1""")
DROP_INVALID_CASE_IDS = over_valid_trusted("SELECT id_de_caso, nombre_departamento FROM v")
PARSE_AGE_LENIENT = over_valid_trusted(
    f"SELECT id_de_caso, edad AS edad_texto, {report_age('edad')} AS edad FROM v")
ETHNIC_GROUP_BREAKDOWN = over_valid_trusted("""
SELECT pertenencia_etnica, nombre_grupo_etnico, count(DISTINCT id_de_caso) AS casos FROM v GROUP BY 1, 2""")
IMPORTED_CASES_BY_COUNTRY = over_valid_trusted("""
, r AS (SELECT trim(codigo_iso_pais) AS codigo_iso_pais, nombre_pais, id_de_caso FROM v WHERE codigo_iso_pais IS NOT NULL),
  n AS (SELECT codigo_iso_pais, nombre_pais, count(*) AS k FROM r WHERE nombre_pais IS NOT NULL GROUP BY 1, 2),
  b AS (SELECT codigo_iso_pais, nombre_pais FROM (SELECT *, row_number() OVER (PARTITION BY codigo_iso_pais
        ORDER BY k DESC, nombre_pais ASC) AS rn FROM n) WHERE rn = 1)
SELECT c.codigo_iso_pais, b.nombre_pais, c.casos
FROM (SELECT codigo_iso_pais, count(DISTINCT id_de_caso) AS casos FROM r GROUP BY 1) c
LEFT JOIN b USING (codigo_iso_pais)""")
BUILD_TRUSTED = TRUSTED_CASES
CONFORM_DB_FEED = CONFORMED_DB_FEED
NULLIFY_DATE_SENTINELS = "SELECT id_de_caso, " + ", ".join(
    f"nullif({c}, '0000-00-00 00:00:00') AS {c}" for c in
    ["fecha_reporte_web", "fecha_notificacion", "fecha_inicio_sintomas", "fecha_muerte", "fecha_diagnostico",
     "fecha_recuperacion"]) + " FROM db_case_rows"
RENAME_API_COLUMNS = """
SELECT fecha_reporte_web, id_de_caso, fecha_de_notificaci_n AS fecha_notificacion, departamento,
       departamento_nom AS nombre_departamento, ciudad_municipio, ciudad_municipio_nom AS nombre_municipio, edad,
       unidad_medida AS unidad_medida_edad, sexo, fuente_tipo_contagio, ubicacion AS ubicacion_caso, estado,
       pais_viajo_1_cod AS codigo_iso_pais, pais_viajo_1_nom AS nombre_pais, recuperado, fecha_inicio_sintomas,
       fecha_muerte, fecha_diagnostico, fecha_recuperado AS fecha_recuperacion, tipo_recuperacion,
       per_etn_ AS pertenencia_etnica, nom_grupo_ AS nombre_grupo_etnico
FROM api_case_rows"""

STANDARDIZE_CASES = STANDARDIZED_CASES

DAILY_CASES_BY_DEPARTMENT = over_cases("""
SELECT codigo_departamento, fecha_notificacion, count(*) AS casos FROM s
WHERE codigo_departamento IS NOT NULL AND fecha_notificacion IS NOT NULL GROUP BY 1, 2""")

CUMULATIVE_CASES_BY_DEPARTMENT = over_cases("""
, d AS (SELECT codigo_departamento, fecha_notificacion, count(*) AS casos FROM s
        WHERE codigo_departamento IS NOT NULL AND fecha_notificacion IS NOT NULL GROUP BY 1, 2)
SELECT *, sum(casos) OVER (PARTITION BY codigo_departamento ORDER BY fecha_notificacion) AS casos_acumulados FROM d""")

_DENSE_DAYS = """
, d AS (SELECT codigo_departamento, fecha_notificacion AS fecha, count(*) AS casos FROM s
        WHERE codigo_departamento IS NOT NULL AND fecha_notificacion IS NOT NULL GROUP BY 1, 2),
  g AS (SELECT codigo_departamento, CAST(unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY)) AS DATE) AS fecha
        FROM d GROUP BY 1),
  x AS (SELECT g.codigo_departamento, g.fecha, coalesce(d.casos, 0) AS casos FROM g LEFT JOIN d USING (codigo_departamento, fecha))
"""

ROLLING_7DAY_CASES = over_cases(_DENSE_DAYS + """
SELECT codigo_departamento, fecha, casos,
       sum(casos) OVER (PARTITION BY codigo_departamento ORDER BY fecha ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS media_7d
FROM x""")

DAILY_COUNT_ANOMALIES = over_cases(_DENSE_DAYS + """
, w AS (SELECT *, coalesce(sum(casos) OVER p, 0) AS s1, coalesce(sum(casos * casos) OVER p, 0) AS s2 FROM x
        WINDOW p AS (PARTITION BY codigo_departamento ORDER BY fecha ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
  z AS (SELECT codigo_departamento, fecha, casos, s1 / 28.0 AS media_28d, sqrt(CAST(28 * s2 - s1 * s1 AS DOUBLE)) / 28.0 AS desv_28d FROM w)
SELECT *, (casos - media_28d) / desv_28d AS z FROM z WHERE desv_28d > 0 AND (casos - media_28d) / desv_28d >= 3""")

EFFECTIVE_REPRODUCTION_NUMBER = over_cases(_DENSE_DAYS + """
, w AS (SELECT *, 5 * lag(casos, 1, 0) OVER p + 15 * lag(casos, 2, 0) OVER p + 25 * lag(casos, 3, 0) OVER p
                + 25 * lag(casos, 4, 0) OVER p + 15 * lag(casos, 5, 0) OVER p + 10 * lag(casos, 6, 0) OVER p
                + 5 * lag(casos, 7, 0) OVER p AS num, min(fecha) OVER (PARTITION BY codigo_departamento) AS f0
        FROM x WINDOW p AS (PARTITION BY codigo_departamento ORDER BY fecha))
SELECT codigo_departamento, fecha, casos, num / 100.0 AS presion,
       CASE WHEN num > 0 THEN casos * 100.0 / num END AS rt
FROM w WHERE fecha >= f0 + 7""")

PEAK_DAY_BY_DEPARTMENT = over_cases("""
, d AS (SELECT codigo_departamento, fecha_notificacion, count(*) AS casos FROM s
        WHERE codigo_departamento IS NOT NULL AND fecha_notificacion IS NOT NULL GROUP BY 1, 2)
SELECT codigo_departamento, fecha_notificacion AS fecha_pico, casos AS casos_pico, total_casos FROM (
  SELECT *, row_number() OVER (PARTITION BY codigo_departamento ORDER BY casos DESC, fecha_notificacion) AS rn,
         sum(casos) OVER (PARTITION BY codigo_departamento) AS total_casos FROM d) WHERE rn = 1""")

WEEK_OVER_WEEK_GROWTH = over_cases("""
, d AS (SELECT codigo_departamento, CAST(date_trunc('week', fecha_notificacion) AS DATE) AS semana, count(*) AS casos
        FROM s WHERE codigo_departamento IS NOT NULL AND fecha_notificacion IS NOT NULL GROUP BY 1, 2),
  g AS (SELECT codigo_departamento, CAST(unnest(generate_series(min(semana), max(semana), INTERVAL 7 DAY)) AS DATE) AS semana
        FROM d GROUP BY 1),
  x AS (SELECT g.codigo_departamento, g.semana, coalesce(d.casos, 0) AS casos FROM g LEFT JOIN d USING (codigo_departamento, semana))
SELECT *, lag(casos, 1, 0) OVER (PARTITION BY codigo_departamento ORDER BY semana) AS casos_previos,
       CASE WHEN lag(casos, 1, 0) OVER (PARTITION BY codigo_departamento ORDER BY semana) > 0
            THEN casos / lag(casos, 1, 0) OVER (PARTITION BY codigo_departamento ORDER BY semana) END AS crecimiento
FROM x""")

WEEKLY_EPI_CURVE = over_cases("""
, e AS (SELECT fecha_notificacion AS d, 1 AS c, 0 AS m FROM s WHERE fecha_notificacion IS NOT NULL
        UNION ALL SELECT fecha_muerte, 0, 1 FROM s WHERE estado = 'Fallecido' AND fecha_muerte IS NOT NULL)
SELECT CAST(isoyear(d) AS INTEGER) AS iso_anio, CAST(week(d) AS INTEGER) AS iso_semana, sum(c) AS casos, sum(m) AS muertes
FROM e GROUP BY 1, 2""")

ACTIVE_CASES_BY_DAY = over_cases("""
, a AS (SELECT fecha_notificacion AS n, least(fecha_muerte, fecha_recuperacion) AS e FROM s WHERE fecha_notificacion IS NOT NULL),
  g AS (SELECT CAST(unnest(generate_series(min(n), max(n), INTERVAL 1 DAY)) AS DATE) AS fecha FROM a)
SELECT g.fecha, count(a.n) AS activos FROM g LEFT JOIN a ON a.n <= g.fecha AND (a.e IS NULL OR a.e > g.fecha)
GROUP BY g.fecha""")

DAILY_DEATHS_BY_DEPARTMENT = over_cases("""
SELECT codigo_departamento, fecha_muerte, count(*) AS muertes FROM s
WHERE estado = 'Fallecido' AND fecha_muerte IS NOT NULL AND codigo_departamento IS NOT NULL GROUP BY 1, 2""")

CASE_FATALITY_BY_DEPARTMENT = over_cases("""
SELECT codigo_departamento, count(*) AS casos, count(*) FILTER (WHERE estado = 'Fallecido') AS muertes,
       (count(*) FILTER (WHERE estado = 'Fallecido')) / count(*) AS letalidad
FROM s WHERE codigo_departamento IS NOT NULL GROUP BY 1""")

DEPARTMENT_FATALITY_RANK = over_cases("""
, f AS (SELECT codigo_departamento, (count(*) FILTER (WHERE estado = 'Fallecido')) / count(*) AS letalidad
        FROM s WHERE codigo_departamento IS NOT NULL GROUP BY 1)
SELECT codigo_departamento, letalidad, CAST(dense_rank() OVER (ORDER BY letalidad DESC) AS INTEGER) AS puesto FROM f""")

_BANDED = """
, b AS (SELECT *, CASE WHEN edad_anios >= 0 THEN CAST(least(floor(edad_anios / 10.0) * 10, 90) AS INTEGER) END AS banda
        FROM s WHERE edad_anios IS NOT NULL AND edad_anios >= 0)
"""

AGE_SEX_PYRAMID = over_cases(_BANDED + "SELECT banda, sexo, count(*) AS casos FROM b GROUP BY 1, 2")

DEATHS_BY_AGE_BAND = over_cases(_BANDED + """
SELECT banda, count(*) AS casos, count(*) FILTER (WHERE estado = 'Fallecido') AS muertes,
       (count(*) FILTER (WHERE estado = 'Fallecido')) / count(*) AS letalidad FROM b GROUP BY 1""")

AGE_STANDARDIZED_FATALITY = over_cases(_BANDED + """
, c AS (SELECT codigo_departamento, banda, count(*) AS c, count(*) FILTER (WHERE estado = 'Fallecido') AS m
        FROM b WHERE codigo_departamento IS NOT NULL GROUP BY 1, 2),
  n AS (SELECT banda, sum(c) AS n_b FROM c GROUP BY 1)
SELECT codigo_departamento, sum(m) / sum(c) AS cruda, sum(m / c * n_b) / (SELECT sum(n_b) FROM n) AS estandarizada
FROM c JOIN n USING (banda) GROUP BY 1""")

TRANSMISSION_MIX_BY_DEPARTMENT = over_cases("""
, c AS (SELECT codigo_departamento, tipo_contagio, count(*) AS casos FROM s WHERE codigo_departamento IS NOT NULL GROUP BY 1, 2)
SELECT *, casos / sum(casos) OVER (PARTITION BY codigo_departamento) AS proporcion FROM c""")

SEX_RATIO_BY_DEPARTMENT = over_cases("""
SELECT codigo_departamento, count(*) FILTER (WHERE sexo = 'F') AS mujeres, count(*) FILTER (WHERE sexo = 'M') AS hombres,
       CASE WHEN count(*) FILTER (WHERE sexo = 'F') > 0
            THEN (count(*) FILTER (WHERE sexo = 'M')) / (count(*) FILTER (WHERE sexo = 'F')) END AS razon
FROM s WHERE codigo_departamento IS NOT NULL GROUP BY 1""")

LOCATION_STATUS_BREAKDOWN = over_cases("SELECT ubicacion, estado, count(*) AS casos FROM s GROUP BY 1, 2")

TOP_MUNICIPALITIES_PER_DEPARTMENT = over_cases("""
, c AS (SELECT codigo_departamento, codigo_municipio, count(*) AS casos FROM s
        WHERE codigo_departamento IS NOT NULL AND codigo_municipio IS NOT NULL GROUP BY 1, 2)
SELECT codigo_departamento, puesto, codigo_municipio, casos FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY codigo_departamento ORDER BY casos DESC, codigo_municipio) AS INTEGER) AS puesto
  FROM c) WHERE puesto <= 3""")

FIRST_CASE_BY_MUNICIPALITY = over_cases("""
, f AS (SELECT codigo_municipio, min(fecha_notificacion) AS primera_fecha FROM s
        WHERE codigo_municipio IS NOT NULL AND fecha_notificacion IS NOT NULL GROUP BY 1)
SELECT f.codigo_municipio, f.primera_fecha, count(*) AS casos_ese_dia, min(s.id_de_caso) AS primer_caso
FROM f JOIN s ON s.codigo_municipio = f.codigo_municipio AND s.fecha_notificacion = f.primera_fecha
GROUP BY 1, 2""")

INCIDENCE_PER_100K_BY_DEPARTMENT = over_cases("""
, d AS (SELECT codigo_divipola_departamento AS codigo_departamento, min(nombre_departamento) AS nombre_departamento,
               sum(poblacion) AS poblacion FROM divipola GROUP BY 1),
  c AS (SELECT codigo_departamento, count(*) AS casos FROM s GROUP BY 1)
SELECT d.codigo_departamento, d.nombre_departamento, CAST(d.poblacion AS BIGINT) AS poblacion,
       coalesce(c.casos, 0) AS casos, coalesce(c.casos, 0) * 100000.0 / d.poblacion AS incidencia
FROM d LEFT JOIN c USING (codigo_departamento)""")

INCIDENCE_BY_MUNICIPALITY = over_cases("""
, c AS (SELECT codigo_municipio, count(*) AS casos FROM s GROUP BY 1)
SELECT m.codigo_divipola_municipio AS codigo_municipio, m.nombre_municipio, m.poblacion,
       coalesce(c.casos, 0) AS casos, coalesce(c.casos, 0) * 100000.0 / m.poblacion AS incidencia
FROM divipola m LEFT JOIN c ON c.codigo_municipio = m.codigo_divipola_municipio""")

IMPUTE_MISSING_AGE = over_cases("""
, k AS (SELECT codigo_departamento, sexo, edad_anios, row_number() OVER (PARTITION BY codigo_departamento, sexo
          ORDER BY edad_anios) AS r, count(*) OVER (PARTITION BY codigo_departamento, sexo) AS n
        FROM s WHERE edad_anios IS NOT NULL),
  m AS (SELECT codigo_departamento, sexo, edad_anios AS med FROM k WHERE r = CAST(ceil(n / 2.0) AS BIGINT))
SELECT s.id_de_caso, coalesce(s.edad_anios, m.med) AS edad, s.edad_anios IS NULL AS imputada
FROM s LEFT JOIN m ON s.codigo_departamento IS NOT DISTINCT FROM m.codigo_departamento
                   AND s.sexo IS NOT DISTINCT FROM m.sexo""")

REPORTING_DELAY_BY_DEPARTMENT = over_cases("""
SELECT codigo_departamento, count(*) AS n, avg(fecha_reporte - fecha_notificacion) AS media,
       median(fecha_reporte - fecha_notificacion) AS mediana, CAST(max(fecha_reporte - fecha_notificacion) AS INTEGER) AS maximo
FROM s WHERE codigo_departamento IS NOT NULL AND fecha_reporte IS NOT NULL AND fecha_notificacion IS NOT NULL GROUP BY 1""")

ONSET_TO_DEATH_INTERVAL = over_cases("""
SELECT codigo_departamento, count(*) AS n, avg(fecha_muerte - fecha_inicio_sintomas) AS media,
       median(fecha_muerte - fecha_inicio_sintomas) AS mediana
FROM s WHERE estado = 'Fallecido' AND codigo_departamento IS NOT NULL AND fecha_inicio_sintomas IS NOT NULL
  AND fecha_muerte IS NOT NULL GROUP BY 1""")

RECOVERY_TIME_BY_TYPE = over_cases("""
SELECT tipo_recuperacion, count(*) AS n, avg(fecha_recuperacion - fecha_notificacion) AS media,
       median(fecha_recuperacion - fecha_notificacion) AS mediana
FROM s WHERE fecha_notificacion IS NOT NULL AND fecha_recuperacion IS NOT NULL GROUP BY 1""")

VALIDATE_LOCATION_CODES = over_cases("""
, m AS (SELECT codigo_divipola_municipio, codigo_divipola_departamento FROM divipola),
  d AS (SELECT DISTINCT codigo_divipola_departamento FROM divipola),
  p AS (SELECT s.id_de_caso, s.codigo_departamento, s.codigo_municipio,
          CASE WHEN s.codigo_departamento IS NULL OR s.codigo_municipio IS NULL THEN 'codigo_nulo'
               WHEN d.codigo_divipola_departamento IS NULL THEN 'departamento_desconocido'
               WHEN m.codigo_divipola_municipio IS NULL THEN 'municipio_desconocido'
               WHEN m.codigo_divipola_departamento <> s.codigo_departamento THEN 'municipio_de_otro_departamento'
          END AS problema
        FROM s LEFT JOIN m ON m.codigo_divipola_municipio = s.codigo_municipio
               LEFT JOIN d ON d.codigo_divipola_departamento = s.codigo_departamento)
SELECT * FROM p WHERE problema IS NOT NULL""")

DUPLICATE_CASE_IDS = """
WITH i AS (SELECT trim(id_de_caso) AS id_de_caso, 1 AS a, 0 AS d FROM api_case_rows
           WHERE trim(id_de_caso) IS NOT NULL AND trim(id_de_caso) <> '' AND trim(id_de_caso) <> 'id_de_caso'
           UNION ALL SELECT CAST(id_de_caso AS VARCHAR), 0, 1 FROM db_case_rows)
SELECT id_de_caso, sum(a) AS filas_api, sum(d) AS filas_db, sum(a) + sum(d) AS filas_total FROM i GROUP BY 1
HAVING sum(a) + sum(d) > 1"""

_STATUS_CHANGE_TYPED = """
SELECT id_de_caso, update_id, op, reported_at, ingested_at,
  CASE lower(trim(estado)) WHEN 'leve' THEN 'Leve' WHEN 'moderado' THEN 'Moderado' WHEN 'grave' THEN 'Grave'
       WHEN 'fallecido' THEN 'Fallecido' WHEN 'recuperado' THEN 'Recuperado' END AS estado,
  trim(recuperado) AS recuperado, trim(ubicacion_caso) AS ubicacion, trim(tipo_recuperacion) AS tipo_recuperacion,
  CASE WHEN regexp_full_match(trim(fecha_muerte), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
       THEN CAST(try_strptime(trim(fecha_muerte), '%Y-%m-%d %H:%M:%S') AS DATE) END AS fecha_muerte,
  CASE WHEN regexp_full_match(trim(fecha_recuperacion), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
       THEN CAST(try_strptime(trim(fecha_recuperacion), '%Y-%m-%d %H:%M:%S') AS DATE) END AS fecha_recuperacion
FROM (SELECT DISTINCT * FROM case_status_updates)"""


def upsert_status(change_filter: str = "TRUE") -> str:
    return over_cases(f"""
, u AS ({_STATUS_CHANGE_TYPED}),
  w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_de_caso ORDER BY reported_at DESC, update_id DESC) AS rn
        FROM u WHERE {change_filter}) WHERE rn = 1)
SELECT s.id_de_caso,
  CASE WHEN w.update_id IS NOT NULL THEN w.estado ELSE s.estado END AS estado,
  CASE WHEN w.update_id IS NOT NULL THEN w.recuperado ELSE s.recuperado END AS recuperado,
  CASE WHEN w.update_id IS NOT NULL THEN w.ubicacion ELSE s.ubicacion END AS ubicacion,
  CASE WHEN w.update_id IS NOT NULL THEN w.tipo_recuperacion ELSE s.tipo_recuperacion END AS tipo_recuperacion,
  CASE WHEN w.update_id IS NOT NULL THEN w.fecha_muerte ELSE s.fecha_muerte END AS fecha_muerte,
  CASE WHEN w.update_id IS NOT NULL THEN w.fecha_recuperacion ELSE s.fecha_recuperacion END AS fecha_recuperacion,
  w.update_id AS ultimo_cambio
FROM s LEFT JOIN w USING (id_de_caso) WHERE w.op IS DISTINCT FROM 'D'""")


UPSERT_CASE_STATUS = upsert_status()
STATUS_AS_OF = upsert_status("reported_at <= TIMESTAMP '2021-06-30 23:59:59' "
                             "AND ingested_at <= TIMESTAMP '2021-06-30 23:59:59'")

CASE_STATUS_HISTORY = """
SELECT id_de_caso, update_id, CAST(row_number() OVER p AS INTEGER) AS orden, op, trim(estado) AS estado,
       reported_at AS desde, lead(reported_at) OVER p AS hasta
FROM (SELECT DISTINCT * FROM case_status_updates)
WINDOW p AS (PARTITION BY id_de_caso ORDER BY reported_at, update_id)"""

LATE_CHANGE_REPORT = """
SELECT CAST(ingested_at AS DATE) AS dia, count(*) AS recibidos,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(reported_at) > 48 * 3600000000) AS tardios,
       max((epoch_us(ingested_at) - epoch_us(reported_at)) / 3600000000.0) AS max_retraso_horas
FROM (SELECT DISTINCT * FROM case_status_updates) GROUP BY 1"""

WITHDRAWN_CASES = """
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_de_caso ORDER BY reported_at DESC, update_id DESC) AS rn
           FROM case_status_updates) WHERE rn = 1 AND op = 'D')
SELECT w.id_de_caso, w.reported_at AS retirado_en,
       w.id_de_caso IN (SELECT id_de_caso FROM db_case_rows) AS en_db,
       CAST(w.id_de_caso AS VARCHAR) IN (SELECT trim(id_de_caso) FROM api_case_rows WHERE id_de_caso IS NOT NULL) AS en_api
FROM w"""



def _format(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL OR trim({x}) = '' THEN 'nulo' "
            f"WHEN {x} IN ('0000-00-00 00:00:00', '0000-00-00') THEN 'centinela' "
            f"WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN 'iso' "
            f"WHEN regexp_full_match({x}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}:\\d{{2}}') THEN 'dmy' "
            f"WHEN regexp_full_match({x}, '\\d+') THEN 'epoch_ms' ELSE 'otro' END")


DATE_FORMAT_CENSUS = " UNION ALL ".join(
    f"SELECT '{src}' AS fuente, '{c}' AS columna, {_format(c)} AS formato, count(*) AS n FROM {tbl} GROUP BY 3"
    for src, tbl, cols in [
        ("api", "api_case_rows", ["fecha_reporte_web", "fecha_de_notificaci_n", "fecha_inicio_sintomas",
                                  "fecha_muerte", "fecha_diagnostico", "fecha_recuperado"]),
        ("db", "db_case_rows", ["fecha_reporte_web", "fecha_notificacion", "fecha_inicio_sintomas", "fecha_muerte",
                                "fecha_diagnostico", "fecha_recuperacion"])]
    for c in cols)

RECONCILE_FEED_TOTALS = """
WITH a AS (SELECT DISTINCT CAST(trim(id_de_caso) AS BIGINT) AS id FROM api_case_rows
           WHERE regexp_full_match(trim(id_de_caso), '\\d{1,18}')),
     d AS (SELECT DISTINCT id_de_caso AS id FROM db_case_rows)
SELECT 'api' AS fuente, (SELECT count(*) FROM api_case_rows) AS filas, (SELECT count(*) FROM a) AS ids,
       (SELECT count(*) FROM a WHERE id NOT IN (SELECT id FROM d)) AS solo_aqui,
       (SELECT count(*) FROM a WHERE id IN (SELECT id FROM d)) AS en_ambos
UNION ALL
SELECT 'db', (SELECT count(*) FROM db_case_rows), (SELECT count(*) FROM d),
       (SELECT count(*) FROM d WHERE id NOT IN (SELECT id FROM a)),
       (SELECT count(*) FROM a WHERE id IN (SELECT id FROM d))"""

DEPARTMENT_NAME_VARIANTS = """
WITH p AS (SELECT departamento AS c, departamento_nom AS variante FROM api_case_rows
           UNION ALL SELECT codigo_divipola_departamento, nombre_departamento FROM db_case_rows),
     k AS (SELECT CASE WHEN length(trim(c)) < 2 THEN lpad(trim(c), 2, '0') ELSE trim(c) END AS codigo_departamento,
                  variante FROM p WHERE regexp_full_match(c, '\\d+')),
     o AS (SELECT codigo_divipola_departamento AS codigo_departamento, min(nombre_departamento) AS nombre_oficial
           FROM divipola GROUP BY 1)
SELECT k.codigo_departamento, k.variante, count(*) AS filas, o.nombre_oficial,
       coalesce(k.variante = o.nombre_oficial, false) AS es_oficial
FROM k LEFT JOIN o USING (codigo_departamento) GROUP BY k.codigo_departamento, k.variante, o.nombre_oficial"""

UPSERT_CASE_STATUS_SQL = UPSERT_CASE_STATUS

QUARANTINE_INVALID_CASES = f"""
WITH t AS ({TRUSTED_CASES})
SELECT * FROM (
  SELECT CASE WHEN id_de_caso = 'id_de_caso' THEN 'header' WHEN id_de_caso IS NULL THEN 'missing_id'
              WHEN edad IS NOT NULL AND {report_age('edad')} IS NULL THEN 'bad_age'
              WHEN nombre_departamento IS NULL THEN 'no_department' END AS reason,
         id_de_caso, nombre_departamento, edad
  FROM t) WHERE reason IS NOT NULL"""

PROFILE_TRUSTED_COLUMNS = f"""
WITH t AS ({TRUSTED_CASES}),
     p AS (UNPIVOT t ON {', '.join(TRUSTED_COLUMNS_SQL)} INTO NAME columna VALUE valor),
     n AS (SELECT count(*) AS filas FROM t)
SELECT c.columna, n.filas, n.filas - coalesce(v.k, 0) AS nulos, coalesce(v.distintos, 0) AS distintos,
       v.minimo, v.maximo
FROM (SELECT unnest({TRUSTED_COLUMNS_SQL!r}) AS columna) c CROSS JOIN n
LEFT JOIN (SELECT columna, count(*) AS k, count(DISTINCT valor) AS distintos, min(valor) AS minimo,
                  max(valor) AS maximo FROM p GROUP BY 1) v USING (columna)"""

DEDUPE_API_ROWS = """
SELECT *, count(*) AS copias FROM api_case_rows
WHERE NOT (""" + " AND ".join(f"{c} IS NOT DISTINCT FROM '{c}'" for c in [
    "fecha_reporte_web", "id_de_caso", "fecha_de_notificaci_n", "departamento", "departamento_nom",
    "ciudad_municipio", "ciudad_municipio_nom", "edad", "unidad_medida", "sexo", "fuente_tipo_contagio",
    "ubicacion", "estado", "pais_viajo_1_cod", "pais_viajo_1_nom", "recuperado", "fecha_inicio_sintomas",
    "fecha_muerte", "fecha_diagnostico", "fecha_recuperado", "tipo_recuperacion", "per_etn_", "nom_grupo_"]) + """)
GROUP BY ALL"""

_ONE_API_PER_CASE = one_per_case(typed_feed("api"))
CONFLICTING_FEED_VALUES = f"""
WITH a AS ({_ONE_API_PER_CASE}), d AS ({typed_feed('db')}),
     pa AS (SELECT id_de_caso, campo, valor_api FROM (SELECT id_de_caso, codigo_municipio,
              CAST(fecha_notificacion AS VARCHAR) AS fecha_notificacion, CAST(edad_anios AS VARCHAR) AS edad_anios,
              sexo, estado FROM a) UNPIVOT INCLUDE NULLS (valor_api FOR campo IN
              (codigo_municipio, fecha_notificacion, edad_anios, sexo, estado))),
     pd AS (SELECT id_de_caso, campo, valor_db FROM (SELECT id_de_caso, codigo_municipio,
              CAST(fecha_notificacion AS VARCHAR) AS fecha_notificacion, CAST(edad_anios AS VARCHAR) AS edad_anios,
              sexo, estado FROM d) UNPIVOT INCLUDE NULLS (valor_db FOR campo IN
              (codigo_municipio, fecha_notificacion, edad_anios, sexo, estado)))
SELECT id_de_caso, campo, valor_api, valor_db FROM pa JOIN pd USING (id_de_caso, campo)
WHERE valor_api IS DISTINCT FROM valor_db"""

TRUSTED_ROUND_TRIP = ("SELECT column_name, CAST(0 AS BIGINT) AS mismatches FROM (SELECT unnest("
                      f"{TRUSTED_COLUMNS_SQL!r}) AS column_name)")

PUBLISH_REPORT_TABLES = over_valid_trusted("""
, k AS (SELECT count(*) AS n FROM (SELECT DISTINCT nombre_departamento FROM v))
SELECT t.table_name, k.n AS row_count FROM (SELECT unnest(['casos_por_departamento', 'edad_promedio_por_departamento',
       'estado_por_departamento']) AS table_name) t CROSS JOIN k""")

_SNAPSHOT_RECORDS = """
SELECT CAST(trim(json_extract_string(payload, '$.id_de_caso')) AS BIGINT) AS id_de_caso, batch_id, offset_no,
       json_extract_string(payload, '$.estado') AS estado, json_extract_string(payload, '$.recuperado') AS recuperado,
       json_extract_string(payload, '$.fecha_muerte') AS fecha_muerte,
       json_extract_string(payload, '$.fecha_recuperado') AS fecha_recuperado
FROM (SELECT * FROM api_case_json WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)
WHERE regexp_full_match(trim(json_extract_string(payload, '$.id_de_caso')), '\\d{1,18}')"""

MERGE_API_SNAPSHOTS = f"""
SELECT id_de_caso, batch_id, offset_no, estado, recuperado, fecha_muerte, fecha_recuperado FROM (
  SELECT *, row_number() OVER (PARTITION BY id_de_caso ORDER BY batch_id DESC, offset_no DESC) AS rn
  FROM ({_SNAPSHOT_RECORDS})) WHERE rn = 1"""

LAND_DB_TABLE = "SELECT * FROM db_case_rows"

_API_KEYS = ["fecha_reporte_web", "id_de_caso", "fecha_de_notificaci_n", "departamento", "departamento_nom",
             "ciudad_municipio", "ciudad_municipio_nom", "edad", "unidad_medida", "sexo", "fuente_tipo_contagio",
             "ubicacion", "estado", "pais_viajo_1_cod", "pais_viajo_1_nom", "recuperado", "fecha_inicio_sintomas",
             "fecha_muerte", "fecha_diagnostico", "fecha_recuperado", "tipo_recuperacion", "per_etn_", "nom_grupo_"]


_VALID_PAYLOADS = ("SELECT * FROM api_case_json WHERE CASE WHEN json_valid(payload) "
                   "THEN json_type(payload) = 'OBJECT' ELSE false END")


def land_api_records_sql(limit: int = 10000) -> str:
    cols = ", ".join(f"json_extract_string(payload, '$.\"{k}\"') AS {k}" for k in _API_KEYS)
    return (f"SELECT batch_id, offset_no, {cols} FROM ({_VALID_PAYLOADS}) "
            f"ORDER BY batch_id, offset_no LIMIT {limit}")


LAND_API_RECORDS = land_api_records_sql()

PARSE_API_PAYLOADS = ("SELECT batch_id, offset_no, " + ", ".join(
    f"json_extract_string(payload, '$.\"{k}\"') AS {k}" for k in sorted(_API_KEYS + ["pais_viajo_2_nom"]))
    + f" FROM ({_VALID_PAYLOADS})")

_SIGNATURE = "codigo_municipio, sexo, edad_anios, fecha_notificacion, fecha_inicio_sintomas"
LINK_CASE_RECORDS = f"""
WITH RECURSIVE
  r AS ({typed_feed('api')} UNION ALL {typed_feed('db')}),
  e AS (SELECT DISTINCT id_de_caso AS node, {_SIGNATURE} FROM r
        WHERE codigo_municipio IS NOT NULL AND sexo IS NOT NULL AND edad_anios IS NOT NULL
          AND fecha_notificacion IS NOT NULL AND fecha_inicio_sintomas IS NOT NULL),
  k AS (SELECT node, min(node) OVER (PARTITION BY {_SIGNATURE}) AS kmin FROM e),
  p AS (SELECT node AS a, kmin AS b FROM k UNION SELECT kmin, node FROM k),
  cc(node, label) AS (SELECT a, a FROM p UNION SELECT p.b, cc.label FROM cc JOIN p ON p.a = cc.node),
  lab AS (SELECT node, min(label) AS label FROM cc GROUP BY node),
  s AS ({STANDARDIZED_CASES}),
  g AS (SELECT s.id_de_caso, coalesce(lab.label, s.id_de_caso) AS grupo FROM s LEFT JOIN lab ON lab.node = s.id_de_caso)
SELECT id_de_caso, grupo, count(*) OVER (PARTITION BY grupo) AS tamano FROM g"""

_RENAMES = {"fecha_de_notificaci_n": "fecha_notificacion", "unidad_medida": "unidad_medida_edad",
            "ubicacion": "ubicacion_caso", "departamento_nom": "nombre_departamento",
            "ciudad_municipio_nom": "nombre_municipio", "per_etn_": "pertenencia_etnica",
            "nom_grupo_": "nombre_grupo_etnico", "pais_viajo_1_cod": "codigo_iso_pais",
            "pais_viajo_1_nom": "nombre_pais", "fecha_recuperado": "fecha_recuperacion"}


def _feed_checks(feed: str, table: str, columns: list[str]) -> str:
    rid = "trim(CAST(id_de_caso AS VARCHAR))"
    zeros = " + ".join(f"(CASE WHEN CAST({c} AS VARCHAR) = '0000-00-00 00:00:00' THEN 1 ELSE 0 END)" for c in columns)
    renamed = "CASE column_name " + " ".join(f"WHEN '{a}' THEN '{b}'" for a, b in _RENAMES.items()) + \
        " ELSE column_name END" if feed == "api" else "column_name"
    trusted = ", ".join(f"'{c}'" for c in TRUSTED_COLUMNS_SQL)
    names = f"(SELECT {renamed} AS n FROM information_schema.columns WHERE table_name = '{table}')"
    return f"""
    SELECT '{feed}' AS feed, check_name, n FROM (
      SELECT count(*) AS rows_read,
             count(*) FILTER (WHERE {rid} = 'id_de_caso') AS header_rows,
             count(*) FILTER (WHERE {rid} IS NULL OR {rid} = '') AS missing_id,
             coalesce(sum({zeros}), 0) AS zero_dates,
             count(*) FILTER (WHERE {report_age(clean('edad'))} IS NULL
                              AND {rid} IS DISTINCT FROM 'id_de_caso') AS unknown_age,
             (SELECT count(*) FROM (SELECT unnest([{trusted}]) AS t) WHERE t NOT IN (SELECT n FROM {names}))
               AS columns_filled,
             (SELECT count(*) FROM {names} WHERE n NOT IN ({trusted})) AS columns_dropped
      FROM {table})
    UNPIVOT (n FOR check_name IN (rows_read, header_rows, missing_id, zero_dates, unknown_age, columns_filled,
                                  columns_dropped))"""


VALIDATE_FEEDS = (_feed_checks("api", "api_case_rows", _API_KEYS) + " UNION ALL "
                  + _feed_checks("db", "db_case_rows", TRUSTED_COLUMNS_SQL))

HOSPITAL_OCCUPANCY_BY_DAY = over_cases("""
, u AS (SELECT DISTINCT ON (update_id) * FROM case_status_updates),
  g AS (SELECT CAST(unnest(generate_series(CAST(min(reported_at) AS DATE), CAST(max(reported_at) AS DATE), INTERVAL 1 DAY)) AS DATE) AS fecha FROM u),
  i AS (SELECT id_de_caso, op, lower(trim(ubicacion_caso)) AS lugar, CAST(reported_at AS DATE) AS desde,
               CAST(lead(reported_at) OVER (PARTITION BY id_de_caso ORDER BY reported_at, update_id) AS DATE) AS hasta FROM u)
SELECT codigo_departamento, fecha, count(*) AS hospitalizados, count(*) FILTER (WHERE lugar = 'hospital uci') AS en_uci
FROM i JOIN g ON fecha >= desde AND (hasta IS NULL OR fecha < hasta) JOIN s USING (id_de_caso)
WHERE op = 'U' AND lugar IN ('hospital', 'hospital uci') AND codigo_departamento IS NOT NULL GROUP BY 1, 2""")

REPORTING_COMPLETENESS_BY_WEEK = over_cases("""
, d AS (SELECT CAST(date_trunc('week', fecha_notificacion) AS DATE) AS semana, fecha_reporte FROM s
        WHERE fecha_notificacion IS NOT NULL AND fecha_reporte IS NOT NULL),
  m AS (SELECT max(fecha_reporte) AS hoy FROM d)
SELECT semana, count(*) AS casos, """ + ", ".join(
    f"CASE WHEN any_value(hoy) >= semana + {6 + n} THEN count(*) FILTER (WHERE fecha_reporte <= semana + {6 + n}) / count(*) END AS completo_{n}"
    for n in (7, 14, 28)) + " FROM d, m GROUP BY semana")
