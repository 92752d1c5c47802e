"""Fixed vocabulary of the case-report flow: column lists, the rename map and value sets.

Everything here is data, so that the operators stay generic and a different register
can be processed by passing other lists.
"""

from __future__ import annotations

# The 23 trusted columns, in trusted order.
TRUSTED_COLUMNS = [
    "fecha_reporte_web", "id_de_caso", "fecha_notificacion", "codigo_divipola_departamento",
    "nombre_departamento", "codigo_divipola_municipio", "nombre_municipio", "edad",
    "unidad_medida_edad", "sexo", "tipo_contagio", "ubicacion_caso", "estado",
    "recuperado", "fecha_inicio_sintomas", "fecha_muerte", "fecha_diagnostico",
    "fecha_recuperacion", "tipo_recuperacion", "pertenencia_etnica", "nombre_grupo_etnico",
    "codigo_iso_pais", "nombre_pais",
]

# The open-data API's 23 column names, in the order the API delivers them.
API_COLUMNS = [
    "fecha_reporte_web", "id_de_caso", "fecha_de_notificaci_n", "departamento",
    "departamento_nom", "ciudad_municipio", "ciudad_municipio_nom", "edad", "unidad_medida",
    "sexo", "fuente_tipo_contagio", "ubicacion", "estado", "pais_viajo_1_cod",
    "pais_viajo_1_nom", "recuperado", "fecha_inicio_sintomas", "fecha_muerte",
    "fecha_diagnostico", "fecha_recuperado", "tipo_recuperacion", "per_etn_", "nom_grupo_",
]

# API name -> trusted name. The database feed already uses the trusted names.
API_RENAMES = {
    "fecha_de_notificaci_n": "fecha_notificacion",
    "unidad_medida": "unidad_medida_edad",
    "ubicacion": "ubicacion_caso",
    "departamento_nom": "nombre_departamento",
    "ciudad_municipio_nom": "nombre_municipio",
    "per_etn_": "pertenencia_etnica",
    "nom_grupo_": "nombre_grupo_etnico",
    "pais_viajo_1_cod": "codigo_iso_pais",
    "pais_viajo_1_nom": "nombre_pais",
    "fecha_recuperado": "fecha_recuperacion",
}

# The placeholder the sources use for "no date"; only an exact whole-value match is cleared.
ZERO_DATE = "0000-00-00 00:00:00"
ZERO_DATE_SHORT = "0000-00-00"

CASE_ID = "id_de_caso"
DEPARTMENT_NAME = "nombre_departamento"

# Status values recognised when standardizing, in canonical spelling.
CANONICAL_STATES = ["Leve", "Moderado", "Grave", "Fallecido", "Recuperado"]
DEATH = "Fallecido"
RECOVERY = "Recuperado"

# The three published reports and their columns.
REPORT_COLUMNS = {
    "casos_por_departamento": ["nombre_departamento", "total_casos"],
    "edad_promedio_por_departamento": ["nombre_departamento", "edad_promedio"],
    "estado_por_departamento": ["nombre_departamento", "total_fallecidos", "total_recuperados"],
}

# Raw date columns of each feed, by feed.
API_DATE_COLUMNS = [
    "fecha_reporte_web", "fecha_de_notificaci_n", "fecha_inicio_sintomas", "fecha_muerte",
    "fecha_diagnostico", "fecha_recuperado",
]
DB_DATE_COLUMNS = [
    "fecha_reporte_web", "fecha_notificacion", "fecha_inicio_sintomas", "fecha_muerte",
    "fecha_diagnostico", "fecha_recuperacion",
]

# Serial-interval weights for lags of 1..7 days, in hundredths (0.05, 0.15, 0.25, 0.25, 0.15, 0.10, 0.05).
SERIAL_INTERVAL_PERCENT = [5, 15, 25, 25, 15, 10, 5]
