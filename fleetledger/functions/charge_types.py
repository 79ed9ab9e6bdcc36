"""The charge-type dimension: 30 known charge codes.

Each code has a description, one of seven categories and a confidence
(22 confirmed). Charge lines with any other code keep a NULL category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The 30 known charge codes: (code, description, category, confidence, notes),
# in the order of the source system's seed.
CHARGE_TYPES = [
    ("T", "Time and mileage (tarifa por tiempo + kilometros)", "TARIFA", "CONFIRMADO", None),
    ("Y", "Location fee (recargo por ubicacion, ej. aeropuerto)", "CONTEXTO", "CONFIRMADO", None),
    ("BF", "Full coverage (cobertura completa del vehiculo)", "COBERTURA", "CONFIRMADO", None),
    ("LD", "Loss Damage Waiver (cobertura por danos)", "COBERTURA", "CONFIRMADO", None),
    ("SL", "Supplemental Liability (responsabilidad civil extra)", "COBERTURA", "CONFIRMADO", None),
    ("OW", "One-way fee (entrega en sede distinta)", "CONTEXTO", "CONFIRMADO", None),
    ("OH", "Out of hours (apertura fuera de horario)", "CONTEXTO", "CONFIRMADO", None),
    ("AE", "Recargo menor de 25 anios (young driver fee)", "CONTEXTO", "CONFIRMADO", None),
    ("DL", "Delivery (entrega a domicilio)", "CONTEXTO", "CONFIRMADO", None),
    ("CO", "Collection (cobranza/pickup post-rental)", "CONTEXTO", "CONFIRMADO", "Variante de CL"),
    ("CL", "Collection (recogida del vehiculo)", "CONTEXTO", "CONFIRMADO", "Variante de CO"),
    ("AD", "Conductor adicional", "EXTRA", "CONFIRMADO", None),
    ("CS", "Silla para nino (child seat)", "EXTRA", "CONFIRMADO", None),
    ("BC", "Asistencia en carretera (road assistance)", "EXTRA", "CONFIRMADO", None),
    ("UP", "Upgrade de categoria", "EXTRA", "CONFIRMADO", None),
    ("PF", "Prepaid fuel (combustible prepagado)", "EXTRA", "CONFIRMADO", None),
    ("VA", "Lavada del vehiculo", "EXTRA", "CONFIRMADO", None),
    ("FI", "Fee administrativo", "AJUSTE", "CONFIRMADO", None),
    ("PP", "Prepaid difference", "AJUSTE", "CONFIRMADO", None),
    ("DC", "Damage Charge (cobro por dano tras devolucion)", "PENALIZACION", "CONFIRMADO", None),
    ("RL", "Late return", "PENALIZACION", "CONFIRMADO", None),
    ("OT", "Otros cargos varios", "OTROS", "CONFIRMADO", None),
    ("D9", "(sin info)", "OTROS", "NO_CONFIRMADO", "Pendiente"),
    ("X", "(ajuste especial)", "OTROS", "NO_CONFIRMADO", "Pendiente"),
    ("BS", "(sin info)", "OTROS", "NO_CONFIRMADO", "Pendiente"),
    ("NV", "(sin info)", "OTROS", "NO_CONFIRMADO", "Pendiente"),
    ("FC", "(sin info)", "OTROS", "NO_CONFIRMADO", "Pendiente"),
    ("RU", "(sin info)", "OTROS", "NO_CONFIRMADO", "Pendiente"),
    ("DV", "(sin info)", "OTROS", "NO_CONFIRMADO", "Pendiente"),
    ("RF", "(sin info)", "OTROS", "NO_CONFIRMADO", "Pendiente"),
]

KNOWN_CODES = tuple(code for code, *_ in CHARGE_TYPES)
BASE_RATE_CODE = "T"

_SCHEMA = "chra_chco string, descripcion string, categoria string, confianza string, notas string"


def charge_types(spark: SparkSession) -> DataFrame:
    """The fixed 30-row charge-type dimension (broadcast-safe: its size never grows)."""
    return spark.createDataFrame(CHARGE_TYPES, _SCHEMA)


def category_of(code_col) -> "F.Column":
    """Category of a charge code as a literal map lookup; NULL when unknown."""
    pairs = []
    for code, _desc, category, _conf, _notes in CHARGE_TYPES:
        pairs += [F.lit(code), F.lit(category)]
    return F.try_element_at(F.create_map(*pairs), code_col)


def description_of(code_col) -> "F.Column":
    """Description of a charge code; NULL when unknown."""
    pairs = []
    for code, desc, _category, _conf, _notes in CHARGE_TYPES:
        pairs += [F.lit(code), F.lit(desc)]
    return F.try_element_at(F.create_map(*pairs), code_col)
