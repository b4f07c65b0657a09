"""Parameterised Spark SQL over a folder of raw tables and the derived layers.

Tables are registered as temporary views under their own names (raw tables
and, through the pipeline, ``members``, ``pharmacy_claims``,
``stars_measure_fact``, ``contract_performance_summary``,
``member_risk_profile``), and statements run with named parameters
(``:contract``), never by pasting values into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.schemas import SCHEMAS
from .pipeline import Pipeline

LAYER_VIEWS = {
    "members": "members",
    "pharmacy_claims": "claims",
    "stars_measure_fact": "fact",
    "contract_performance_summary": "summary",
    "member_risk_profile": "profile",
}


def register_views(spark: SparkSession, base: str, layers: bool = True) -> list[str]:
    """Register raw tables present in ``base`` and, optionally, the derived layers."""
    p = Pipeline.for_dir(spark, base)
    names = []
    for table in SCHEMAS:
        try:
            p.raw.read(table).createOrReplaceTempView(table)
            names.append(table)
        except Exception:  # table not landed in this folder
            continue
    if layers:
        for view, method in LAYER_VIEWS.items():
            getattr(p, method)().createOrReplaceTempView(view)
            names.append(view)
    return names


def sql_query(spark: SparkSession, base: str, sql: str, params: dict | None = None) -> DataFrame:
    """Run ``sql`` with named parameters over the registered views."""
    register_views(spark, base)
    return spark.sql(sql, args=params or {})
