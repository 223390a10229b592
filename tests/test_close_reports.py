"""What a daily close hands on: the workbook's tables and the status documents."""

from __future__ import annotations

import datetime
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fundops.plans import jobs
from fundops.sources.tables import load
from tests.compare import rows_of


def as_rows(df):
    pdf = df.toPandas()
    return rows_of(pdf, list(pdf.columns))


def test_sql_values_never_act_as_sql(spark, small_dir):
    found = jobs.sql_query(spark, small_dir)
    assert found.columns == ["run_date", "pool_id", "breaks", "impact_cad", "nav_cad", "impact_share"]
    high = jobs.book(spark, small_dir).breaks.where("severity = 'HIGH'").count()
    assert found.agg(F.sum("breaks")).first()[0] == high > 0
    assert jobs.sql_query(spark, small_dir, values={"severity": "HIGH' OR '1'='1"}).count() == 0
    with pytest.raises(Exception, match="severity"):
        jobs.sql_query(spark, small_dir, values={}).count()
