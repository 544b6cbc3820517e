"""Star schema builders against their reference SQL on the sf0.01 tables."""

import pytest

from encore.plans import loads
from encore.plans import star as s
from tests.conftest import assert_matches_sql, data_dir

CASES = [
    (s.build_dim_employee, s.DIM_EMPLOYEE_SQL),
    (s.build_dim_customer, s.DIM_CUSTOMER_SQL),
    (s.build_dim_track, s.DIM_TRACK_SQL),
    (s.build_dim_date, s.DIM_DATE_SQL),
    (s.build_dim_date_with_time, s.DIM_DATE_WITH_TIME_SQL),
    (s.build_fact_invoiceline, s.FACT_INVOICELINE_SQL),
    (s.build_fact_sales_enriched, s.FACT_SALES_ENRICHED_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_builder_matches_sql(spark, duck, run, sql):
    assert_matches_sql(run(spark, data_dir()), duck, sql)


def test_each_date_dimension_has_its_own_table(spark):
    plain = loads.run_dim_date(spark, data_dir("sf0.001"))
    timed = loads.run_dim_date_with_time(spark, data_dir("sf0.001"))
    assert spark.table("music_store.dim_date").schema == plain.schema and len(plain.columns) == 6
    assert spark.table("music_store.dim_date_with_time").columns == timed.columns
