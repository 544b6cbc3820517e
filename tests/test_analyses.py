"""Customer, catalogue and data-quality analyses against their reference SQL."""

import os

import pytest

from encore.plans import catalog as c
from encore.plans import customers as cu
from encore.plans import quality as q
from tests.conftest import assert_matches_sql, duck_for

CASES = [
    (cu.run_customer_lifetime_value, cu.CUSTOMER_LIFETIME_VALUE_SQL),
    (cu.run_customer_rfm, cu.CUSTOMER_RFM_SQL),
    (cu.run_monthly_active_customers, cu.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    (cu.run_cohort_retention, cu.COHORT_RETENTION_SQL),
    (cu.run_new_customers_by_month, cu.NEW_CUSTOMERS_BY_MONTH_SQL),
    (cu.run_repeat_purchase_gap, cu.REPEAT_PURCHASE_GAP_SQL),
    (cu.run_customer_top_genre, cu.CUSTOMER_TOP_GENRE_SQL),
    (cu.run_purchases_per_customer, cu.PURCHASES_PER_CUSTOMER_SQL),
    (c.run_unsold_tracks, c.UNSOLD_TRACKS_SQL),
    (c.run_catalog_by_artist, c.CATALOG_BY_ARTIST_SQL),
    (c.run_track_length_by_genre, c.TRACK_LENGTH_BY_GENRE_SQL),
    (c.run_playlist_summary, c.PLAYLIST_SUMMARY_SQL),
    (c.run_composer_credits, c.COMPOSER_CREDITS_SQL),
    (c.run_media_type_storage, c.MEDIA_TYPE_STORAGE_SQL),
    (c.run_playlist_overlap, c.PLAYLIST_OVERLAP_SQL),
    (q.run_orphan_references, q.ORPHAN_REFERENCES_SQL),
    (q.run_duplicate_rows_report, q.DUPLICATE_ROWS_REPORT_SQL),
    (q.run_conflicting_keys, q.CONFLICTING_KEYS_SQL),
    (q.run_null_profile, q.NULL_PROFILE_SQL),
    (q.run_country_name_variants, q.COUNTRY_NAME_VARIANTS_SQL),
    (q.run_late_invoices, q.LATE_INVOICES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, run, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(run(spark, root), duck_for(root), sql)
