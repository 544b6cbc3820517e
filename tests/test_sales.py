"""Sales analyses against their reference SQL on the sf0.01 and odd tables."""

import os

import pytest

from encore.plans import sales as s
from tests.conftest import assert_matches_sql, duck_for

CASES = [
    (s.run_revenue_by_month, s.REVENUE_BY_MONTH_SQL),
    (s.run_revenue_by_country_quarter, s.REVENUE_BY_COUNTRY_QUARTER_SQL),
    (s.run_revenue_rollup_country_city, s.REVENUE_ROLLUP_COUNTRY_CITY_SQL),
    (s.run_running_revenue, s.RUNNING_REVENUE_SQL),
    (s.run_revenue_growth_qoq, s.REVENUE_GROWTH_QOQ_SQL),
    (s.run_revenue_by_support_rep, s.REVENUE_BY_SUPPORT_REP_SQL),
    (s.run_line_revenue_by_genre, s.LINE_REVENUE_BY_GENRE_SQL),
    (s.run_revenue_by_media_type, s.REVENUE_BY_MEDIA_TYPE_SQL),
    (s.run_top_tracks, s.TOP_TRACKS_SQL),
    (s.run_top_artists_by_revenue, s.TOP_ARTISTS_BY_REVENUE_SQL),
    (s.run_top_albums_per_genre, s.TOP_ALBUMS_PER_GENRE_SQL),
    (s.run_best_track_per_country, s.BEST_TRACK_PER_COUNTRY_SQL),
    (s.run_genre_trend_by_quarter, s.GENRE_TREND_BY_QUARTER_SQL),
    (s.run_artist_sales_by_year, s.ARTIST_SALES_BY_YEAR_SQL),
    (s.run_genre_rank_by_year, s.GENRE_RANK_BY_YEAR_SQL),
    (s.run_genre_share_by_country, s.GENRE_SHARE_BY_COUNTRY_SQL),
    (s.run_top_album_per_top_artist, s.TOP_ALBUM_PER_TOP_ARTIST_SQL),
    (s.run_price_drift, s.PRICE_DRIFT_SQL),
    (s.run_playlist_sales, s.PLAYLIST_SALES_SQL),
    (s.run_invoice_reconciliation, s.INVOICE_RECONCILIATION_SQL),
    (s.run_invoice_size_distribution, s.INVOICE_SIZE_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, run, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(run(spark, root), duck_for(root), sql)
