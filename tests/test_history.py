import pytest

from trendline.plans import history as plans
from tests.oracle import assert_same, duck

NAMES = [
    "clean_history", "cleaning_report", "date_coverage", "series_head_tail", "before_after_preview",
    "chart_game_trends", "games_dimension", "load_history_tables", "history_with_names",
    "latest_player_data", "latest_player_data_literal", "top_games_avg", "yearly_trends",
    "database_summary", "top_latest_games", "first_year_cohort", "cohort_history", "tracked_history",
    "ordered_history", "chart_year_scatter", "chart_cohort_lines", "series_gaps",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(plans, name)(spark, odd_dir)
    sql = getattr(plans, name.upper() + "_SQL")
    assert_same(df, duck(odd_dir), sql)
