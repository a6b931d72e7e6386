"""Tests that compare sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from chartroom.plans.audio.profiles import QUANTILES, approx_country_audio_quantiles
from chartroom.plans.audio.sql import FINITE_FEATURE_VALUES
from chartroom.plans.charts.tracks import approx_chart_reach
from chartroom.plans.forum.sql import FETCHED_WORD_COUNTS
from chartroom.plans.forum.words import approx_frequent_words
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import run_sql, sample_dir, collect_tuples, write_tables


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, tmp_path):
    if request.param == "sample":
        return sample_dir("sf0.1")
    return write_tables(tmp_path, **EdgeCaseTableGenerator(seed=9).tables())


def test_chart_reach(spark, data_dir):
    exact_rows = run_sql(
        """SELECT coalesce(country_code, 'ALL') AS country, coalesce(month, 'ALL') AS period,
            count(*) AS entries, count(DISTINCT track_id) AS tracks
        FROM (SELECT *, strftime(chart_date, '%Y-%m') AS month FROM country_weekly_chart)
        WHERE track_id IS NOT NULL AND month IS NOT NULL
        GROUP BY CUBE (country_code, month) ORDER BY country, period""",
        data_dir,
    )
    approx_rows = collect_tuples(approx_chart_reach(spark, data_dir))
    for (*group, estimate), row in zip(approx_rows, exact_rows, strict=True):
        assert group == [row["country"], row["period"], row["entries"]]
        assert abs(estimate - row["tracks"]) <= max(0.05 * row["tracks"], 2)


def test_audio_quantiles(spark, data_dir):
    exact_rows = run_sql(
        f"""SELECT country_code, feature, list(x ORDER BY x) AS ordered
        FROM country_weekly_chart JOIN ({FINITE_FEATURE_VALUES}) USING (track_id)
        WHERE x IS NOT NULL GROUP BY ALL ORDER BY country_code, feature""",
        data_dir,
    )
    approx_rows = collect_tuples(approx_country_audio_quantiles(spark, data_dir))
    for (country, feature, value_count, *estimates), row in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert (country, feature) == (row["country_code"], row["feature"])
        assert value_count == len(row["ordered"])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates, strict=True):
            min_rank = bisect_left(row["ordered"], estimate) + 1
            max_rank = bisect_right(row["ordered"], estimate)
            tolerance = 0.01 * value_count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * value_count <= max_rank + tolerance
            )


def test_frequent_words(spark, data_dir):
    exact_counts = {
        row["word"]: row["occurrences"]
        for row in run_sql(FETCHED_WORD_COUNTS, data_dir)
    }
    exact_total = sum(exact_counts.values())
    approx_rows = collect_tuples(approx_frequent_words(spark, data_dir))

    assert {word for word, *_ in approx_rows} >= {
        word for word in exact_counts if exact_counts[word] >= 0.001 * exact_total
    }
    for word, estimate, total_words in approx_rows:
        assert exact_counts[word] >= 0.0005 * exact_total
        assert abs(estimate - exact_counts[word]) <= 0.0005 * exact_total
        assert total_words == exact_total
