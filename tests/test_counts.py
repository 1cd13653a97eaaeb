import pytest

from conftest import assert_same, data_dir, duck, odd_dir
from tidemark.jobs import counts

CASES = [
    (counts.pending_count, counts.PENDING_COUNT_SQL),
    (counts.catalog_pending, counts.CATALOG_PENDING_SQL),
    (counts.table_row_counts, counts.TABLE_ROW_COUNTS_SQL),
    (counts.load_strategy, counts.LOAD_STRATEGY_SQL),
    (counts.strategy_summary, counts.STRATEGY_SUMMARY_SQL),
    (counts.missed_rows_report, counts.MISSED_ROWS_REPORT_SQL),
    (counts.key_uniqueness_report, counts.KEY_UNIQUENESS_REPORT_SQL),
    (counts.extraction_slices, counts.EXTRACTION_SLICES_SQL),
    (counts.uncaptured_updates, counts.UNCAPTURED_UPDATES_SQL),
    (counts.primary_key_check, counts.PRIMARY_KEY_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", [data_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_count_matches_sql(spark, job, sql, folder):
    assert_same(job(spark, folder), duck(folder), sql)


def test_estimates_within_ten_percent(spark):
    folder = data_dir("0.01")
    exact = {(r.schema_name, r.table_name): r.row_count for r in counts.table_row_counts(spark, folder).collect()}
    for r in counts.estimated_row_counts(spark, folder).collect():
        n = exact[(r.schema_name, r.table_name)]
        assert abs(r.estimated_rows - n) <= 0.1 * n


def test_primary_key_check_known_sizes(spark):
    df = counts.primary_key_check(spark, data_dir("0.001"))
    assert df.agg({"occurrences": "min"}).first()[0] >= 2


def test_loaded_by_matches_first_covering_run(spark):
    import datetime as dt

    from tidemark.jobs.counts import loaded_by

    d = dt.datetime
    # Made-up run log: the third run's mark is lower than the second's, so it loads nothing.
    runs = [(d(2024, 1, 1, 2), d(2023, 12, 31)), (d(2024, 1, 5, 2), d(2024, 1, 4, 12)),
            (d(2024, 1, 6, 2), d(2024, 1, 3)), (d(2024, 2, 1, 2), d(2024, 1, 31, 23, 59))]
    created = [d(2023, 6, 1), d(2023, 12, 31), d(2024, 1, 1), d(2024, 1, 4, 12), d(2024, 1, 4, 13),
               d(2024, 1, 20), d(2024, 1, 31, 23, 59), d(2024, 2, 2)]
    rows = spark.createDataFrame([(i, c.isoformat(sep=" ")) for i, c in enumerate(created)], "id int, c string") \
        .selectExpr("id", "CAST(c AS TIMESTAMP_NTZ) AS created_at")
    got = {r.id: r.loaded_run for r in loaded_by(spark, rows, "created_at", runs).collect()}
    want = {}
    for i, c in enumerate(created):
        covering = [stamp for stamp, mark in runs if mark >= c]
        if covering:
            want[i] = min(covering)
    assert got == want
