"""SQL over the registered model views sees the same rows as the DataFrame functions."""

from tripmart import runs


def test_view_counts_match_the_models(spark, sf_tiny):
    counts = {r.view_name: r.row_count for r in runs.layer_views(spark, sf_tiny).collect()}
    for name, count in counts.items():
        assert count == getattr(runs, name)(spark, sf_tiny).count(), name
    assert spark.sql("SELECT count(*) FROM filtered_trips WHERE fare_amount <= 0").first()[0] == 0
