"""Tests that ALS training keeps only the current step's intermediate data on disk."""

from marquee.operators.als import TrainingSet, fit_als
from marquee.plans.collaborative import als_factors
from tests.compare import assert_rows
from tests.disk import assert_shuffles_released, list_shuffle_files


def make_sample_ratings(spark):
    return spark.range(600).selectExpr(
        "id % 61 as uid", "id % 17 as mid", "id % 5 + 1d as score"
    )


def test_disk_usage_does_not_grow_with_iterations(spark, settings, tmp_path):
    initial_shuffle_files = list_shuffle_files(spark)

    def count_tables_after_fit(iterations: int) -> int:
        checkpoint_dir = tmp_path / str(iterations)
        settings({"spark.checkpoint.dir": checkpoint_dir.as_uri()})
        fit_als(make_sample_ratings(spark), n_factors=3, iterations=iterations)
        return len(list(checkpoint_dir.rglob("step-*")))

    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    assert 0 < count_tables_after_fit(1) == count_tables_after_fit(3)
    assert_shuffles_released(spark, initial_shuffle_files)


def test_multi_wave_training_matches_single_wave(spark):
    ratings_df = make_sample_ratings(spark)
    parallelism = spark.sparkContext.defaultParallelism
    multi_wave_set = TrainingSet(ratings_df, block_pairs=max(200 // parallelism, 1))
    assert multi_wave_set._n_waves > 1
    expected = fit_als(ratings_df, n_factors=3, iterations=1).movies.collect()
    assert_rows(multi_wave_set.fit(3, iterations=1).movies, expected, tolerance=1e-5)


def test_fit_retains_only_user_and_movie_factor_tables(spark, scratch_tables):
    model = fit_als(make_sample_ratings(spark), n_factors=3, iterations=1)
    assert len(scratch_tables()) == 2
    assert [factors_df.count() for factors_df in model] == [61, 17]


def test_publishing_model_leaves_no_scratch_tables(spark, scratch_tables, tmp_path):
    make_sample_ratings(spark).selectExpr("*", "0L as ts").write.parquet(
        f"{tmp_path}/ratings.parquet"
    )
    factors_df = als_factors(spark, str(tmp_path))
    assert not scratch_tables()
    assert factors_df.where("size(features) = 200").count() == 61 + 17
