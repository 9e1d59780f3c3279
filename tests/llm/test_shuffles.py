import pytest

from chargehouse.llm.shuffles import releasing_shuffles

SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_dataframe_can_be_recomputed_after_shuffle_cleanup(spark, tmp_path):
    counts_df = spark.range(100).selectExpr("id % 10 AS key").groupBy("key").count()
    with releasing_shuffles(spark):
        counts_df.write.parquet(str(tmp_path / "counts"))
    assert sorted(counts_df.collect()) == [(key, 10) for key in range(10)]


def test_restores_session_config_after_exception(spark):
    with pytest.raises(RuntimeError), releasing_shuffles(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY) == "true"
        raise RuntimeError
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY) == "false"
