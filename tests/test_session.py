from tests.support import settings
from tidemill.session import get_shuffle_partitions

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_shuffle_partitions_use_configured_value(spark):
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "3000"}):
        assert get_shuffle_partitions(spark) == 3000


def test_shuffle_partitions_fall_back_to_default_parallelism(spark):
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "8"}):
        spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
        assert get_shuffle_partitions(spark) == spark.sparkContext.defaultParallelism
