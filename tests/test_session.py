"""The size of tasks that the library asks for."""

from encore.session import TASK_BYTES
from encore.sources.tables import Store
from tests.conftest import data_dir

OPTION = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_tasks_stay_small_unless_the_session_says_otherwise(spark):
    spark.conf.unset(OPTION)
    Store(spark, data_dir())
    assert spark.conf.get(OPTION) == TASK_BYTES
    spark.conf.set(OPTION, "5m")
    Store(spark, data_dir())
    assert spark.conf.get(OPTION) == "5m"
    spark.conf.unset(OPTION)


def test_files_are_read_in_small_tasks_and_shuffles_start_with_many(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum")
    for name in names:
        spark.conf.unset(name)
    Store(spark, data_dir())
    assert [spark.conf.get(name) for name in names] == [TASK_BYTES, "1000"]
    spark.conf.set(names[0], "5m")
    Store(spark, data_dir())
    assert spark.conf.get(names[0]) == "5m"
    spark.conf.unset(names[0])


def test_joins_split_partitions_above_the_size_of_a_task(spark):
    name = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    spark.conf.unset(name)
    Store(spark, data_dir())
    assert spark.conf.get(name) == TASK_BYTES
