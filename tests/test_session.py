from skein.session import (MAX_SHUFFLE_PARTITIONS, TARGET_PARTITION_BYTES, folder_bytes,
                           new_job_dir, shared_dir, size_for_input, sized_conf)


def test_sized_conf_scales_with_input():
    small = sized_conf(10 * 1024 ** 2, 8)
    mid = sized_conf(1024 ** 4, 8)
    big = sized_conf(100 * 1024 ** 4, 8000)
    huge_cluster = sized_conf(100 * 1024 ** 4, 40_000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(mid["spark.sql.shuffle.partitions"]) == 1024 ** 4 // TARGET_PARTITION_BYTES
    assert int(big["spark.sql.shuffle.partitions"]) == MAX_SHUFFLE_PARTITIONS
    assert int(huge_cluster["spark.sql.shuffle.partitions"]) == 80_000
    assert big["spark.sql.files.maxPartitionBytes"] == str(TARGET_PARTITION_BYTES)


def test_size_for_input_reads_folder_size(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        conf = size_for_input(spark, small, total_cores=3)
        assert folder_bytes(spark, small) > 0
        assert conf["spark.sql.shuffle.partitions"] == "6"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "6"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_job_dirs_live_under_the_shared_folder(spark):
    a, b = new_job_dir(spark, "x"), new_job_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark))
