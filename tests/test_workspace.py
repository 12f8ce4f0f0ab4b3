from frostguard.workspace import job_dir, shared_dir


def test_job_folders_live_under_the_shared_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    root = shared_dir(spark)
    if configured:
        assert root == configured.rstrip("/")
    else:
        assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = job_dir(spark, "demo"), job_dir(spark, "demo")
    assert a != b and a.startswith(f"{root}/frostguard/demo/") and b.startswith(f"{root}/frostguard/demo/")
