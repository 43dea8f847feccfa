"""Where jobs keep their tables."""

from tejado import session


def test_stable_folders_are_keyed_by_input(spark):
    a = session.stable_dir(spark, "job", "/data/a")
    assert a == session.stable_dir(spark, "job", "/data/a/")
    assert a != session.stable_dir(spark, "job", "/data/b")
    assert a.startswith(session.work_dir(spark))


def test_run_folders_are_fresh(spark):
    assert session.run_dir(spark, "job") != session.run_dir(spark, "job")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_published_versions_replace_each_other_and_stay_readable(spark, tmp_path):
    from tejado.plans import output

    root = str(tmp_path / "table")
    theirs = spark.range(1)
    theirs.write.parquet(output.version_path(root, 1))  # as if another process had written it
    results = [output.publish(spark.range(n), root) for n in range(2, 5 + output.KEPT_VERSIONS)]
    assert output.read_published(spark, root).count() == 4 + output.KEPT_VERSIONS
    assert [r.count() for r in results[-output.KEPT_VERSIONS:]] == list(range(5, 5 + output.KEPT_VERSIONS))
    assert len(output.versions(spark, root)) == output.KEPT_VERSIONS + 1 and output.versions(spark, root)[0] == 1
