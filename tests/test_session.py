"""Durable outputs live under the session's shared checkpoint folder."""

from panelkit.session import default_output, shared_dir


def test_outputs_live_under_the_checkpoint_folder(spark):
    root = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir")
    assert root.rstrip("/").endswith(configured.rstrip("/").split(":")[-1].rstrip("/"))
    a = default_output(spark, "report", "/tables/one")
    b = default_output(spark, "report", "/tables/two")
    assert a.startswith(root) and b.startswith(root)
    assert a != b
    assert a == default_output(spark, "report", "/tables/one/")


def test_foreign_folders_are_never_replaced(spark, data_root, scratch):
    import os

    import pytest

    from panelkit.plans import world

    foreign = f"{scratch}/someone_elses"
    os.makedirs(foreign)
    with open(f"{foreign}/keep.txt", "w") as f:
        f.write("not ours\n")
    with pytest.raises(FileExistsError):
        world.recovery_world(spark, f"{data_root}/sf0.001", output_dir=foreign)
    assert os.listdir(foreign) == ["keep.txt"]
    ours = f"{scratch}/ours"
    first = world.recovery_world(spark, f"{data_root}/sf0.001", output_dir=ours).count()
    assert world.recovery_world(spark, f"{data_root}/sf0.001", output_dir=ours).count() == first


def test_empty_folders_are_accepted(spark, data_root, scratch):
    import os

    from panelkit.plans import world

    os.makedirs(f"{scratch}/empty")
    assert world.recovery_world(spark, f"{data_root}/sf0.001", output_dir=f"{scratch}/empty").count() > 0
