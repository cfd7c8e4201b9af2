"""Test shared directory resolution and the CLI."""

from types import SimpleNamespace

import pytest

from laytime import cli, session


def make_stub_session(
    master, checkpoint_dir, warehouse="file:/warehouse", outputs=None
):
    """Build a minimal SparkSession stub for resolving the shared directory."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    conf = {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.warehouse.dir": warehouse,
        session.OUTPUT_ROOT_KEY: outputs,
    }
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_uses_configured_checkpoint_dir():
    assert session.new_scratch_path(
        make_stub_session("yarn", "hdfs:///shared/"), "job"
    ).startswith("hdfs:///shared/job-")


@pytest.mark.parametrize(
    "settings, root",
    [
        (
            {"outputs": "hdfs:///kept/", "warehouse": "hdfs:///warehouse"},
            "hdfs:///kept",
        ),
        ({"warehouse": "hdfs:///warehouse"}, "hdfs:///warehouse/laytime"),
        ({}, "hdfs:///shared/outputs"),
    ],
)
def test_default_output_path_is_separate_from_intermediate_tables(settings, root):
    assert session.new_output_path(
        make_stub_session("yarn", "hdfs:///shared", **settings), "job"
    ).startswith(f"{root}/job-")


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    local_session = make_stub_session("local[2]", None)
    assert session.get_shared_dir(local_session) == session.get_shared_dir(
        local_session
    )
    assert not session.new_output_path(local_session, "job").startswith(
        session.get_shared_dir(local_session)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_stub_session("yarn", None))


def test_cli_lists_all_jobs_and_rejects_unsupported_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
    with pytest.raises(SystemExit):
        cli.main(["class_balance", "tables", "--model-dir", "model"])
    assert "unrecognized arguments" in capsys.readouterr().err
