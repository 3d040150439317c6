"""Session helpers: lineage cutting with and without a checkpoint folder."""

from types import SimpleNamespace

from panelkit.session import DEFAULT_CONF, build_session, materialize


class _Frame:
    """Stands in for a DataFrame, recording which way it was materialised."""

    def __init__(self, checkpoint_dir):
        context = SimpleNamespace(getCheckpointDir=lambda: checkpoint_dir)
        self.sparkSession = SimpleNamespace(sparkContext=context)
        self.calls = []

    def checkpoint(self, eager):
        self.calls.append(("checkpoint", eager))
        return self

    def persist(self, level):
        self.calls.append(("persist", level.useDisk))
        return self


def test_checkpoint_when_a_folder_is_set():
    frame = _Frame("file:/shared/checkpoints")
    assert materialize(frame).calls == [("checkpoint", True)]


def test_persist_with_disk_without_a_folder():
    frame = _Frame(None)
    assert materialize(frame).calls == [("persist", True)]


def test_build_session_applies_defaults(spark):
    session = build_session()
    assert session.conf.get("spark.sql.adaptive.enabled") == DEFAULT_CONF["spark.sql.adaptive.enabled"]
    assert materialize(session.range(5)).count() == 5
