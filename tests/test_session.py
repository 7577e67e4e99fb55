from types import SimpleNamespace

import pytest

from lakeloom.session import ensure_checkpoint_dir


def _session(master: str, folder: str | None = None) -> SimpleNamespace:
    settings = {} if folder is None else {"spark.checkpoint.dir": folder}
    conf = SimpleNamespace(get=settings.get, set=settings.__setitem__)
    context = SimpleNamespace(master=master, _conf=conf, setCheckpointDir=lambda path: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(_session("spark://host:7077"))
    assert ensure_checkpoint_dir(_session("spark://host:7077", "/shared/")) == "/shared"


def test_a_single_machine_falls_back_to_a_temporary_folder():
    assert "lakeloom-ckpt-" in ensure_checkpoint_dir(_session("local[2]"))
