"""Where jobs write: the configured folder, the checkpoint folder, or a local scratch folder."""

from __future__ import annotations

import os

from leasetally import session


def test_configured_output_dir_wins(spark, fresh_output):
    assert session.output_root(spark) == fresh_output


def test_local_session_without_settings_gets_one_folder(spark, monkeypatch):
    previous = spark.conf.get(session.OUTPUT_DIR_CONF)
    monkeypatch.setattr(session, "checkpoint_dir", lambda _: None)
    spark.conf.unset(session.OUTPUT_DIR_CONF)
    try:
        first = session.output_root(spark)
        assert os.path.isdir(first)
        assert session.output_root(spark) == first
    finally:
        spark.conf.set(session.OUTPUT_DIR_CONF, previous)
