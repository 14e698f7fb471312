from __future__ import annotations

from contextlib import ExitStack

from strongroom.llm.frames import passes

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_overlapping_operators_restore_session_config(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP_KEY, "false")
    with ExitStack() as stack, passes(session):
        stack.enter_context(passes(session))
        assert session.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert session.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
