"""Test materializing DataFrames from multiple threads that share a session."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

from starweigh.llm import frames

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
TIMEOUT_SECONDS = 30


def test_concurrent_stores_restore_session_config(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP_KEY, "false")
    dfs = [session.range(1), session.range(2)]
    started, can_finish = ({df: Event() for df in dfs} for _ in range(2))

    def blocking_materialize(df):
        started[df].set()
        can_finish[df].wait(TIMEOUT_SECONDS)
        return session.conf.get(SHUFFLE_CLEANUP_KEY)

    monkeypatch.setattr(frames, "materialize", blocking_materialize)
    with ThreadPoolExecutor() as pool:
        futures = {}
        for df in dfs:
            futures[df] = pool.submit(frames.store, df)
            assert started[df].wait(TIMEOUT_SECONDS)
        for df in dfs:
            can_finish[df].set()
            assert futures[df].result() == "true"
    assert session.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
