"""Tests for the startup order of multiple streaming jobs."""

from types import SimpleNamespace

from tallyhall.streaming import runner


def test_job_starts_only_after_previous_job_initializes_sources(monkeypatch):
    first_query = SimpleNamespace(
        isActive=True, status={"message": "Initializing sources"}, stop=lambda: None
    )
    monkeypatch.setattr(
        runner,
        "time",
        SimpleNamespace(sleep=lambda _: first_query.status.update(message="Waiting")),
    )
    observed_statuses = []
    runner.start_all(
        lambda: [first_query],
        lambda: observed_statuses.append(first_query.status["message"]) or [],
    )
    assert observed_statuses == ["Waiting"]
