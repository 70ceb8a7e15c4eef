import pytest

from skyledger.sources.filesystem import Location


@pytest.fixture
def despite_crashes(monkeypatch):
    """Return a runner that injects a crash immediately before and after each commit.

    The runner retries an action until it succeeds and returns the number of crashes.
    """
    original_publish = Location.publish
    attempted_commits = set()

    def publish_with_crash(location, name, text):
        if (location.uri, name) in attempted_commits:
            original_publish(location, name, text)
        attempted_commits.add((location.uri, name))
        raise RuntimeError("simulated crash")

    def run_with_retries(action) -> int:
        with monkeypatch.context() as patcher:
            patcher.setattr(Location, "publish", publish_with_crash)
            for crash_count in range(30):
                try:
                    action()
                    return crash_count
                except Exception as error:
                    if "simulated crash" not in str(error):
                        raise
        raise AssertionError("the job keeps writing the same work again")

    return run_with_retries
