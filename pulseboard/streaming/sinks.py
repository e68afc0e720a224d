"""Starting and holding streams."""

from dataclasses import dataclass


def start(writer, trigger: dict | None):
    """Starts a stream writer with ``trigger`` (default: process what is there, then stop)."""
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger).start()


@dataclass
class StreamRun:
    """The streaming queries behind one job."""

    queries: list

    def await_termination(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()
