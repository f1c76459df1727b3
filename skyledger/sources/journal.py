"""Progress markers that track started and completed steps so a job can resume after a restart."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from skyledger.sources import filesystem


@dataclass(frozen=True)
class Journal:
    """Tracks each step in a small JSON file, created under ``open/`` and moved to ``done/``."""

    spark: SparkSession
    path: str

    def open_steps(self) -> list[str]:
        """Return the steps that started but have not completed."""
        return filesystem.list_child_names(self.spark, f"{self.path}/open")

    def done_steps(self) -> list[str]:
        """Return the completed steps, sorted by name."""
        return filesystem.list_child_names(self.spark, f"{self.path}/done")

    def is_done(self, step: str) -> bool:
        """Return whether the step has completed."""
        return filesystem.exists(self.spark, f"{self.path}/done/{step}")

    def begin(self, step: str, **metadata: Any) -> None:
        """Record what a step is about to do, before it changes anything."""
        filesystem.create_text_file(
            self.spark, f"{self.path}/open/{step}", json.dumps(metadata)
        )

    def finish(self, step: str) -> None:
        """Mark an open step as complete."""
        filesystem.move(
            self.spark, f"{self.path}/open/{step}", f"{self.path}/done/{step}"
        )

    def once(self, step: str, action: Callable[[], Any]) -> Any:
        """Run an idempotent ``action`` unless the step is complete; return its recorded result."""
        if not self.is_done(step):
            record = json.dumps({"result": action()})
            filesystem.create_text_file(self.spark, f"{self.path}/done/{step}", record)
        return self.facts(step)["result"]

    def facts(self, step: str) -> dict[str, Any]:
        """Return the metadata recorded for the step."""
        state = "done" if self.is_done(step) else "open"
        return json.loads(
            filesystem.read_text(self.spark, f"{self.path}/{state}/{step}")
        )
