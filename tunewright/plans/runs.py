"""Step-level checkpointing for resumable pipelines."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tunewright.sources.catalog import Catalog
from tunewright.sources.outputs import Output

PARAMETERS_FILE = "_parameters.json"


class Run:
    """A resumable run that persists each step as a named dataset in its output directory.

    Datasets are published atomically, so the directory is a durable record of completed steps.
    The run's parameters are also stored there, and resuming with different ones raises an error.
    """

    def __init__(self, out: Output, **parameters: object):
        self.out = out
        params_json = json.dumps(parameters, default=str, sort_keys=True, indent=2)
        if not out.folder.exists(PARAMETERS_FILE):
            if self.finished_steps():
                raise FileExistsError(
                    f"{out.folder.root} holds the output of another job"
                )
            out.publish_text(PARAMETERS_FILE, params_json)
        elif (saved_json := out.folder.read_text(PARAMETERS_FILE)) != params_json:
            raise ValueError(
                f"{out.folder.root} belongs to a run with other parameters: {saved_json}"
            )

    @classmethod
    def over(cls, catalog: Catalog, out_dir: str | None, **parameters: object) -> "Run":
        """Create a run that reads ``catalog`` and whose output overlays it for downstream jobs."""
        run = cls(Output(catalog.spark, out_dir), input=catalog.folder, **parameters)
        catalog.output(run.out.folder.root)
        return run

    def step(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return a step's persisted result, calling ``build`` only if it does not exist yet."""
        if self.out.folder.exists(name):
            return self.out.read([name])
        return self.out.write(name, build(), partition_by)

    def finished_steps(self) -> list[str]:
        """Return the names of completed steps, which are skipped on resume."""
        return [
            name for name in self.out.folder.children("") if not name.startswith("_")
        ]
