"""Registry of built-in jobs, keyed by name."""

import inspect

from fleetlake.plans import (
    devices,
    environment,
    fleet,
    incidents,
    ingest,
    learning,
    live,
    movement,
    quality,
    traffic,
)

JOB_MODULES = (
    ingest,
    quality,
    devices,
    movement,
    fleet,
    traffic,
    environment,
    incidents,
    live,
    learning,
)

# Every public function defined in a job module is registered as a job.
JOBS = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
