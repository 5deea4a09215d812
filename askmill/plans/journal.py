"""Durable run journal that checkpoints the completed steps of a refresh."""

import json
from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from askmill.sources.schemas import YEARS
from askmill.sources.warehouse import Warehouse

_PARAMETERS_FILE = "parameters.json"
_FINISHED, _HELD = "finished", "held"
_STEP_SUFFIX = ".done"


class RunJournal:
    """Tracks the progress of one run with marker files in ``<root>/runs/<number>/``."""

    def __init__(self, warehouse: Warehouse, run_number: int):
        self._files = warehouse.files
        self.folder = f"{warehouse.root}/runs/{run_number:06d}"
        self.parameters = self._files.read_json(self._path(_PARAMETERS_FILE))

    @classmethod
    def open(
        cls, warehouse: Warehouse, years: Sequence[int], run_date: date, inputs: Mapping
    ) -> "RunJournal":
        """Resume the latest run if it was interrupted and had the same years, run date and ``inputs``.

        Otherwise start a new run: reusing completed steps would mix two sets of sources, or an intervening
        run may have overwritten their tables. A blocked run is never resumed, so its sources are re-exported.
        """
        parameters = {
            "run_date": run_date.isoformat(),
            "years": list(years),
            "inputs": dict(inputs),
        }
        latest_run = cls(warehouse, _get_latest_run_number(warehouse))
        if (
            latest_run.parameters == parameters
            and not latest_run.is_finished
            and not latest_run.is_held
        ):
            return latest_run
        return cls._begin(warehouse, parameters)

    @classmethod
    def start(
        cls, warehouse: Warehouse, years: Sequence[int], run_date: date
    ) -> "RunJournal":
        """Start a non-resumable run. The next run derives any remaining work from table versions."""
        return cls._begin(
            warehouse, {"run_date": run_date.isoformat(), "years": list(years)}
        )

    @classmethod
    def record(
        cls, warehouse: Warehouse, years: Sequence[int], run_date: date
    ) -> "RunJournal":
        """Record the years and date of a run with no resumable steps, marking it finished in the same write."""
        return cls._begin(
            warehouse,
            {"run_date": run_date.isoformat(), "years": list(years), _FINISHED: True},
        )

    @classmethod
    def _begin(cls, warehouse: Warehouse, parameters: dict) -> "RunJournal":
        run = cls(warehouse, _get_latest_run_number(warehouse) + 1)
        run._files.write_text(run._path(_PARAMETERS_FILE), json.dumps(parameters))
        run.parameters = parameters
        return run

    @property
    def run_date(self) -> date:
        return date.fromisoformat(self.parameters["run_date"])

    @property
    def is_finished(self) -> bool:
        return _FINISHED in self.parameters or self._has(_FINISHED)

    @property
    def is_held(self) -> bool:
        return self._has(_HELD)

    def is_done(self, step: str) -> bool:
        return self._has(step + _STEP_SUFFIX)

    def mark_done(self, step: str) -> None:
        self._files.write_text(self._path(step + _STEP_SUFFIX))

    def finish(self) -> None:
        self._files.write_text(self._path(_FINISHED))

    def hold(self) -> None:
        """Mark a run as blocked before it has loaded anything. The previous run becomes current again."""
        self._files.write_text(self._path(_HELD))

    def _has(self, filename: str) -> bool:
        return self._files.exists(self._path(filename))

    def _path(self, filename: str) -> str:
        return f"{self.folder}/{filename}"


def get_latest_years(warehouse: Warehouse) -> range:
    """Return the year range loaded by the latest run, or the default range if there are no runs."""
    years = next(
        (run.parameters["years"] for run in _iter_loading_runs(warehouse)), YEARS
    )
    return range(years[0], years[-1] + 1)


def get_latest_run_date(warehouse: Warehouse) -> date | None:
    """Return the run date of the latest run, or None if there are no runs."""
    return next((run.run_date for run in _iter_loading_runs(warehouse)), None)


def require_finished_run(warehouse: Warehouse) -> tuple[list[int], date]:
    """Return the years and run date of the latest run, raising ``ValueError`` if it is missing or unfinished."""
    run = next(_iter_loading_runs(warehouse), None)
    if run is None or not run.is_finished:
        raise ValueError(f"Finish a refresh of {warehouse.root} first.")
    return run.parameters["years"], run.run_date


def last_attempt_finished(warehouse: Warehouse) -> bool:
    """Return whether the latest run exists and was neither interrupted nor blocked."""
    return next(
        (run.is_finished and not run.is_held for run in _iter_runs(warehouse)), False
    )


def get_blocked_run_dates(warehouse: Warehouse) -> set[date]:
    """Return the run dates whose latest attempt was blocked. Data landed under those dates is unreliable."""
    latest_attempts = {
        run.run_date: run for run in reversed(list(_iter_runs(warehouse)))
    }
    return {run_date for run_date, run in latest_attempts.items() if run.is_held}


def _iter_runs(warehouse: Warehouse) -> Iterator[RunJournal]:
    """Iterate over runs, newest first, skipping any that were interrupted while writing their parameters."""
    runs = (
        RunJournal(warehouse, run_number)
        for run_number in range(_get_latest_run_number(warehouse), 0, -1)
    )
    return (run for run in runs if run.parameters)


def _iter_loading_runs(warehouse: Warehouse) -> Iterator[RunJournal]:
    """Iterate over the runs that were not blocked and so may have loaded tables."""
    return (run for run in _iter_runs(warehouse) if not run.is_held)


def _get_latest_run_number(warehouse: Warehouse) -> int:
    names = warehouse.files.names(f"{warehouse.root}/runs")
    return max((int(name) for name in names if name.isdigit()), default=0)
