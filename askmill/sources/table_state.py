"""Table state metadata: which files are active, and the version at which each partition last changed."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition values: the first day of a month or year, or None for rows with a null timestamp.
Periods = Collection[date | None]


@dataclass(frozen=True)
class TableState:
    """Every write increments ``version``. ``notes`` holds writer-defined metadata, committed with the data."""

    version: int
    folder: str
    schema: dict
    written_in: int
    notes: dict
    rewritten_in: dict[str, int] = field(default_factory=dict)
    second_copies: list[str] = field(default_factory=list)

    @classmethod
    def replacing(
        cls, previous: "TableState | None", schema: dict, notes: Mapping[str, object]
    ) -> "TableState":
        """Return the state after a full overwrite, which writes to the inactive directory."""
        version = previous.version + 1 if previous else 1
        return cls(
            version,
            "b" if previous and previous.folder == "a" else "a",
            schema,
            version,
            dict(notes),
        )

    def rewriting(self, periods: Periods, notes: Mapping[str, object]) -> "TableState":
        """Return the state after overwriting the given partitions, each written to its inactive copy."""
        partition_names = set(map(period_name, periods))
        version = self.version + 1
        return replace(
            self,
            version=version,
            notes={**self.notes, **notes},
            rewritten_in=self.rewritten_in | dict.fromkeys(partition_names, version),
            second_copies=sorted(partition_names ^ set(self.second_copies)),
        )

    def periods_changed_since(self, version: int) -> set[date | None] | None:
        """Return the partitions overwritten after ``version``, or None if there has been a full overwrite since."""
        if version < self.written_in:
            return None
        changed = (
            name
            for name, partition_version in self.rewritten_in.items()
            if partition_version > version
        )
        return {
            None if name == NULL_PARTITION else date.fromisoformat(name)
            for name in changed
        }


def period_name(period: date | None) -> str:
    return period.isoformat() if period else NULL_PARTITION
