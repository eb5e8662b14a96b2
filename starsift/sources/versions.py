"""Manage a table's numbered version directories and resolve which versions are visible to readers."""

from collections.abc import Callable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import SparkSession

from starsift.sources.files import Location

VERSION = "version"
FINISHED_MARKER = "_FINISHED"
WHOLE, ADDED, FOLDED = "whole", "added", "folded"

_CLAIMS_FOLDER = "_claims"


class _VersionListing(NamedTuple):
    finished: tuple[str, ...]
    current: tuple[str, ...]

    @property
    def next_number(self) -> int:
        return _parse_version_number(self.finished[-1]) + 1 if self.finished else 1


class TableVersions:
    """Tracks the versions in a table directory, each named `version=<number>-<mode>[-<label>]`.

    Every write first reserves its version number with an empty claim file. The cached listing stays valid until the
    next number is reserved, so a long-running job lists the directory once and then does one existence check per read.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self._spark, self._folder = spark, table_dir
        self._known: _VersionListing | None = None

    def current(self) -> tuple[str | None, list[str]]:
        """Return the latest full version (or None) and the active incremental versions that follow it."""
        versions = list(self._listing().current)
        return (
            (versions[0], versions[1:])
            if versions and get_write_mode(versions[0]) == WHOLE
            else (None, versions)
        )

    def labelled(self, label: str) -> list[str]:
        """Return the committed versions with the given label, including superseded ones."""
        committed = self._listing().finished if label else ()
        return [
            version
            for version in committed
            if version.endswith(label) and version.split("-", 2)[2:] == [label]
        ]

    def add(self, mode: str, label: str, write: Callable[[str], None]) -> str:
        """Call `write` with a new version directory, and commit the version only after the write succeeds."""
        previous = self._listing()
        version = self._claim(previous.next_number, mode, label)
        write(f"{self._folder}/{version}")
        self._at(f"{version}/{FINISHED_MARKER}").touch()
        self._known = _VersionListing(
            (*previous.finished, version), _current([*previous.current, version])
        )
        return version

    def _at(self, relative_path: str) -> Location:
        return Location(self._spark, f"{self._folder}/{relative_path}")

    def _listing(self) -> _VersionListing:
        cached = self._known
        if (
            cached is None
            or self._at(f"{_CLAIMS_FOLDER}/{cached.next_number}").exists()
        ):
            committed = Location(self._spark, self._folder).children(
                holding=FINISHED_MARKER
            )
            cached = self._known = _VersionListing(
                tuple(committed), _current(committed)
            )
        return cached

    def _claim(self, first_number: int, mode: str, label: str) -> str:
        """Reserve the next available version and return its name, skipping numbers taken by uncommitted writes."""
        for number in count(first_number):
            claim_file = self._at(f"{_CLAIMS_FOLDER}/{number}")
            version = "-".join(filter(None, [f"{VERSION}={number:09d}", mode, label]))
            if not claim_file.exists():
                claim_file.touch()
                if not self._at(version).exists():
                    return version


def get_write_mode(version: str) -> str:
    """Return a version's write mode: `WHOLE`, `ADDED`, or `FOLDED` followed by a compaction level."""
    return version.split("-")[1]


def get_compaction_level(version: str) -> int:
    """Return how many times the rows of an incremental version have been compacted."""
    return (
        0
        if get_write_mode(version) == ADDED
        else int(get_write_mode(version).removeprefix(FOLDED))
    )


def _parse_version_number(version: str) -> int:
    return int(version.split("-")[0].removeprefix(f"{VERSION}="))


def _current(committed: Sequence[str]) -> tuple[str, ...]:
    """Return the active versions.

    A full version supersedes all earlier versions, and a compacted version supersedes earlier ones at lower levels.
    """
    active: list[str] = []
    for version in reversed(committed):
        if get_write_mode(version) == WHOLE:
            return (version, *active)
        if not active or get_compaction_level(version) >= get_compaction_level(
            active[0]
        ):
            active.insert(0, version)
    return tuple(active)
