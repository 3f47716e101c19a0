"""A small, versioned JSON record. Each update writes a new numbered file."""

import json
from copy import copy

from tallywatch.sources.locations import Location


class VersionedRecord:
    """A record stored in a directory as versions ``0000000001.json``, ``0000000002.json``, etc.

    Attributes:
        version: the latest version number, or 0 if nothing has been written.
        value: the content of that version, or ``None`` if nothing has been written.
    """

    def __init__(self, directory: Location) -> None:
        self._folder = directory
        stems = [name.removesuffix(".json") for name in directory.names()]
        self.version = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        self.value = self.at(self.version) if self.version else None

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:010d}.json"

    def at(self, version: int) -> dict:
        """Read the content of the given version."""
        return json.loads(self._file(version).read_text())

    def reread(self) -> "VersionedRecord":
        """Return a copy of the record at its latest version, without listing the directory."""
        record = copy(self)
        while self._file(record.version + 1).exists():
            record.version += 1
        if record.version > self.version:
            record.value = self.at(record.version)
        return record

    def rewound(self, version: int) -> "VersionedRecord":
        """Return a copy of the record as of an earlier version."""
        record = copy(self)
        record.version, record.value = version, self.at(version)
        return record

    def required(self) -> dict:
        """Return the current value, raising ``FileNotFoundError`` if there is none."""
        if self.value is None:
            raise FileNotFoundError(f"nothing has been saved in {self._folder.path}")
        return self.value

    def update(self, value: dict) -> None:
        """Write the next version. Fails if a concurrent writer has already created it."""
        self._file(self.version + 1).publish_text(json.dumps(value, indent=1))
        self.version += 1
        self.value = value
