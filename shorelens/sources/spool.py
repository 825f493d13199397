"""Spool folders for ingesting the cameras' CSV files."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SpoolFolders:
    """The folders for incoming, processed and failed files. All three must be on the same file system."""

    input: str
    finished: str
    error: str

    @classmethod
    def under(cls, root: str) -> "SpoolFolders":
        return cls(f"{root}/input", f"{root}/finished", f"{root}/error")
