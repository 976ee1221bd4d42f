"""Tables that grow by one part per batch and are merged now and then.

A part is a folder named after the batches it covers.  It is written aside and put in
place in one step, so a stopped run leaves a part either complete or missing, and a
repeated batch replaces its own part.  A merged part covers those it was made of, which
readers then pass over.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from clickvault.session import FileSystem

_PART = re.compile(r"batches_(\d+)_(\d+)")


class Parts:
    """The parts of one table under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path, self._fs = path.rstrip("/"), FileSystem(spark)

    def covering(self, until: int) -> list[tuple[int, int]]:
        """First and last batch of the parts that together cover the batches up to ``until``."""
        named = filter(None, map(_PART.fullmatch, self._fs.list_dirs(self.path)))
        found = sorted(((int(m[1]), int(m[2])) for m in named), key=lambda p: (p[0], -p[1]))
        chosen, reached = [], -1
        for first, last in found:
            if reached < first and last <= until:
                chosen.append((first, last))
                reached = last
        return chosen

    def folder(self, part: tuple[int, int]) -> str:
        return "{}/batches_{}_{}".format(self.path, *part)

    def put(self, first: int, last: int, write: Callable[[str], None]) -> None:
        """Make the part of batches ``first`` to ``last``: ``write`` fills the folder it is given."""
        staging = f"{self.path}/_staging/{uuid.uuid4().hex}"
        write(staging)
        self._fs.swap(staging, self.folder((first, last)), f"{self.path}/_staging/replaced-{uuid.uuid4().hex}")
