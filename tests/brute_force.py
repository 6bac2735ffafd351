"""Single-machine reference implementations used to verify the library's results."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Hashable, Iterable, Mapping

import numpy as np
import pandas as pd

from tests.compare import run_sql

_RATING_LINE = re.compile(
    r" *([0-9]{1,18}) *:: *([0-9]{1,18}) *:: *(-?[0-9]{1,9}(?:\.[0-9]+)?) *:: *(-?[0-9]{1,10}) *"
)


def run_sql_to_pandas(statement: str, data_dir: str) -> pd.DataFrame:
    """Run a statement in DuckDB and return the result as a pandas DataFrame."""
    return run_sql(statement, data_dir).to_pandas()


def rmse(errors: Iterable[float]) -> float:
    """Return the root mean squared error."""
    return float(np.sqrt(np.mean(np.square(errors))))


def read_member_lines(content: bytes | None, member: str) -> list[str] | None:
    """Return a member's lines, an empty list if it is missing, or None if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        members = {name: archive.read(name) for name in archive.namelist()}
    except zipfile.BadZipFile:
        return None
    return [
        line.decode(errors="replace") for line in members.get(member, b"").splitlines()
    ]


def parse_rating(line: str) -> tuple | None:
    """Parse a line into (user_id, movie_id, rating, ts), or return None if it is malformed."""
    fields = _RATING_LINE.fullmatch(line)
    return fields and (int(fields[1]), int(fields[2]), float(fields[3]), int(fields[4]))


def parse_movie(line: str) -> tuple | None:
    """Parse a line into (movie_id, title, genres), or return None if it is malformed."""
    movie_id, title, genres = [*line.split("::", 2), "", ""][:3]
    return (
        (int(movie_id), title, genres)
        if re.fullmatch(" *[0-9]{1,18} *", movie_id)
        else None
    )


def left_join_lines(
    rating_lines: Iterable[str], movie_lines: Iterable[str]
) -> list[tuple]:
    """Left join valid rating lines to valid movie lines on movie_id."""
    movies_by_id: dict[int, list[tuple]] = {}
    for movie_id, *fields in filter(None, map(parse_movie, movie_lines)):
        movies_by_id.setdefault(movie_id, []).append(tuple(fields))
    ratings = filter(None, map(parse_rating, rating_lines))
    return [
        row + fields
        for row in ratings
        for fields in movies_by_id.get(row[1], [(None, None)])
    ]


def expected_ledger(
    archives: Mapping[Hashable, bytes | None], member: str
) -> list[tuple]:
    """Return (name, status, valid line count, invalid line count) per archive, in arrival order."""
    ledger, seen = [], set()
    for name, content in archives.items():
        lines = read_member_lines(content, member)
        if lines is None or content in seen:
            ledger.append((name, "damaged" if lines is None else "duplicate", 0, 0))
        else:
            n_valid = sum(parse_rating(line) is not None for line in lines)
            ledger.append((name, "loaded", n_valid, len(lines) - n_valid))
        seen.add(content)
    return ledger


def connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node: dict[Hashable, set] = {}
    for edge in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )
