"""Lines and archives from the edge-case dataset, for use as ingestion input files."""

from pathlib import Path

from tests.brute_force import read_member_lines
from tests.sites import edge_case_tables

TABLES = edge_case_tables()
RATING_LINES = [line for *_, line in TABLES["rating_lines"]]
MOVIE_LINES = [line for _, line in TABLES["movie_lines"]]
ARCHIVES = {
    f"{index:02d} a+b%20é.zip": content or b""
    for index, (*_, content) in enumerate(TABLES["rating_archives"])
}


def write_files(directory: Path, files: dict[str, bytes]) -> str:
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content)
    return str(directory)


def loaded_lines(member: str) -> list[str]:
    unique_archives = set(ARCHIVES.values())
    return [
        line
        for content in unique_archives
        for line in read_member_lines(content, member) or []
    ]
