"""Replace a directory's contents in place, for all readers, without deleting any data.

New contents are staged in a hidden ``_incoming-<id>`` directory. Once the write completes, the old entries are
moved to a hidden ``_superseded-<id>`` directory and the new ones are moved into place. Readers such as Spark
ignore names that start with an underscore. Superseded data is left for storage lifecycle rules to clean up.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from shelfrank.storage.files import StoragePath

VISIBLE_GLOB = "[!_.]*"


def replace_contents(
    directory: StoragePath, write_fn: Callable[[StoragePath], object]
) -> None:
    """Stage new contents with ``write_fn``, then swap the visible entries into ``directory``. Roll back on error."""
    attempt_id = uuid.uuid4().hex[:12]
    staging_dir = directory.child(f"_incoming-{attempt_id}")
    backup_dir = directory.child(f"_superseded-{attempt_id}")
    write_fn(staging_dir)
    backup_moves = _plan_moves(directory, backup_dir, directory.matching(VISIBLE_GLOB))
    _move_with_rollback(
        backup_moves
        + _plan_moves(staging_dir, directory, staging_dir.matching(VISIBLE_GLOB))
    )
    staging_dir.filesystem.delete(staging_dir.handle, True)


def hide_entries(directory: StoragePath, names: Iterable[str]) -> None:
    """Hide the named entries from readers by moving them to a ``_superseded-<id>`` subdirectory."""
    _move_with_rollback(
        _plan_moves(
            directory, directory.child(f"_superseded-{uuid.uuid4().hex[:12]}"), names
        )
    )


def find_interrupted_swap(directory: StoragePath, name: str) -> StoragePath | None:
    """Return the fully staged entry ``name`` left by a process that crashed mid-swap, or None if there is none."""
    for staged_path in directory.matching(f"_incoming-*/{name}"):
        if any(
            directory.matching(
                staged_path.replace("_incoming", "_superseded").replace(
                    name, VISIBLE_GLOB
                )
            )
        ):
            return directory.child(staged_path)
    return None


def complete_interrupted_swap(directory: StoragePath, name: str) -> None:
    """Complete the swap found by :func:`find_interrupted_swap`, if any."""
    if staged_path := find_interrupted_swap(directory, name):
        hide_entries(directory, directory.matching(VISIBLE_GLOB))
        staged_path.move_to(directory.child(name))


def _plan_moves(
    source: StoragePath, target: StoragePath, names: Iterable[str]
) -> list[tuple[StoragePath, StoragePath]]:
    return [(source.child(name), target.child(name)) for name in names]


def _move_with_rollback(moves: list[tuple[StoragePath, StoragePath]]) -> None:
    completed_moves = []
    try:
        for source, target in moves:
            source.move_to(target)
            completed_moves.append((source, target))
    except BaseException:
        for source, target in reversed(completed_moves):
            target.move_to(source)
        raise
