"""Publishes staged files to a live directory and archives the files they replace.

Every step is idempotent, so an interrupted publish can be completed by rerunning it.
"""

from typing import NamedTuple

from playlake.sources.storage import Storage


class StagedMove(NamedTuple):
    """Describes a move of the files in ``staged`` to the live directory.

    ``replaced`` maps each subdirectory to the files to replace, or to ``None`` to replace all of them. An empty
    key refers to the live directory itself. Replaced files are moved to ``retired`` and are never deleted.
    """

    staged: str
    retired: str
    replaced: dict[str, list[str] | None]


def publish(storage: Storage, folder: str, move: StagedMove) -> None:
    """Publish staged files. Partitions with replaced files are swapped whole, so old and new are never seen together."""
    for partition, replaced_files in move.replaced.items():
        live_dir, staged_dir, retired_dir = (
            f"{parent}/{partition}" for parent in (folder, move.staged, move.retired)
        )
        if replaced_files is None:
            if not storage.exists(retired_dir):
                storage.move(live_dir, retired_dir)
            _merge_directories(storage, staged_dir, live_dir)
            continue
        swap_dir = f"{move.staged}-aside/{partition}"
        if not storage.exists(swap_dir):
            storage.move(live_dir, swap_dir)
        for name in replaced_files:
            if storage.exists(f"{swap_dir}/{name}"):
                storage.move(f"{swap_dir}/{name}", f"{retired_dir}/{name}")
        _merge_directories(storage, staged_dir, swap_dir)
        storage.move(swap_dir, live_dir)
    _merge_directories(storage, move.staged, folder)


def _merge_directories(storage: Storage, source: str, target: str) -> None:
    if storage.exists(target):
        for name in storage.visible_names(source):
            _merge_directories(storage, f"{source}/{name}", f"{target}/{name}")
    elif storage.exists(source) and not storage.is_empty_file(source):
        storage.move(source, target)
