"""Compaction of tables fragmented across folders by many small writes."""

from tallyline.schemas import LOOKUP_COLUMNS
from tallyline.sources.store import Replace, Store


def compact(store: Store, max_folders: int = 32) -> Store:
    """Compact each table with more than `max_folders` folders, sorting by its lookup key if any, and commit."""
    changes = {}
    for name, table in store.tables.items():
        if len(table.folders) + len(table.patches) > max_folders:
            df = store.read(name)
            changes[name] = Replace(
                df.orderBy(LOOKUP_COLUMNS[name]) if name in LOOKUP_COLUMNS else df
            )
    return store.write(**changes).commit() if changes else store
