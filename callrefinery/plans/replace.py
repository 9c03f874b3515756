"""Replacing stored folders so that a stop midway loses and doubles nothing.

New data is first written in full to a hidden folder beside the old.  The renames that put
it in place are then noted in one small file, which is the moment of commit, and carried
out.  A stop before that note leaves the old data, and ``settle`` finishes the noted renames
after a stop behind it; every job of this library settles a location before it reads or
writes there.  Replaced folders are kept beside the new ones, hidden from readers, until
their owner removes them.

The renames of one commit take effect one after another: on a file system with atomic
folder renames, a reader meets a folder that is whole, old or new, or for a moment missing.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from .. import session as rsession


def _note(path: str) -> str:
    head, _, tail = path.rstrip("/").rpartition("/")
    return f"{head}/.{tail}.moves.json"


def commit(spark: SparkSession, path: str, moves: list[tuple[str, str]]) -> None:
    """Carry out the renames (from, to) as one change of the location ``path``.

    No target may exist when its turn comes, so a folder in the way is moved aside first.
    """
    settle(spark, path)
    rsession.write_text(spark, _note(path), json.dumps(moves))
    settle(spark, path)


def settle(spark: SparkSession, path: str) -> None:
    """Finish the change of ``path`` that a stopped job had committed; without one, do nothing."""
    noted = json.loads(rsession.read_text(spark, _note(path)) or "[]")
    if not noted:
        return
    for source, target in noted:
        # A rename done before the stop has its target in place.
        if not rsession.path_exists(spark, target) and rsession.path_exists(spark, source):
            if not rsession.rename(spark, source, target):
                raise OSError(f"could not rename {source} to {target}")
    rsession.write_text(spark, _note(path), "[]")


def replace_folder(spark: SparkSession, path: str, staged: str, owned: set[str] | None = None) -> None:
    """Put the folder ``staged`` in the place of ``path``.

    With ``owned``, only those entries of ``path`` give way to the new ones; whatever else
    lies there stays.
    """
    settle(spark, path)
    if not rsession.path_exists(spark, path):
        commit(spark, path, [(staged, path)])
        return
    aside = rsession.beside(path, "replaced")
    kept = [name for name, _, _ in rsession.list_dir(spark, path) if name not in owned] if owned is not None else []
    commit(spark, path, [(path, aside), (staged, path), *[(f"{aside}/{name}", f"{path}/{name}") for name in kept]])
