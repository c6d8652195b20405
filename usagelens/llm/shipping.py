"""Making this package importable where Spark runs its Python functions."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame

_PACKAGE = Path(__file__).resolve().parent.parent
_sent: set[str] = set()


def _found_by_workers() -> bool:
    """Whether workers that inherit this process's environment find the package themselves."""
    paths = [os.getcwd(), *os.environ.get("PYTHONPATH", "").split(os.pathsep)]
    return not _PACKAGE.is_dir() or str(_PACKAGE.parent) in map(os.path.abspath, filter(None, paths))


def importable(df: DataFrame) -> DataFrame:
    """``df``, with the package sent to the workers of its session if they would not find it.

    A package that was submitted with the job, or lies on the Python path, is left to that.
    """
    context = df.sparkSession.sparkContext
    if not _found_by_workers() and context.applicationId not in _sent:
        archive = os.path.join(tempfile.mkdtemp(prefix="usagelens-"), "usagelens.zip")
        with zipfile.ZipFile(archive, "w") as out:
            for file in sorted(_PACKAGE.rglob("*.py")):
                out.write(file, file.relative_to(_PACKAGE.parent))
        context.addPyFile(archive)
        _sent.add(context.applicationId)
    return df
