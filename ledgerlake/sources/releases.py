"""Tables that are replaced in one step, alone or several at once.

Every write goes to a folder of its own, ``<root>/versions/<table>/<id>``, which never changes once it
is complete.  A release is a small file ``<root>/releases/<number>`` that names the folder of each table.
Readers take the release with the highest number.  A new one is written only after all of its tables are
complete, so a write that stops leaves every table as it was, and a finished one shows all its tables at
the same moment.  Whoever already reads an older version keeps reading it.

Two jobs can release different tables at the same time: a number is taken by whoever creates its file
first, and the other one builds on it.  Versions that no release names any more are left to the storage's
own expiry rules.
"""

import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.files import child_names, create_text, read_text

ATTEMPTS = 100


def _released(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """The number of the newest complete release, and the folder of each table in it."""
    for number in sorted((int(n) for n in child_names(spark, f"{root}/releases") if n.isdigit()), reverse=True):
        text = read_text(spark, f"{root}/releases/{number:012d}")
        if text.endswith("\n"):  # else its writer stopped, or is still writing
            return number, json.loads(text)
    return 0, {}


def table_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the table ``path`` now: its released version, or the path itself."""
    root, _, name = path.rstrip("/").rpartition("/")
    version = _released(spark, root)[1].get(name)
    return f"{root}/{version}" if version else path


def release(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], write: Callable[[DataFrame, str], None] | None = None) -> None:
    """Replace all of ``tables`` below ``root`` in one step; the other tables there stay as they are.

    ``write`` writes one of them to a new folder, as Parquet unless given."""
    root, versions = root.rstrip("/"), {}
    for name, rows in tables.items():
        versions[name] = f"versions/{name}/{uuid.uuid4().hex}"
        (write or (lambda df, path: df.write.parquet(path)))(rows, f"{root}/{versions[name]}")
    for _ in range(ATTEMPTS):
        names = [int(n) for n in child_names(spark, f"{root}/releases") if n.isdigit()]
        text = json.dumps(_released(spark, root)[1] | versions) + "\n"
        if create_text(spark, f"{root}/releases/{max(names, default=0) + 1:012d}", text):
            return
    raise PySparkException(f"other jobs kept releasing tables in {root}")
