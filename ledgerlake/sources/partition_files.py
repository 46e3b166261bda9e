"""Many small Parquet files, written by the tasks that hold their rows.

Each file takes a task little more than its bytes: it is created once, under its own name, and needs no
commit by the job.  That counts where a table has a folder for each of very many values.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerlake.sources.files import locate, task_storage

#: Characters that Spark writes as %XX in the names of partition folders.
_ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(column: str, value: str) -> str:
    """The name that Spark gives the folder of a partition value."""
    column, text = (_ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", part) for part in (column, value))
    return f"{column}={text or NO_VALUE}"


def _by_folder(batches: Iterable[pa.RecordBatch], columns: Sequence[str]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Stretches of rows with equal ``columns``, each with the folder it belongs in."""
    for batch in batches:
        first = np.arange(batch.num_rows) == 0
        for values in map(batch.column, columns):
            first[1:] |= pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        rest = batch.drop_columns(list(columns)) if columns else batch
        for start, end in pairwise([*np.flatnonzero(first).tolist(), batch.num_rows]):
            folder = "".join(f"{partition_folder(c, batch.column(c)[start].as_py())}/" for c in columns)
            yield folder, rest.slice(start, end - start)


def _write_file(path: str, batches: Iterator[pa.RecordBatch]) -> None:
    """Write one file, which gets its name once it is whole.  If an earlier attempt of the task has
    finished it, that one stays."""
    system, inner = task_storage(path)
    folder, _, name = inner.rpartition("/")
    system.create_dir(folder, recursive=True)
    unfinished, first = f"{folder}/.{name}.{uuid.uuid4().hex}", next(batches)
    with system.open_output_stream(unfinished, compression=None) as out, pq.ParquetWriter(out, first.schema, store_schema=False) as writer:
        for rows in chain([first], batches):
            writer.write_batch(rows)
    if system.get_file_info(inner).type == fs.FileType.NotFound:
        system.move(unfinished, inner)
    else:
        system.delete_file(unfinished)


def add_files(df: DataFrame, path: str, columns: Sequence[str] = ()) -> None:
    """Add the rows to a folder of Parquet files with one folder level per partition column.

    Each partition of ``df`` becomes one file in every folder that it has rows for, named
    ``part-<partition>-...``.  ``columns`` are texts that are never NULL, and rows with equal ones must
    stand together within a partition."""
    folder, system = locate(df.sparkSession, path)
    root, run = system.makeQualified(folder).toString(), uuid.uuid4().hex

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, files = f"part-{TaskContext.get().partitionId():05d}-{run}.parquet", 0
        for inner, parts in groupby(_by_folder(batches, columns), itemgetter(0)):
            _write_file(f"{root}/{inner}{name}", (rows for _, rows in parts))
            files += 1
        yield pa.RecordBatch.from_pydict({"files": [files]})

    df.mapInArrow(write, "files long").agg({"files": "sum"}).collect()
