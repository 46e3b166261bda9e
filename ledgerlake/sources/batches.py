"""Tables that grow by whole batches, one folder per batch.

A batch writes only its own folder ``batch=<number>`` and replaces only that folder when it runs
again, so a stop at any moment leaves the other batches as they are.  A folder counts once its
write is complete.

Batches are also merged in levels: every ``FAN`` batches into one folder ``merged=<first>-<last>``, every
``FAN`` of those into a larger one, and so on.  Readers take the largest folders that fit, so the number of
folders they read grows with the logarithm of the number of batches.  ``compact`` sums all older batches up
in a folder ``base=<number>``.  Folders are never changed by a merge, only joined by new ones.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.files import child_names, path_exists

FAN = 8


class BatchTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._finished: set[str] = set()

    def _write(self, rows: DataFrame, name: str) -> None:
        self._finished.discard(name)
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/{name}")

    def write(self, rows: DataFrame, batch: int) -> None:
        self._write(rows, f"batch={batch}")

    def _complete(self, name: str) -> bool:
        if name not in self._finished and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
            self._finished.add(name)
        return name in self._finished

    def folders(self, before: int | None = None, since: int = 0) -> list[str]:
        """The fewest complete folders that hold the batches from ``since`` on and below ``before``."""
        batches, spans = [], []
        for name in child_names(self.spark, self.path):
            kind, _, numbers = name.partition("=")
            if kind == "batch":
                batches.append(int(numbers))
            elif kind == "merged":
                spans.append((*map(int, numbers.split("-")), name))
            elif kind == "base":
                spans.append((0, int(numbers), name))
        spans = sorted((s for s in spans if s[0] >= since and (before is None or s[1] < before)), key=lambda s: -s[1])
        found, done = [], since - 1
        for batch in sorted(b for b in batches if b >= since and (before is None or b < before)):
            if batch > done:
                fitting = (s for s in spans if done < s[0] <= batch <= s[1] and self._complete(s[2]))
                _, last, name = next(fitting, (batch, batch, f"batch={batch}"))
                if self._complete(name):
                    found.append(name)
                    done = last
        return found

    def read(self, before: int | None = None, since: int = 0) -> DataFrame:
        """The rows of all batches, or of those from ``since`` on and below ``before``."""
        folders = [f"{self.path}/{name}" for name in self.folders(before, since)]
        if not folders:
            # No rows, as the optimizer can tell: it drops the joins and shuffles that would read them.
            return self.spark.range(1).where("false").select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema))
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read_batch(self, batch: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={batch}")

    def merge(self, batch: int, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Before batch ``batch`` is applied, merge the last full level of each size below it."""
        size = FAN
        while size <= batch:
            last = batch // size * size - 1
            name = f"merged={last - size + 1}-{last}"
            if not self._complete(name) and len(self.folders(last + 1, last - size + 1)) > 1:
                self._write(combine(self.read(last + 1, last - size + 1)), name)
            size *= FAN

    def compact(self, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Sum up all batches but the last, which may still be run again."""
        names = child_names(self.spark, self.path)
        batches = sorted(int(n[6:]) for n in names if n.startswith("batch=") and self._complete(n))
        if len(batches) > 1:
            self._write(combine(self.read(before=batches[-1])), f"base={batches[-2]}")
