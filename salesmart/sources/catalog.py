"""Loading the raw sources with their declared schemas.

`Sources` holds one lazily read DataFrame per source table.  Each table is read
from `<root>/<name>.parquet` (or given directly as a DataFrame, as in tests),
checked column by column against its declared schema and never cast: a missing
column or a column of another type fails the load of that table.  Every new
`Sources` checks again; `check_every_file` also finds single deviating files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.schemas import FIXED_TABLE_MAX_BYTES, FIXED_TABLES, SCHEMAS


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet rows at `path`, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class SchemaMismatch(ValueError):
    """A source file does not carry the declared columns and types."""


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Return `df` projected to the declared columns of `name`, in declared order.

    Raises SchemaMismatch when a declared column is missing or has another type.
    Extra columns are dropped; values are never cast.
    """
    declared = SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def estimated_bytes(df: DataFrame) -> int:
    """Spark's estimate of the size of `df`, from file sizes and column types."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_bytes(spark: SparkSession) -> int:
    """Up to which estimated size Spark broadcasts a table by itself; negative when it never does."""
    return int(spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold())


class Sources:
    """The source tables of one snapshot, read on first use."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None, normalized: bool = False):
        """normalized=True declares that order_header already holds only each order's
        current revision and order_line one row per line_id, so queries skip those steps."""
        self.spark = spark
        self.normalized = normalized
        self.root = root.rstrip("/") if root else None
        self._given = dict(frames or {})
        self._loaded: dict[str, DataFrame] = {}
        self._bounded: dict[str, bool] = {}

    @classmethod
    def of(cls, spark_or_sources, root: str | None = None) -> "Sources":
        """Accept an existing Sources, or a SparkSession plus the folder of the files."""
        if isinstance(spark_or_sources, Sources):
            return spark_or_sources
        if isinstance(spark_or_sources, SparkSession):
            if root is None:
                raise ValueError("a folder of source files is needed with a SparkSession")
            return cls(spark_or_sources, root)
        raise TypeError(f"expected Sources or SparkSession, got {type(spark_or_sources)!r}")

    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError(f"no folder given to read {name} from")
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """The checked DataFrame of one source table."""
        if name not in SCHEMAS:
            raise KeyError(f"unknown source table {name}")
        if name not in self._loaded:
            raw = self._given.get(name)
            if raw is not None:
                self._loaded[name] = check_schema(name, raw)
            else:
                self._loaded[name] = check_schema(name, self.spark.read.parquet(self.path(name)))
        return self._loaded[name]

    def check_every_file(self, name: str) -> DataFrame:
        """The table `name`, once each of its files is known to carry the declared columns.

        Spark takes a folder's schema from one file and reads columns that others lack as NULL.
        Only footers are read here, several at a time.
        """
        table = self.table(name)
        with ThreadPoolExecutor(16) as pool:
            for _ in pool.map(lambda file: check_schema(name, self.spark.read.parquet(file)), table.inputFiles()):
                pass
        return table

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def lookup(self, name: str) -> DataFrame:
        """A fixed-size table, hinted for broadcast once its size bound is confirmed.

        The size comes from the plan's statistics, so no job runs for it.  A table above
        the bound is returned without a hint, so Spark plans a shuffled join instead.
        """
        return F.broadcast(self.table(name)) if self.is_small(name) else self.table(name)

    def is_small(self, name: str) -> bool:
        """Whether `name` is a table of fixed size and within the bound for a broadcast."""
        if name not in self._bounded:
            self._bounded[name] = name in FIXED_TABLES and estimated_bytes(self.table(name)) <= FIXED_TABLE_MAX_BYTES
        return self._bounded[name]
