"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import output_dir

#: The white space that separates words: ASCII space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CHARS = " \t\n\x0b\x0c\r"
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bound_batches(df: DataFrame) -> None:
    """Have Spark hand texts to Python workers in pieces of some megabytes, unless the session sets a size itself."""
    name, conf = "spark.sql.execution.arrow.maxBytesPerBatch", df.sparkSession.conf
    if name not in conf.getAll:
        conf.set(name, "4m")


def words(text: Column) -> Column:
    """Array of the words of ``text`` in order; empty for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files as soon as the query ends."""
    names = [f"spark.sql.{x}shuffleDependency.fileCleanup.enabled" for x in ("", "classic.")]
    before = {n: spark.conf.get(n, None) for n in names}
    for n in names:
        spark.conf.set(n, "true")
    try:
        yield
    finally:
        for n, value in before.items():
            spark.conf.unset(n) if value is None else spark.conf.set(n, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read of the file, not a
    re-run of everything before it.  The shuffle files of the write are
    removed when it is done.
    """
    spark = df.sparkSession
    path = output_dir(spark, name)
    with _shuffles_removed(spark):
        df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    out.stored_at = path
    return out


def discard(df: DataFrame) -> None:
    """Delete a table that ``stored`` wrote in this run and nothing reads any more."""
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(df.stored_at)
    path.getFileSystem(conf).delete(path, True)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` as new columns of ``df``: one that is taken, in any case, gets ``_`` appended until it is free."""
    taken, found = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found


def keeps_columns(*used: str) -> Callable:
    """For functions from documents to documents: columns other than ``used`` come back unchanged.

    Inside the function they have names that clash with nothing.  A new column
    whose name an input column has gets ``_`` appended.
    """

    def wrap(function: Callable) -> Callable:
        @wraps(function)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            inside = [c if c in used else f"_input_{k}" for k, c in enumerate(docs.columns)]
            outside = dict(zip(inside, docs.columns))
            out = function(docs.toDF(*inside), *args, **kwargs)
            new = [c for c in out.columns if c not in outside]
            outside |= zip(new, free_names(docs, *new))
            return out.toDF(*[outside[c] for c in out.columns])

        return run

    return wrap


def schema_of(df: DataFrame) -> str:
    """The columns of ``df`` as a schema text, to which those that a function adds can be appended."""
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema.fields)
