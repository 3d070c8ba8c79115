"""Running a function over every text of a table, one Arrow batch at a time."""

from __future__ import annotations

import ctypes
import gc
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from starforge.session import materialize

FLUSH_ROWS = 2_000

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers of the application, once, so they can import it."""
    app = spark.sparkContext.applicationId
    if app not in _SHIPPED:
        package = Path(__file__).resolve().parents[1]
        made = shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/{package.name}", "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(made)
        _SHIPPED.add(app)


#: Module name -> how to forget what it remembers in a Python worker.
_FORGET: dict[str, Callable[[], None]] = {}


def remembers(module: str, forget: Callable[[], None]) -> None:
    """Register how a module's memory of words is emptied when a worker turns to another operator."""
    _FORGET[module] = forget


def release_memory() -> None:
    """Return freed memory to the system; a worker lives through many tasks and would keep it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def forget_others(module: str) -> None:
    """Empty what other operators have remembered, so a worker holds the words of one at a time."""
    for name, forget in _FORGET.items():
        if name != module:
            forget()
    release_memory()


def map_texts(
    docs: DataFrame,
    per_text: Callable[[str], tuple] | Callable[[list[str]], Iterable[tuple]],
    returns: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    together: bool = False,
) -> DataFrame:
    """``(doc_id, *per_text(text))`` for every row; a null text counts as empty.

    ``per_text`` is called in the Python workers; give a module-level function or a
    ``functools.partial`` of one, so that what its module caches lives as long as the worker.
    With ``together`` it takes a list of texts and gives a tuple for each.
    ``returns`` is the DDL of the columns after ``doc_id``.  Other columns of ``docs`` are not
    read, so their names cannot clash.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema: StructType = _parse_datatype_string(f"doc_id long, {returns}")
    arrow = to_arrow_schema(schema)
    module = getattr(per_text, "func", per_text).__module__

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others(module)
        for batch in batches:
            for at in range(0, batch.num_rows, FLUSH_ROWS):
                part = batch.slice(at, FLUSH_ROWS)
                ids, texts = part.column(0), part.column(1)
                found = per_text(texts.to_pylist()) if together else (per_text(t.as_py()) for t in texts)
                made = list(zip(*found, strict=True))
                columns = [ids] + [pa.array(c, type=f.type) for c, f in zip(made, list(arrow)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)
        release_memory()

    return rows.mapInArrow(run, schema)


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``dropped``.

    The ids are written first, so Spark knows their size: few are sent to every task, and only
    many make it shuffle the texts.
    """
    return docs.join(materialize(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(*docs.columns)
