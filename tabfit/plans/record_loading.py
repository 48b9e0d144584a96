"""Full records of uploaded files, loaded into the catalogue's columns by a declared schema.

Each file is loaded once. A run writes the loaded records, the records set aside and, last, the files it dealt
with; a run that stopped before that is repeated under the same number and replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabfit.operators.run_store import RunStore
from tabfit.session import new_work_dir
from tabfit.sources.tables import LANDINGS, read_table
from tabfit.sources.upload_files import MODEL_COLUMNS, NUMBER_PATTERN, SPECIAL_NUMBERS, file_records

#: Header name (any letter case) of each catalogue column.
HEADERS = {
    "record_id": "id", "name": "name", "name_type": "nametype", "rec_class": "recclass", "mass": "mass", "fall": "fall",
    "year": "year", "reclat": "reclat", "reclong": "reclong", "geolocation": "geolocation", "notes": "notes",
}
RECORDS = T.StructType([T.StructField("upload_id", T.LongType()), T.StructField("line_no", T.IntegerType()), *(LANDINGS[c] for c in HEADERS)])
FILES = "upload_id bigint, missing_columns array<string>"
SET_ASIDE = "upload_id bigint, line_no int, columns array<string>, cell_count int, header_count int, cells array<string>"
_NUMBER = NUMBER_PATTERN.removesuffix("$") + r"\z"
_WHOLE = r"^([+-]?[0-9]+)(\.0*)?\z"


def _typed(cell: Column, kind: T.DataType) -> Column:
    """The cell's value, or null where it isn't one of this type."""
    if isinstance(kind, T.DoubleType):
        return F.when(cell.rlike(_NUMBER) | cell.isin(*SPECIAL_NUMBERS), cell.try_cast("double"))
    if isinstance(kind, (T.LongType, T.IntegerType)):
        exact = F.when(cell.rlike(_NUMBER), cell.try_cast("decimal(38,18)"))
        whole = F.when(cell.rlike(_WHOLE), F.regexp_extract(cell, _WHOLE, 1).try_cast("bigint")).when(exact == F.floor(exact), exact.try_cast("bigint"))
        return whole.try_cast(kind)
    return cell


def typed_records(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(records in the catalogue's columns, records set aside, missing model columns by file) of ``files``.

    Headers are checked first: a file that lacks a model column is refused whole, so none of its
    records is read. A record is set aside when a number column holds something else, or when it has more or fewer cells
    than the header. Empty cells and absent columns are null; other columns are ignored.
    """
    records = file_records(files)
    names = F.transform("cells", F.lower)
    positions = [F.array_position(names, header).cast("int").alias(f"at_{c}") for c, header in HEADERS.items()]
    headers = records.where("record_no = 1").select("upload_id", names.alias("names"), F.size("cells").alias("header_count"), *positions)
    needed = F.array(*map(F.lit, MODEL_COLUMNS))
    checked = files.select("upload_id").join(headers, "upload_id", "left")
    checked = checked.withColumn("missing_columns", F.array_except(needed, F.coalesce("names", F.array().cast("array<string>"))))

    rows = records.where("record_no > 1").join(checked.where(F.size("missing_columns") == 0).drop("missing_columns", "names"), "upload_id")
    cells = {c: F.when(F.col(f"at_{c}") > 0, F.nullif(F.get("cells", F.col(f"at_{c}") - 1), F.lit(""))) for c in HEADERS}
    values = {c: _typed(F.col(f"cell_{c}"), RECORDS[c].dataType) for c in HEADERS}
    rows = rows.select("upload_id", F.col("record_no").alias("line_no"), "header_count", "cells", *(v.alias(f"cell_{c}") for c, v in cells.items()))
    rows = rows.select("*", *(v.alias(c) for c, v in values.items()))
    wrong = F.array_compact(F.array(*(F.when(F.col(f"cell_{c}").isNotNull() & F.col(c).isNull(), F.lit(c)) for c in HEADERS)))
    rows = rows.withColumn("columns", wrong).withColumn("cell_count", F.size("cells"))
    good = (F.size("columns") == 0) & (F.col("cell_count") == F.col("header_count"))
    aside = rows.where(~good).select("upload_id", "line_no", "columns", "cell_count", "header_count", "cells")
    return rows.where(good).select(*RECORDS.names), aside, checked.select("upload_id", "missing_columns")


def load_files(store: RunStore, files: DataFrame) -> None:
    """Load those ``files`` (upload_id, content) that no earlier run has dealt with."""
    run = store.next_run("files")
    new = files.join(store.read("files", FILES, before=run), "upload_id", "left_anti")
    loaded, aside, checked = typed_records(new)
    store.write("records", run, loaded)
    store.write("set_aside", run, aside)
    store.write("files", run, checked)


def loaded_records(store: RunStore) -> DataFrame:
    return store.read("records", RECORDS, before=store.next_run("files")).drop("run")


def load_waiting_uploads(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load all waiting files into the catalogue store at ``path`` and return its records."""
    store = RunStore(spark, path or new_work_dir(spark, "loaded_uploads"))
    load_files(store, read_table(spark, data_dir, "inbox_files"))
    return loaded_records(store)
