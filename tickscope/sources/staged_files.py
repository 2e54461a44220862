"""What the footers of staged Parquet files say, and one table shape for files that differ."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructType,
)

# The footer entry in which Spark keeps a file's schema.
SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"

# Decimal digits of whole-number types, and the whole numbers that floating types hold exactly.
WHOLE_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 20}
WHOLE_ORDER = (ByteType, ShortType, IntegerType, LongType)


def read_footers(files: DataFrame) -> DataFrame:
    """Adds to the files' ``path`` what their footers say: rows, shape (a schema as JSON).

    Both are NULL for a file that is no whole Parquet file. Only footers are
    read, whatever a file's size, and every task reads those of its own files.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow import fs
        from pyspark.sql.pandas.types import from_arrow_schema

        def footer(path: str) -> tuple[int | None, str | None]:
            # Only the store is named as a URI, as file names may hold any sign.
            scheme, _, place = path.partition(":")
            root, _, name = place.lstrip("/").partition("/") if scheme != "file" else ("", "", place.lstrip("/"))
            store, base = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{root}/")
            try:
                with store.open_input_file(f"{base.rstrip('/')}/{name}") as file:
                    found = pq.read_metadata(file)
                kept = (found.metadata or {}).get(SPARK_SCHEMA)
                return found.num_rows, kept.decode() if kept else from_arrow_schema(found.schema.to_arrow_schema()).json()
            except (pa.ArrowException, OSError):
                return None, None

        for batch in batches:
            rows = [(path, *footer(path)) for path in batch["path"]]
            yield pd.DataFrame(rows, columns=["path", "rows", "shape"]).astype({"rows": "Int64", "shape": object})

    return files.select("path").mapInPandas(read, "path string, rows long, shape string")


def wider_number(a: DataType, b: DataType) -> DataType | None:
    """The narrowest number type that holds all values of both unchanged, if there is one."""
    if a == b:
        return a
    if type(a) in WHOLE_ORDER and type(b) in WHOLE_ORDER:
        return max(a, b, key=lambda t: WHOLE_ORDER.index(type(t)))
    if isinstance(a, (FloatType, DoubleType)) or isinstance(b, (FloatType, DoubleType)):
        other = b if isinstance(a, (FloatType, DoubleType)) else a
        # Doubles hold whole numbers of up to 53 bits.
        fits = isinstance(other, (FloatType, DoubleType, ByteType, ShortType, IntegerType))
        return DoubleType() if fits else None
    scale = max(getattr(t, "scale", 0) for t in (a, b))
    digits = max(t.precision - t.scale if isinstance(t, DecimalType) else WHOLE_DIGITS[type(t)] for t in (a, b))
    return DecimalType(digits + scale, scale) if digits + scale <= 38 else None


def _kind(data_type: DataType) -> str:
    return "number" if isinstance(data_type, NumericType) else data_type.simpleString()


def common_shape(shapes: Sequence[tuple[str, int]]) -> tuple[StructType, dict[str, str]]:
    """One schema for files of the given shapes (JSON and number of files), and the column over which others clash.

    Columns match by name, ignoring case. Number types widen; text in a column
    that other files hold as numbers clashes, and otherwise the kind of type that
    most files have prevails. A shape that clashes shapes no column. The order
    of files has no influence.
    """
    shapes = sorted(shapes, key=lambda s: (-s[1], s[0]))
    fields = {shape: StructType.fromJson(json.loads(shape)).fields for shape, _ in shapes}
    files = defaultdict(lambda: defaultdict(int))
    for shape, n in shapes:
        for field in fields[shape]:
            files[field.name.lower()][_kind(field.dataType)] += n

    def rank(kinds: dict[str, int], kind: str) -> tuple:
        return kind == StringType().simpleString() and "number" in kinds, -kinds[kind], kind

    kept = {name: min(kinds, key=lambda kind: rank(kinds, kind)) for name, kinds in files.items()}
    columns, clashes = {}, {}
    for shape, _ in shapes:
        names = [f.name.lower() for f in fields[shape]]
        clash = next((f.name for f in fields[shape] if _kind(f.dataType) != kept[f.name.lower()] or names.count(f.name.lower()) > 1), None)
        merged = dict(columns)
        for field in fields[shape] if clash is None else ():
            name, known = field.name.lower(), columns.get(field.name.lower())
            wider = field.dataType if known is None else wider_number(known[1], field.dataType) if kept[name] == "number" else known[1]
            if wider is None:
                clash = field.name
                break
            merged[name] = (field.name if known is None else known[0], wider)
        if clash is None:
            columns = merged
        else:
            clashes[shape] = clash
    table = StructType()
    for name, data_type in columns.values():
        table.add(name, data_type)
    return table, clashes
