"""Readers for the warehouse inputs, each with a fixed schema.

Raw sheets mix numeric and alphanumeric invoice and stock codes, so types are
never inferred: every input is read and cast to the schema below.  Column names
of raw sheets are normalised first (surrounding blanks removed, inner blanks
turned into underscores) so that ``Customer ID`` and ``Customer_ID`` are the
same column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("Invoice", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("Price", T.DoubleType()),
        T.StructField("Customer_ID", T.DoubleType()),
        T.StructField("Country", T.StringType()),
        T.StructField("source_sheet", T.StringType()),
    ]
)

#: The eight columns that identify a raw line (the sheet name is provenance).
LINE_COLUMNS = [f.name for f in RAW_SCHEMA.fields if f.name != "source_sheet"]

SHEETS_SCHEMA = T.StructType(
    [
        T.StructField("source_sheet", T.StringType()),
        T.StructField("first_day", T.DateType()),
        T.StructField("last_day", T.DateType()),
    ]
)

COUNTRY_REGIONS_SCHEMA = T.StructType(
    [
        T.StructField("pais", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("es_mercado_local", T.BooleanType()),
    ]
)

INCOMING_SCHEMA = T.StructType(
    [
        T.StructField("entrada_id", T.LongType()),
        T.StructField("factura", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("cliente_id", T.LongType()),
        T.StructField("fecha", T.DateType()),
        T.StructField("fecha_hora", T.TimestampNTZType()),
        T.StructField("hora", T.IntegerType()),
        T.StructField("pais", T.StringType()),
        T.StructField("cantidad", T.LongType()),
        T.StructField("precio_unitario", T.DoubleType()),
        T.StructField("importe", T.DoubleType()),
        T.StructField("tipo_linea", T.StringType()),
        T.StructField("naturaleza", T.StringType()),
        T.StructField("precio_valido", T.BooleanType()),
        T.StructField("computa_ingreso", T.BooleanType()),
    ]
)

VIEW_FILTERS_SCHEMA = T.StructType(
    [
        T.StructField("filter_id", T.LongType()),
        T.StructField("etiqueta", T.StringType()),
        T.StructField("desde", T.DateType()),
        T.StructField("hasta", T.DateType()),
        T.StructField("paises", T.ArrayType(T.StringType())),
        T.StructField("regiones", T.ArrayType(T.StringType())),
    ]
)


def normalise_column_name(name: str) -> str:
    """Strip surrounding blanks and turn inner blanks into underscores."""
    return "_".join(name.strip().split(" "))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename columns to their normal form and cast them to ``schema``.

    Missing columns raise: a sheet without one of the fixed columns is not a
    raw sheet.  Extra columns are dropped.
    """
    renamed = df.toDF(*[normalise_column_name(c) for c in df.columns])
    missing = [f.name for f in schema.fields if f.name not in renamed.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return renamed.select(
        *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one input with a fixed schema.

    Columns are matched by their heading in every format; text formats are
    read as text first, so that a code such as ``010`` keeps its zeros.
    """
    reader = spark.read.format(fmt)
    return conform((reader.option("header", "true") if fmt == "csv" else reader).load(path), schema)


def read_invoice_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, RAW_SCHEMA, fmt)


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, SHEETS_SCHEMA)


def read_country_regions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, COUNTRY_REGIONS_SCHEMA)


def read_incoming_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, INCOMING_SCHEMA)


def read_view_filters(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, VIEW_FILTERS_SCHEMA)


def read_sheet_batches(spark: SparkSession, batches: list[tuple[str | None, str]], fmt: str = "parquet") -> DataFrame:
    """Read several sheet exports and tag each row with its sheet name.

    ``batches`` lists sheet names (None for an unnamed one) with the path of
    their export, which has no ``source_sheet`` column.  The result has the raw
    schema.
    """
    line_schema = T.StructType([f for f in RAW_SCHEMA.fields if f.name != "source_sheet"])
    frames = [
        read_table(spark, path, line_schema, fmt).withColumn("source_sheet", F.lit(name).cast("string"))
        for name, path in batches
    ]
    if not frames:
        raise ValueError("no sheets given")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


@dataclass(frozen=True)
class Inputs:
    """The five inputs of the warehouse, lazily read from one folder."""

    invoice_lines: DataFrame
    sheets: DataFrame
    country_regions: DataFrame
    incoming_lines: DataFrame
    view_filters: DataFrame


def load_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Read the warehouse inputs stored as ``<folder>/<name>.parquet``."""
    folder = folder.rstrip("/")
    return Inputs(
        invoice_lines=read_invoice_lines(spark, f"{folder}/invoice_lines.parquet"),
        sheets=read_sheets(spark, f"{folder}/sheets.parquet"),
        country_regions=read_country_regions(spark, f"{folder}/country_regions.parquet"),
        incoming_lines=read_incoming_lines(spark, f"{folder}/incoming_lines.parquet"),
        view_filters=read_view_filters(spark, f"{folder}/view_filters.parquet"),
    )
