"""Export of results as JSON or XML documents, and of tables as JSON lines.

A *document* (one JSON array, one XML tree) is one file.  Its rows are numbered
in result order with a distributed numbering, framed with opening and closing
lines, and written by many tasks as part files in that order.  The part files
then become one, which replaces the file that stood there before.  Large tables
may also go out as JSON lines across many files (``write_json_lines``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roster_engine.operators.ordering import number_as_sorted, number_rows

JSON_OPTIONS = {"ignoreNullFields": "false"}


def _json_safe(df: DataFrame) -> list[Column]:
    """Columns for JSON output: decimals as JSON numbers (doubles), timestamps as ISO text."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DecimalType):
            c = c.cast("double")
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        out.append(c.alias(f.name))
    return out


def json_row(df: DataFrame) -> Column:
    """The row as JSON object text, every column kept (NULL as null)."""
    return F.to_json(F.struct(*_json_safe(df)), JSON_OPTIONS)


def xml_row(df: DataFrame, row_tag: str = "row", null_value: str = "None") -> Column:
    """The row as an XML element with one child per column (decimals keep their scale)."""
    cols = [F.col(f.name).alias(f.name) for f in df.schema.fields]
    return F.to_xml(F.struct(*cols), {"rowTag": row_tag, "nullValue": null_value})


def positioned(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """``df`` plus ``position`` (1-based) in ``order``."""
    return number_rows(df, order, "position")


def _frame(spark: SparkSession, body: DataFrame, head: str, tail: str) -> DataFrame:
    """Union opening line, body lines (``position``, ``line``) and closing line."""
    edges = spark.createDataFrame(
        [(0, 0, head), (2, 0, tail)], "section int, position long, line string"
    )
    return edges.unionByName(body.select(F.lit(1).alias("section"), "position", "line"))


def write_single_file(lines: DataFrame, order: list[str], path: str) -> None:
    """Write ``line`` in ``order`` as the one file ``path``, in place of any file there.

    Readers see the old file or the whole new one.  Stores that can join files
    do so without moving them; for others the parts are copied one after another.
    """
    spark = lines.sparkSession
    folder = f"{path}.{uuid.uuid4().hex[:12]}"
    lines.repartitionByRange(*order).sortWithinPartitions(*order).select("line").write.text(folder)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    made = hadoop.Path(folder)
    fs = made.getFileSystem(conf)
    parts = sorted((x.getPath() for x in fs.globStatus(hadoop.Path(f"{folder}/part-*"))), key=lambda x: (len(x.getName()), x.getName()))
    whole = parts[0]
    if len(parts) > 1 and fs.hasPathCapability(made, "fs.capability.paths.concat"):
        rest = spark.sparkContext._gateway.new_array(hadoop.Path, len(parts) - 1)
        for i, part in enumerate(parts[1:]):
            rest[i] = part
        fs.concat(whole, rest)
    elif len(parts) > 1:
        whole = hadoop.Path(f"{folder}/whole")
        target = fs.create(whole)
        for part in parts:
            source = fs.open(part)
            jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, target, 1 << 20, False)
            source.close()
        target.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), conf).rename(fs.makeQualified(whole), fs.makeQualified(hadoop.Path(path)), options)
    fs.delete(made, True)


def _write_lines(lines: DataFrame, path: str) -> None:
    write_single_file(lines, ["section", "position"], path)


def write_json_document(rows: DataFrame, path: str) -> None:
    """Write ``rows`` (with ``position`` and ``json``) as one JSON array document."""
    body = rows.select(
        "position",
        F.concat(F.when(F.col("position") == 1, F.lit("")).otherwise(F.lit(",")), F.col("json")).alias("line"),
    )
    _write_lines(_frame(rows.sparkSession, body, "[", "]"), path)


def write_xml_document(rows: DataFrame, path: str, root: str = "data") -> None:
    """Write ``rows`` (with ``position`` and ``xml``) as one XML document; the root
    element is written even when there are no rows."""
    body = rows.select("position", F.col("xml").alias("line"))
    _write_lines(_frame(rows.sparkSession, body, f'<?xml version="1.0" encoding="UTF-8"?>\n<{root}>', f"</{root}>"), path)


def export_result(df: DataFrame, order: list[Column | str], fmt: str, path: str) -> DataFrame:
    """Write one result as a JSON or XML document; returns the positioned rows written."""
    rows = positioned(df, order)
    if fmt == "json":
        write_json_document(rows.select("position", json_row(df).alias("json")), path)
    elif fmt == "xml":
        write_xml_document(rows.select("position", xml_row(df).alias("xml")), path)
    else:
        raise ValueError(f"unknown output format {fmt!r}; expected 'json' or 'xml'")
    return rows


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write a table as JSON lines over many files, every field kept, timestamps as ISO text."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).json(path)


# --- Reading documents back -------------------------------------------------------

def read_json_document(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The array elements of a JSON document, with ``position`` from 1, in file order."""
    rows = spark.read.schema(schema).option("multiLine", "true").json(path)
    return number_rows(rows.withColumn("_seq", F.monotonically_increasing_id()), ["_seq"]).drop("_seq")


def read_xml_document(spark: SparkSession, path: str, columns: list[str], row_tag: str = "row") -> DataFrame:
    """The ``row_tag`` elements of an XML document as text columns, with ``position``."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    rows = spark.read.option("rowTag", row_tag).schema(schema).xml(path)
    return number_rows(rows.withColumn("_seq", F.monotonically_increasing_id()), ["_seq"]).drop("_seq")


def document_check(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """``format, rows, parses`` for a written document."""
    text = spark.read.text(path, wholetext=True)
    if fmt == "json":
        parsed = F.try_parse_json(F.col("value"))
        ok = parsed.isNotNull() & F.col("value").rlike(r"^\s*\[")
        n = F.when(ok, F.size(F.from_json(F.col("value"), "array<string>"))).otherwise(0)
    else:
        ok = F.xpath_boolean(F.col("value"), F.lit("/data"))
        n = F.xpath_int(F.col("value"), F.lit("count(/data/row)"))
    return text.select(F.lit(fmt).alias("format"), n.cast("long").alias("rows"), ok.alias("parses"))


# --- Several results in one XML document -------------------------------------------

def combined_xml_lines(rows: DataFrame, query_count: int) -> DataFrame:
    """Lines of the combined document for queries 1..query_count, with sort keys."""
    spark = rows.sparkSession
    frame = [(0, 0, 0, 0, '<?xml version="1.0" encoding="UTF-8"?>\n<Results>'), (2, 0, 0, 0, "</Results>")]
    for q in range(1, query_count + 1):
        frame.append((1, q, 0, 0, f"<Query_{q}>"))
        frame.append((1, q, 2, 0, f"</Query_{q}>"))
    edges = spark.createDataFrame(frame, "section int, query int, part int, position long, line string")
    body = rows.select(
        F.lit(1).alias("section"), F.col("query").cast("int").alias("query"), F.lit(1).alias("part"),
        "position", F.col("xml").alias("line"),
    )
    return edges.unionByName(body)


def write_combined_lines(lines: DataFrame, path: str) -> None:
    write_single_file(lines, ["section", "query", "part", "position"], path)


def read_xml_combined(spark: SparkSession, path: str, columns_by_query: dict[int, list[str]]) -> DataFrame:
    """``query, position, column, value``: the Row elements of a combined document.

    The document is cut after each row, so many tasks read it.  Text can't hold
    the tags that it is cut by, as ``<`` is escaped there.
    """
    pieces = spark.read.option("lineSep", "</Row>").text(path).select(
        F.substring_index("value", "<Row>", 1).alias("before"), F.concat(F.lit("<Row>"), F.substring_index("value", "<Row>", -1), F.lit("</Row>")).alias("xml"),
        F.contains("value", F.lit("<Row>")).alias("is_row"),
    )
    opened = F.element_at(F.regexp_extract_all("before", F.lit(r"<Query_(\d+)>")), -1).cast("int")
    rows = number_as_sorted(pieces.filter("is_row").select("xml", F.when(F.contains("before", F.lit("<Query_")), opened).alias("opens")), "at")
    # One row for each query that has any.
    starts = {r.opens: r.at for r in rows.filter("opens IS NOT NULL").select("opens", "at").collect()}
    names = sorted({c for columns in columns_by_query.values() for c in columns})
    read = rows.withColumn("r", F.from_xml("xml", T.StructType([T.StructField(c, T.StringType()) for c in names]).simpleString()))
    query, position, cells = F.lit(None).cast("int"), F.lit(None).cast("long"), F.lit(None)
    for q, start in sorted(starts.items()):
        here = F.col("at") >= start
        query = F.when(here, F.lit(q)).otherwise(query)
        position = F.when(here, F.col("at") - start + 1).otherwise(position)
        mine = F.array(*[F.struct(F.lit(c).alias("column"), F.col("r").getField(c).alias("value")) for c in columns_by_query[q]])
        cells = F.when(here, mine).otherwise(cells)
    cells = cells.cast("array<struct<column:string,value:string>>")
    return read.select(query.alias("query"), position.alias("position"), F.inline(cells))
