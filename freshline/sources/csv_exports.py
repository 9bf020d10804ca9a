"""Reading received export CSV files, whatever their delimiter and column layout.

A quoted value may hold line breaks, so a piece of a CSV file does not tell
alone where its records start. Each line is therefore judged for both cases,
that it starts inside a quoted value and that it does not. Summing the pieces of
an export up in order then settles which case holds, so that many tasks
read one large export together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freshline.config import NA_TOKENS
from freshline.operators.joins import bounded_broadcast
from freshline.sources.exports import HEADER_NAMES, delimiter_of, header_columns
from freshline.sources.workspace import new_run_dir

TEXT_COLUMNS = tuple(HEADER_NAMES.values())


def read_export_csv(spark: SparkSession, folder: str, files: DataFrame, na_tokens=NA_TOKENS) -> DataFrame:
    """Every record of the exports under `folder` as text: file_id, client, row_no (from 0, in file order) and the export's columns.

    `files` has file_id, client and path of each received file, no path repeated. An export that
    came in several parts has a row for each; they continue each other in the
    order of their paths. The first line of an export gives its delimiter and columns.
    Columns go by name, and one that an export lacks is null. Values stay as
    written, but for empty fields and the NA tokens, which become null. Lines end
    in a line feed, with or without a carriage return; empty ones are
    no records. Files under the folder that are not listed are left out; a listed
    file that is missing fails the job.
    """
    known = files.select("file_id", "client", _plain("path").alias("name"))
    _require_files(spark, folder, known)
    text = _lines(spark, folder).join(bounded_broadcast(known.select("file_id", "name")), "name")
    run = new_run_dir(spark, "csv_exports")
    layouts = _written(_layouts(text, known), f"{run}/layouts")
    width = layouts.agg(F.max(F.size("columns"))).first()[0]
    if width is None:
        return spark.createDataFrame([], "file_id bigint, client string, row_no bigint, " + ", ".join(f"{c} string" for c in TEXT_COLUMNS))
    # Pieces are cut by the scan, so what is found for them is kept with the lines of the same scan.
    lines = _written(_both_cases(text.join(bounded_broadcast(layouts.select("file_id", "delimiter")), "file_id")), f"{run}/lines")
    pieces = _written(_pieces(lines), f"{run}/pieces")
    records = _records(lines.join(bounded_broadcast(pieces), ["file_id", "name", "piece"]))
    return _values(records.join(bounded_broadcast(layouts), "file_id"), width, na_tokens)


def _plain(path: str) -> Column:
    """A path without scheme and host, as the listing and the scan may write these differently."""
    return F.regexp_replace(F.url_decode(F.regexp_replace(path, r"\+", "%2B")), r"^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?", "")


def _require_files(spark: SparkSession, folder: str, known: DataFrame) -> None:
    present = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select(_plain("path").alias("name"))
    if missing := known.join(present, "name", "left_anti").select("file_id").take(10):
        raise FileNotFoundError(f"no CSV file for exports {[row['file_id'] for row in missing]}")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all files under the folder; a piece is what one task reads of a file, and `at` orders its lines."""
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder).select(
        _plain("_metadata.file_path").alias("name"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("at"), F.regexp_replace("value", r"\r\z", "").alias("line"), F.col("value").endswith("\r").alias("returned"))


def _layouts(text: DataFrame, known: DataFrame) -> DataFrame:
    """file_id, client, delimiter and column names of each export, from its first line."""
    first = text.where("piece = 0 and line <> ''").groupBy("file_id").agg(F.min_by("line", F.struct("name", "at")).alias("head"))
    head = F.regexp_replace("head", "^\ufeff", "")
    names = F.transform(header_columns(head), lambda c: F.btrim(c, F.lit('"')))
    clients = known.groupBy("file_id").agg(F.min("client").alias("client"))
    return first.join(clients, "file_id").select("file_id", "client", delimiter_of(head).alias("delimiter"), names.alias("columns"))


def _leaves_open(line: Column, delimiter: Column) -> Column:
    """Whether a line that starts outside a quoted value ends inside one: once whole quoted values are gone, a quote still starts a value."""
    def split_by(mark: str) -> Column:
        return F.regexp_replace(line, rf'(^|{mark})"[^"]*+(?:""[^"]*+)*+"', "$1_").rlike(f'(?:^|{mark})"')

    return F.when(delimiter == ";", split_by(";")).otherwise(split_by(","))


def _followed(steps: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Follows steps in order, for a start outside a quoted value and for one inside.

    A step says where it ends from either start (to_outside, to_inside: true for
    inside). Adds from_outside and from_inside, where each step starts, and
    replaces the step's own ends by those of the whole way up to it.
    """
    by = Window.partitionBy(*keys).orderBy(*order)
    so_far = by.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swaps = F.when(F.col("to_outside") & ~F.col("to_inside"), 1).otherwise(0)
    settled = F.when(F.col("to_outside") == F.col("to_inside"), F.struct(F.col("to_outside").cast("int").alias("inside"), "swaps"))
    steps = steps.withColumn("swaps", F.sum(swaps).over(so_far)).withColumn("settled", F.last(settled, ignorenulls=True).over(so_far))
    end = lambda start: (F.coalesce("settled.inside", F.lit(start)) + F.col("swaps") - F.coalesce("settled.swaps", F.lit(0))) % 2 == 1
    steps = steps.withColumns({"to_outside": end(0), "to_inside": end(1)}).drop("swaps", "settled")
    return steps.withColumns({"from_outside": F.lag("to_outside", 1, False).over(by), "from_inside": F.lag("to_inside", 1, True).over(by)})


def _both_cases(text: DataFrame) -> DataFrame:
    """Each line with what holds if its piece starts outside a quoted value, and if inside: where it starts and ends, and the records begun so far.

    One task reads a piece whole and in order, so lines are followed where they are read and not shuffled.
    """
    quoted = F.col("line").contains('"')
    steps = text.withColumns({
        "to_outside": F.when(quoted, _leaves_open(F.col("line"), F.col("delimiter"))).otherwise(False),
        "to_inside": F.when(quoted, _leaves_open(F.concat(F.lit('"'), "line"), F.col("delimiter"))).otherwise(True)}).drop("delimiter")

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Follows the lines of each piece in order, as _followed does, and counts the records that they begin."""
        current, inside, begun = None, [False, True], [0, 0]
        for batch in batches:
            name, piece = batch.column("name"), batch.column("piece")
            changes = pc.or_(pc.not_equal(name[1:], name[:-1]), pc.not_equal(piece[1:], piece[:-1])) if len(name) > 1 else pa.array([], pa.bool_())
            cuts = [0, *(np.flatnonzero(changes.to_numpy(zero_copy_only=False)) + 1).tolist(), len(name)]
            for start, end in pairwise(cuts if len(name) else []):
                lines = batch.slice(start, end - start)
                if current != (key := (name[start].as_py(), piece[start].as_py())):
                    current, inside, begun = key, [False, True], [0, 0]
                flags = [lines.column(c).to_numpy(zero_copy_only=False).astype(bool) for c in ("to_outside", "to_inside")]
                filled = pc.not_equal(lines.column("line"), "").to_numpy(zero_copy_only=False)
                swaps = np.cumsum(flags[0] & ~flags[1])
                settled = np.maximum.accumulate(np.where(flags[0] == flags[1], np.arange(len(filled)), -1))
                ends, starts, records = [], [], []
                for case in (0, 1):
                    since = swaps - np.where(settled >= 0, swaps[settled], 0)
                    ends.append(np.where(settled >= 0, flags[0][settled], inside[case]) ^ (since % 2 == 1))
                    starts.append(np.concatenate([[inside[case]], ends[case][:-1]]))
                    records.append(begun[case] + np.cumsum(~starts[case] & filled))
                    inside[case], begun[case] = bool(ends[case][-1]), int(records[case][-1])
                kept = [c for c in lines.schema.names if c not in ("to_outside", "to_inside")]
                found = {c: lines.column(c) for c in kept} | {
                    "to_outside": pa.array(ends[0]), "to_inside": pa.array(ends[1]), "from_outside": pa.array(starts[0]), "from_inside": pa.array(starts[1]),
                    "records_outside": pa.array(records[0], pa.int64()), "records_inside": pa.array(records[1], pa.int64())}
                yield pa.RecordBatch.from_pydict(found)

    added = "from_outside boolean, from_inside boolean, records_outside bigint, records_inside bigint"
    # Joins with very many exports may have dealt the pieces anew; `at` puts their lines in order again.
    return steps.sortWithinPartitions("at").mapInArrow(followed, StructType(steps.schema.fields + StructType.fromDDL(added).fields))


def _pieces(lines: DataFrame) -> DataFrame:
    """Per piece, whether it starts inside a quoted value, and the records that its export began before it."""
    steps = lines.groupBy("file_id", "name", "piece").agg(
        F.max_by("to_outside", "at").alias("to_outside"), F.max_by("to_inside", "at").alias("to_inside"),
        F.max("records_outside").alias("records_outside"), F.max("records_inside").alias("records_inside"))
    earlier = Window.partitionBy("file_id").orderBy("name", "piece").rowsBetween(Window.unboundedPreceding, -1)
    records = F.when(F.col("from_outside"), F.col("records_inside")).otherwise(F.col("records_outside"))
    return _followed(steps, ["file_id"], ["name", "piece"]).select(
        "file_id", "name", "piece", F.col("from_outside").alias("open"), F.coalesce(F.sum(records).over(earlier), F.lit(0)).alias("before"))


def _records(lines: DataFrame) -> DataFrame:
    """file_id, row_no and text of each record. Only records with line breaks are put together, so only their lines are shuffled."""
    case = lambda what: F.when(F.col("open"), F.col(f"{what}_inside")).otherwise(F.col(f"{what}_outside"))
    lines = lines.select("file_id", "name", "piece", "at", "line", "returned", case("from").alias("starts_inside"), case("to").alias("ends_inside"),
                         (F.col("before") + case("records") - 2).alias("row_no")).where("row_no >= 0")  # the header is the first record
    whole = lines.where("not starts_inside and not ends_inside and line <> ''").select("file_id", "row_no", F.col("line").alias("record"))
    text = F.concat("line", F.when(F.col("ends_inside") & F.col("returned"), "\r").otherwise("")).alias("text")
    broken = lines.where("starts_inside or ends_inside").groupBy("file_id", "row_no").agg(F.collect_list(F.struct("name", "piece", "at", text)).alias("parts"))
    return whole.unionByName(broken.select("file_id", "row_no", F.array_join(F.array_sort("parts")["text"], "\n").alias("record")))


def _values(records: DataFrame, width: int, na_tokens) -> DataFrame:
    """The values of records by column name; `width` is the largest number of columns."""
    schema = ", ".join(f"c{k} string" for k in range(width))
    # Records of narrower exports are filled up, as the parser is slow on records of another width.
    filled = F.concat("record", F.expr(f"repeat(delimiter, {width} - size(columns))"))
    parse = lambda mark: F.from_csv(filled, schema, {"sep": mark, "escape": '"', "multiLine": "true", "lineSep": "\n"})
    rows = records.withColumn("parsed", F.when(F.col("delimiter") == ";", parse(";")).otherwise(parse(",")))
    rows = rows.withColumn("parsed", F.array(*[F.col(f"parsed.c{k}") for k in range(width)]))
    value = lambda header: F.get("parsed", F.array_position("columns", header).cast("int") - 1)
    named = rows.select("file_id", "client", "row_no", *[value(header).alias(c) for header, c in HEADER_NAMES.items()])
    return named.select("file_id", "client", "row_no", *[F.when(~F.col(c).isin("", *na_tokens), F.col(c)).alias(c) for c in TEXT_COLUMNS])
