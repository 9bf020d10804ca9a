import re

from pyspark.sql import functions as F

from freshline.functions.dates import parse_created_text
from freshline.functions.text import WS_CLASS, strip_ws
from freshline.operators.cleaning import annotate_numbers
from freshline.plans.calling import with_numbers
from freshline.sources.tables import load_tier_rules, read_table


def test_cleaning_is_compiled(spark, sf_mid, capsys):
    annotate_numbers(read_table(spark, sf_mid, "phone_numbers"), load_tier_rules(spark, sf_mid)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out.replace(" ", ""))]
    assert sizes and max(sizes) < 8000  # the JVM only interprets longer methods


def test_strip_removes_every_kind_of_white_space(spark):
    chars = spark.range(1, 0x3100).where("id not between 55296 and 57343").select(F.expr("decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE')").alias("c"))
    text = chars.select(F.concat("c", "c", F.lit("a"), "c", F.lit("b"), "c").alias("t"), "c")
    expected = F.regexp_replace("t", rf"^[{WS_CLASS}]+|[{WS_CLASS}]+$", "")
    assert text.where(strip_ws(F.col("t")) != expected).count() == 0
    assert text.where(strip_ws(F.col("c")) == "").count() == 25


def test_created_at_layouts(spark):
    texts = ["2025-01-31", "2025-01-31 10:59:60", "2025-02-30", "2025-1-3", "2025-01-31T10:00:00", "2025-01-31 24:00:00", "2025-01-31 10:00:61", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_created_text(F.col("t"), strict=False).cast("string").alias("v")).collect()
    assert [r["v"] for r in rows] == ["2025-01-31 00:00:00", "2025-01-31 11:00:00", *[None] * 6]


def test_cleaning_with_dialled_numbers_is_compiled(spark, sf_mid, capsys):
    rows = annotate_numbers(read_table(spark, sf_mid, "phone_numbers"), load_tier_rules(spark, sf_mid))
    with_numbers(rows).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out.replace(" ", ""))]
    assert sizes and max(sizes) < 8000
