"""Column functions checked against hand-worked vectors."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from catalogforge.functions import barcodes as bc
from catalogforge.functions import text as tx
from catalogforge.operators import records as rec

BARCODES = [
    # value, valid, lenient, strict, canonical
    ("8412345678905", True, "8412345678905", "8412345678905", "8412345678905"),
    ("4006381333932", False, "4006381333932", "4006381333932", None),
    ("96385074", True, "96385074", "96385074", "96385074"),
    ("036000291452", True, "036000291452", "036000291452", "0360002914522"),
    ("10614141000415", True, "10614141000415", "10614141000415", None),
    ("84-12345 678905", False, "8412345678905", "8412345678905", "8412345678905"),
    ("EAN 8412345678905", False, "8412345678905", None, "8412345678905"),
    ("123456789", False, None, None, None),
]


def test_barcode_vectors(spark):
    df = spark.createDataFrame([(b[0],) for b in BARCODES], "code string")
    got = df.select("code", bc.is_valid_gtin("code").alias("v"), bc.normalize_lenient("code").alias("l"),
                    bc.normalize_strict("code").alias("s"), bc.canonical_ean("code").alias("c")).collect()
    by_code = {r["code"]: (r["v"], r["l"], r["s"], r["c"]) for r in got}
    for code, *expected in BARCODES:
        assert by_code[code] == tuple(expected), code


def test_changing_one_digit_breaks_a_gtin(spark):
    code = "8412345678905"
    variants = [code[:i] + str((int(code[i]) + 1) % 10) + code[i + 1:] for i in range(len(code))]
    df = spark.createDataFrame([(v,) for v in variants], "code string")
    assert df.where(bc.is_valid_gtin("code")).count() == 0


def test_preferred_lengths(spark):
    df = spark.createDataFrame([(["10614141000415", "96385074"],)], "codes array<string>")
    row = df.select(bc.first_by_length(F.col("codes"), (13, 14, 12, 8)).alias("b"),
                    bc.rank_codes(F.col("codes"), (13, 8, 12, 14)).alias("m")).first()
    assert row["b"] == "10614141000415"
    assert row["m"][0] == "96385074"


def test_mining_needs_whole_words(spark):
    schema = "variants array<struct<ean:string,ean13:string,gtin:string,codigo_barras:string,sku:string," \
             "codigo:string,ref:string,referencia:string>>, n string"
    rows = [([], "x_96385074"), ([], "ñ96385074"), ([], "ref 96385074 ok"),
            ([{"ean": " 10614141000415 ", "sku": "REF-8412345678905"}], None)]
    df = spark.createDataFrame(rows, schema)
    got = [r["c"] for r in df.select(bc.mine_gtins(F.col("variants"), [F.col("n")]).alias("c")).collect()]
    assert got[0] == [] and got[1] == []
    assert got[2] == ["96385074"]
    assert got[3] == ["8412345678905", "10614141000415"]


PACKAGING = [
    ("blister 4", "pack", 4), ("a12 pack 6", "pack", 12), ("caja 25", "box", 25), ("caja de 25", "box", 1),
    ("carton 12", "box", 1), ("caja 100 uds", "unit", 1), ("paleta", "pallet", 1), (None, "unit", 1),
]


def test_packaging_vectors(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in PACKAGING], "envase string")
    tags = F.create_map(F.lit("envase"), F.col("envase"))
    kind, qty = rec.packaging_of(tags)
    got = df.select(kind.alias("k"), qty.alias("q")).collect()
    assert [(r["k"], r["q"]) for r in got] == [(k, q) for _, k, q in PACKAGING]


def test_decimal_comma(spark):
    df = spark.createDataFrame([("3,50",), ("1.234,56",), ("abc",), ("",), (" 7 ",), ("1e3",)], "t string")
    got = [r[0] for r in df.select(rec.parse_decimal(F.col("t"))).collect()]
    assert got == [Decimal("3.50"), None, None, None, Decimal("7.00"), None]


def test_text_repair_vectors(spark):
    # Damaged strings below are made up for the test.
    rows = ["est\\u00e1ndar", "TornillerÃ&shy;a", "&amp;lt;", "a\r\n\r\n\r\n\r\nb", "são", None, "\\ud83d\\ude00 x"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r[0] for r in df.select(tx.repair_text("t")).collect()]
    assert got[:5] == ["estándar", "Tornillería", "&lt;", "a\n\nb", "são"]
    assert got[5] is None
    assert got[6] == "\U0001F600 x"


def test_unpaired_surrogate_escape_stays(spark):
    df = spark.createDataFrame([("a\\ud83d b",)], "t string")
    assert df.select(tx.decode_escapes("t")).first()[0] == "a\\ud83d b"


def test_mojibake_table_has_35_keys_and_prefers_long_keys(spark):
    assert len(tx.MOJIBAKE) == 35
    df = spark.createDataFrame([("Ã±andÃº",), ("â\u0088\u0086",), ("são",), (None,)], "t string")
    assert [r[0] for r in df.select(tx.fix_mojibake("t")).collect()] == ["ñandú", "Δ", "são", None]


def test_damage_detection(spark):
    rows = [("est\\u00e1ndar", None), ("são", None), ("Â¿que?", None), ("&amp;", None), ("ok", "Ã")]
    df = spark.createDataFrame(rows, "n string, d string")
    got = [r[0] for r in df.select(tx.damage_reason("n", "d")).collect()]
    assert got == ["escape", "mojibake", None, None, "mojibake"]


def test_normalize_unicode(spark):
    rows = ["", "   ", " Café\t  con leche ", None]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r[0] for r in df.select(tx.normalize_unicode("t")).collect()]
    assert got == [None, "", "Café con leche", None]
    # Idempotent on every value that is not blank (a blank value first becomes '',
    # which the empty-value rule then turns into NULL).
    twice = df.select(tx.normalize_unicode(tx.normalize_unicode("t"))).collect()
    assert [r[0] for r in twice][2:] == got[2:]


def test_escapes_are_decoded_once_and_pairs_are_joined(spark):
    # Made-up texts with literal escapes: pairs, halves of pairs, escaped backslashes and line breaks.
    cases = {r"\u00e9x\u00C9": "éxÉ", r"\ud83d\ude00": "😀", r"\ud83d\u00e9": "\\ud83dé", r"\ude00\ud83d": r"\ude00\ud83d",
             r"\ud83d\ud83d\ude00": "\\ud83d😀", r"\\u0041\u12": r"\A\u12", "a\n\\u005cu0041": "a\n\\u0041", "": "", "\\": "\\"}
    rows = spark.createDataFrame([*cases.items(), (None, None)], "t string, e string")
    assert all(r["d"] == r["e"] for r in rows.select("e", tx.decode_escapes("t").alias("d")).collect())
