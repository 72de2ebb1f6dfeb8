"""GTIN/EAN barcode expressions: validation, mining, normalisation and ranking.

All of them are native Spark expressions, including inside higher-order array
functions, so they run in the JVM and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lengths a GTIN may have: EAN-8, UPC-A (GTIN-12), EAN-13 and GTIN-14.
GTIN_LENGTHS = (8, 12, 13, 14)
_GTIN_SHAPE = r"^(?:[0-9]{8}|[0-9]{12,14})\z"

# Runs of 8 or 12-14 ASCII digits standing as a whole word: not touching a letter,
# digit or underscore, Unicode letters included.
GTIN_RUN = r"(?U)(?<!\w)([0-9]{14}|[0-9]{13}|[0-9]{12}|[0-9]{8})(?!\w)"

# Variant tags that carry a barcode, then tags whose free text may embed one.
BARCODE_TAGS = ("ean", "ean13", "gtin", "codigo_barras")
REFERENCE_TAGS = ("sku", "codigo", "ref", "referencia")
# Record text searched last for embedded barcodes.
TEXT_TAGS = ("nombre", "descripcion", "descripcioncorta")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _weighted_sum(body: Column) -> Column:
    """Sum of digits weighted 3, 1, 3, ... from the rightmost digit leftwards.

    ``body`` holds at most 13 ASCII digits; left padding with zeros does not change
    the sum, so the 13 terms are unrolled and stay inside generated code.
    """
    padded = F.lpad(body, 13, "0")
    terms = []
    for pos in range(1, 14):
        weight = 3 if pos % 2 == 1 else 1
        digit = F.substring(padded, pos, 1).cast("int")
        terms.append(digit * F.lit(weight) if weight != 1 else digit)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def check_digit(body: Column | str) -> Column:
    """The GTIN check digit, as a string, for a body of 7 to 13 digits."""
    s = _weighted_sum(_col(body))
    return F.pmod(F.lit(10) - F.pmod(s, F.lit(10)), F.lit(10)).cast("string")


def is_valid_gtin(code: Column | str) -> Column:
    """True when the value is 8, 12, 13 or 14 ASCII digits with a correct check digit.

    The value is tested as given: spaces, hyphens or prefixes make it invalid.
    NULL gives false.
    """
    c = _col(code)
    shape = F.coalesce(c.rlike(_GTIN_SHAPE), F.lit(False))
    body = F.substring(c, 1, F.length(c) - 1)
    last = F.substring(c, -1, 1)
    return F.when(shape, check_digit(body) == last).otherwise(F.lit(False))


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), "[^0-9]", "")


def normalize_lenient(c: Column | str) -> Column:
    """Keep ASCII digits only; NULL unless 8, 12, 13 or 14 digits remain."""
    d = digits_only(c)
    return F.when(F.length(d).isin(*GTIN_LENGTHS), d)


def normalize_strict(c: Column | str) -> Column:
    """As lenient, but only for values shaped like a barcode with spaces or hyphens.

    After stripping white space the value must be one digit followed by 6 to 20
    digits, spaces or hyphens.
    """
    from catalogforge.functions.text import strip_ws

    stripped = strip_ws(c)
    shaped = F.coalesce(stripped.rlike(r"^[0-9][0-9 \-]{6,20}\z"), F.lit(False))
    return F.when(shaped, normalize_lenient(stripped))


def canonical_ean(c: Column | str) -> Column:
    """Canonical EAN-13 or EAN-8.

    Digits only; 13 and 8 digit codes are kept when valid; a 12-digit code gets a
    computed check digit appended, even when it already was a valid GTIN-12; any
    other length, GTIN-14 included, gives NULL.
    """
    d = digits_only(c)
    n = F.length(d)
    return (F.when(n.isin(8, 13) & is_valid_gtin(d), d)
            .when(n == 12, F.concat(d, check_digit(d))))


def _length_rank(code: Column, order: tuple[int, ...]) -> Column:
    expr = None
    for i, n in enumerate(order):
        expr = (F.when(F.length(code) == n, F.lit(i)) if expr is None
                else expr.when(F.length(code) == n, F.lit(i)))
    return expr.otherwise(F.lit(len(order)))


def rank_codes(codes: Column, order: tuple[int, ...]) -> Column:
    """Stable sort of an array of codes by the position of their length in ``order``."""
    indexed = F.transform(codes, lambda x, i: F.struct(
        _length_rank(x, order).alias("r"), i.alias("i"), x.alias("code")))
    return F.transform(F.array_sort(indexed), lambda s: s["code"])


def first_by_length(codes: Column, order: tuple[int, ...]) -> Column:
    """The first code whose length comes earliest in ``order``, else the first code."""
    return F.get(rank_codes(codes, order), 0)


def mine_gtins(variants: Column, texts: list[Column]) -> Column:
    """Valid barcodes found in a record, best first.

    Candidates in order: for each variant, its all-digit barcode tags, then the
    whole-word digit runs of its reference tags; then the runs in the record's
    name and descriptions. The first occurrence of each valid code is kept and the
    result is stably ordered by length 13, 8, 12, 14.
    """
    from catalogforge.functions.text import strip_ws

    def per_variant(v: Column) -> Column:
        direct = F.array(*[strip_ws(v[t]) for t in BARCODE_TAGS])
        direct = F.filter(direct, lambda x: F.coalesce(x.rlike(r"^[0-9]+\z"), F.lit(False)))
        runs = [F.regexp_extract_all(F.coalesce(strip_ws(v[t]), F.lit("")), F.lit(GTIN_RUN), 1)
                for t in REFERENCE_TAGS]
        return F.concat(direct, *runs)

    from_variants = F.flatten(F.transform(F.coalesce(variants, F.array()), per_variant))
    from_text = [F.regexp_extract_all(F.coalesce(t, F.lit("")), F.lit(GTIN_RUN), 1) for t in texts]
    candidates = F.array_distinct(F.concat(from_variants, *from_text))
    valid = F.filter(candidates, lambda x: is_valid_gtin(x))
    return rank_codes(valid, (13, 8, 12, 14))


# --- the same rules in plain SQL (DuckDB), over the stored tables --------------------
# Used by the tests to state what the barcode jobs return, independently of Spark.

_SQL_WEIGHTED_SUM = ("list_sum(list_transform(range(1, length({c})), "
                     "lambda i: TRY_CAST(substr({c}, i, 1) AS INTEGER) "
                     "* CASE WHEN (length({c}) - i) % 2 = 1 THEN 3 ELSE 1 END))")
_SQL_VALID = ("COALESCE(regexp_full_match({c}, '[0-9]{{8}}|[0-9]{{12,14}}') AND "
              "TRY_CAST(substr({c}, length({c}), 1) AS INTEGER) = (10 - " + _SQL_WEIGHTED_SUM + " % 10) % 10, "
              "false)")

VALIDATE_GTINS_SQL = f"""
SELECT product_id, ean, CAST(length(ean) AS INTEGER) AS length, {_SQL_VALID.format(c="ean")} AS is_valid
FROM cat_products WHERE ean IS NOT NULL
"""

NORMALIZE_BARCODES_LENIENT_SQL = """
WITH d AS (SELECT product_id, ean, regexp_replace(ean, '[^0-9]', '', 'g') AS digits
           FROM cat_products WHERE ean IS NOT NULL)
SELECT product_id, ean, CASE WHEN length(digits) IN (8, 12, 13, 14) THEN digits END AS clean FROM d
"""

NORMALIZE_BARCODES_STRICT_SQL = r"""
WITH t AS (SELECT product_id, ean,
                  regexp_replace(ean, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS trimmed
           FROM cat_products WHERE ean IS NOT NULL),
d AS (SELECT product_id, ean,
             CASE WHEN regexp_full_match(trimmed, '[0-9][0-9 -]{6,20}')
                  THEN regexp_replace(trimmed, '[^0-9]', '', 'g') END AS digits FROM t)
SELECT product_id, ean, CASE WHEN length(digits) IN (8, 12, 13, 14) THEN digits END AS clean FROM d
"""

CANONICAL_EANS_SQL = f"""
WITH d AS (SELECT ean_row_id, ean, regexp_replace(ean, '[^0-9]', '', 'g') AS digits FROM cat_eans),
b AS (SELECT *, digits || '0' AS padded FROM d)
SELECT ean_row_id, ean,
       CASE WHEN length(digits) IN (8, 13) AND {_SQL_VALID.format(c="digits")} THEN digits
            WHEN length(digits) = 12
            THEN digits || CAST((10 - {_SQL_WEIGHTED_SUM.format(c="padded")} % 10) % 10 AS VARCHAR)
       END AS canonical
FROM b
"""
