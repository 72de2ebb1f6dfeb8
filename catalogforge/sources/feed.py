"""Shredding landed supplier-feed responses into product records.

A landed response is one row of ``feed_responses``: an HTTP status and an XML body
holding many ``ficha`` records. Each body is parsed once, in the JVM, with
``from_xml`` against a declared all-string schema (nothing is inferred). Leaves
are declared as arrays so that a repeated tag yields its first occurrence, and
surrounding spaces are kept so that the record text is exactly what was sent.
``posexplode`` keeps every record's position in its body, which together with
``response_seq`` gives the arrival order that merges depend on.

Replayed responses (equal ``response_seq``) are exact copies; they are removed
before parsing without shuffling the bodies of responses that were not replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalogforge.functions.text import blank_to_null, is_blank

S = T.StringType()
_TEXTS = T.ArrayType(S)

# Text tags of a record, as the feed spells them.
RECORD_TAGS = (
    "id", "nombre", "descripcion", "descripcioncorta", "marca", "logo_marca", "familia",
    "subfamilia", "proveedor", "proveedor_cif", "thumb", "img280x240", "img500x500", "amp",
)
# Child tags of a sellable variant (referencias/referencia).
VARIANT_TAGS = (
    "ean", "ean13", "gtin", "codigo_barras", "sku", "codigo", "ref", "referencia", "pvp",
    "descripcion", "cantidad", "envase",
)
# Image tags of a record in size order, and the priority of the main image.
IMAGE_SLOTS = ("thumb", "img280x240", "img500x500", "amp")
MAIN_IMAGE_PRIORITY = ("img500x500", "amp", "img280x240", "thumb")

VARIANT_SCHEMA = T.StructType([T.StructField(t, _TEXTS) for t in VARIANT_TAGS])
STEP_SCHEMA = T.StructType([T.StructField("aecocid", _TEXTS), T.StructField("nombre", _TEXTS)])

RECORD_SCHEMA = T.StructType(
    [T.StructField("_idcatalogo", S), T.StructField("_relevancia", S)]
    + [T.StructField(t, _TEXTS) for t in RECORD_TAGS]
    + [
        T.StructField("referencias", T.ArrayType(T.StructType([
            T.StructField("referencia", T.ArrayType(VARIANT_SCHEMA))]))),
        T.StructField("aecoc", T.ArrayType(T.StructType([
            T.StructField("ruta", T.ArrayType(T.StructType([
                T.StructField("paso", T.ArrayType(STEP_SCHEMA))])))]))),
    ]
)

# Flattened variant: the first text of each tag.
FLAT_VARIANT = T.StructType([T.StructField(t, S) for t in VARIANT_TAGS])
FLAT_STEP = T.StructType([T.StructField("aecocid", S), T.StructField("nombre", S)])

_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}

RESPONSE_COLUMNS = ("response_seq", "run_id", "strategy", "term", "status", "fetched_at")


def envelope_schema(record_path: tuple[str, str] = ("resultados", "ficha")) -> T.StructType:
    """Schema of a whole response body: container elements under the root, each
    holding record elements. The root tag itself is not checked."""
    container, record = record_path
    return T.StructType([
        T.StructField(container, T.ArrayType(T.StructType([
            T.StructField(record, T.ArrayType(RECORD_SCHEMA))]))),
        T.StructField("_corrupt_record", S),
    ])


def _records_at(parsed: Column, record_path: tuple[str, str]) -> Column:
    """All records of all containers, in document order, as one array."""
    container, record = record_path
    return F.flatten(F.transform(parsed[container], lambda c: F.coalesce(
        c[record], F.array().cast(T.ArrayType(RECORD_SCHEMA)))))


# Largest number of replayed response keys that is shipped to every task. Beyond it
# the replays are removed with an ordinary shuffle on the key.
REPLAY_BROADCAST_LIMIT = 2_000_000


def drop_replays(responses: DataFrame) -> DataFrame:
    """One row per ``response_seq``; replayed rows are exact copies.

    Only the keys are aggregated to find replays (a few long values per row). When
    there are none the input is returned as is. When their number is within
    ``REPLAY_BROADCAST_LIMIT`` the keys are broadcast: unreplayed rows pass with no
    shuffle and only the replayed rows are shuffled to keep one copy. Otherwise the
    whole input is deduplicated by key.
    """
    replayed = (responses.groupBy("response_seq").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("response_seq"))
    n = replayed.count()
    if n == 0:
        return responses
    if n <= REPLAY_BROADCAST_LIMIT:
        keys = F.broadcast(replayed)
        once = responses.join(keys, "response_seq", "left_anti")
        copies = responses.join(keys, "response_seq", "left_semi").dropDuplicates(["response_seq"])
        return once.unionByName(copies)
    return responses.dropDuplicates(["response_seq"])


def spread_for_parsing(responses: DataFrame) -> DataFrame:
    """Give the CPU-heavy XML parse at least one task per core.

    A large landing already arrives in many files and is left alone; only an input with
    fewer files than the default parallelism is spread round-robin before parsing. The
    file list is part of the plan, so nothing runs to find out.
    """
    target = responses.sparkSession.sparkContext.defaultParallelism
    return responses.repartition(target) if len(responses.inputFiles()) < target else responses


# A document with nothing but white space, comments and processing instructions around its
# one root element. The XML parser itself stops reading at the root's end.
_MISC = r"(?>\s++|<!--.*?-->|<\?.*?\?>)*+"
ONE_ROOT = (rf"(?s)\A\x{{FEFF}}?{_MISC}(?:<!DOCTYPE[^>]*>{_MISC})?<([^\s/>]++)"
            rf"(?>[^>]*?/>|[^>]*+>.*?</\1\s*+>){_MISC}\z")

# What may hold tags that are none: comments, CDATA, processing instructions.
_NO_TAGS = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
_QUOTED = r""""[^"]*+"|'[^']*+'"""
_DOCTYPE = rf"\A[\s\x{{FEFF}}]*+<!DOCTYPE(?>{_QUOTED}|[^\[>\"'])*+(?>\[(?>{_QUOTED}|[^\]\"'])*+\]\s*+)?>"
_TAG = rf"<(?>{_QUOTED}|[^>\"'])++>"


def one_root(body: str | Column) -> Column:
    """Whether one element holds all of a well-formed body; the parser stops at the end of the first.

    Most roots end at the first closing tag of their name. Where that fails the depth of every
    tag is followed: it must come back to zero once, at the last tag.
    """
    body = F.col(body) if isinstance(body, str) else body
    bare = F.btrim(F.regexp_replace(F.regexp_replace(body, _NO_TAGS, ""), _DOCTYPE, ""), F.lit(" \t\r\n\ufeff"))

    def follow(state: Column, tag: Column) -> Column:
        depth = state["depth"] + F.when(tag.startswith("</"), -1).when(tag.endswith("/>"), 0).otherwise(1)
        return F.struct(depth.alias("depth"), (state["ends"] + (depth == 0).cast("int")).alias("ends"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("ends"))
    end = F.aggregate(F.regexp_extract_all(bare, F.lit(_TAG), F.lit(0)), start, follow)
    return F.when(body.rlike(ONE_ROOT), True).otherwise(
        bare.startswith("<") & bare.endswith(">") & (end["depth"] == 0) & (end["ends"] == 1))


def shred_responses(responses: DataFrame,
                    record_path: tuple[str, str] = ("resultados", "ficha"),
                    keep_body: bool = False) -> DataFrame:
    """One row per landed response with its rejection reason and its records.

    ``reason`` is 'status' for a non-200 reply, 'empty' for a NULL or blank body,
    'malformed' when the body is not well-formed XML (truncated bodies and
    anything but comments after the root element included),
    else NULL. ``fichas`` holds the parsed records of accepted responses. Only
    accepted candidates are handed to the XML parser.
    """
    responses = spread_for_parsing(responses)
    ok_status = F.col("status") == 200
    blank = is_blank("body")
    parsed = F.when(ok_status & ~blank, F.from_xml(F.col("body"), envelope_schema(record_path),
                                                    _XML_OPTIONS))
    extra = ["body"] if keep_body else []
    staged = responses.select(*RESPONSE_COLUMNS, *extra, blank.alias("_blank"), parsed.alias("_x"),
                              F.when(ok_status, one_root("body")).alias("_whole"))
    reason = (F.when(~(F.col("status") == 200) | F.col("status").isNull(), F.lit("status"))
              .when(F.col("_blank"), F.lit("empty"))
              .when(F.col("_x._corrupt_record").isNotNull() | F.col("_x").isNull() | ~F.col("_whole"),
                    F.lit("malformed")))
    records = F.when(reason.isNull(), F.coalesce(_records_at(F.col("_x"), record_path),
                                                 F.array().cast(T.ArrayType(RECORD_SCHEMA))))
    return staged.select(*RESPONSE_COLUMNS, *extra, reason.alias("reason"), records.alias("fichas"))


def _first(arr: Column) -> Column:
    return F.get(arr, 0)


def _flat_variants(f: Column) -> Column:
    refs = F.flatten(F.transform(f["referencias"], lambda r: F.coalesce(
        r["referencia"], F.array().cast(T.ArrayType(VARIANT_SCHEMA)))))
    flat = F.transform(refs, lambda v: F.struct(*[_first(v[t]).alias(t) for t in VARIANT_TAGS]))
    return F.coalesce(flat, F.array().cast(T.ArrayType(FLAT_VARIANT)))


def _first_route_steps(f: Column) -> Column:
    first_aecoc = _first(f["aecoc"])
    route = _first(first_aecoc["ruta"])
    steps = F.transform(route["paso"], lambda p: F.struct(_first(p["aecocid"]).alias("aecocid"),
                                                           _first(p["nombre"]).alias("nombre")))
    return F.coalesce(steps, F.array().cast(T.ArrayType(FLAT_STEP)))


def explode_records(shredded: DataFrame) -> DataFrame:
    """One row per record of each accepted response (replays not yet removed).

    Text columns are the first occurrence of each tag exactly as sent (entities
    decoded, not trimmed); ``variants`` and ``steps`` keep the nested children,
    each leaf reduced to its first text.
    """
    # ``fichas`` is NULL for rejected responses. The outer explode plus a filter on the
    # generated column keeps the optimizer from pushing a predicate on the parsed body
    # below the parse, which would run the XML parser once per predicate and before
    # the rows are spread over the cores.
    rows = shredded.select(*RESPONSE_COLUMNS, F.posexplode_outer("fichas").alias("record_pos", "f")) \
        .where(F.col("f").isNotNull())
    return rows.select(*RESPONSE_COLUMNS, F.col("record_pos").cast("int").alias("record_pos"),
                       *record_fields(F.col("f")))


def record_fields(f: Column) -> list[Column]:
    """The columns of one parsed record."""
    return [
        f["_idcatalogo"].alias("catalog_id"),
        f["_relevancia"].alias("relevance_text"),
        *[_first(f[t]).alias(t) for t in RECORD_TAGS],
        _flat_variants(f).alias("variants"),
        _first_route_steps(f).alias("steps"),
    ]


def parse_records(responses: DataFrame, dedupe: bool = True,
                  record_path: tuple[str, str] = ("resultados", "ficha")) -> DataFrame:
    """Every record of every accepted response, in nested form, replays once."""
    if dedupe:
        responses = drop_replays(responses)
    return explode_records(shred_responses(responses, record_path))


def accepted_records(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records of accepted responses whose stripped name is not blank."""
    return parse_records(responses, dedupe).where(blank_to_null("nombre").isNotNull())


def parse_feed_records(responses: DataFrame) -> DataFrame:
    """The flat records table: one row per record, raw text, counts of children."""
    records = parse_records(responses)
    return records.select(
        "response_seq", "record_pos", "id", "catalog_id", "relevance_text", "nombre",
        "descripcion", "descripcioncorta", "marca", "logo_marca", "familia", "subfamilia",
        "proveedor", "proveedor_cif", "thumb", "img280x240", "img500x500", "amp",
        F.size("variants").cast("int").alias("n_variants"),
        F.size("steps").cast("int").alias("n_steps"),
    )


def split_rejects(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed responses into accepted records and quarantined rows.

    Rejected responses carry reason 'status', 'empty' or 'malformed' and a NULL
    record_pos; records of a parsed body without a (non-blank) name are rejected
    with reason 'no_name' and their position. Everything else is accepted, so the
    two outputs together cover the whole input. Replays count once.
    """
    return split_shredded(shred_responses(drop_replays(responses)))


def split_shredded(shredded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``split_rejects`` over responses already shredded (and possibly checkpointed)."""
    records = explode_records(shredded)
    accepted = records.where(blank_to_null("nombre").isNotNull())
    # One outcome per rejected response, else one per record (NULL when accepted).
    # Exploding them in one pass reads each parsed body once; the filter is on the
    # generated column, so it stays above the parse.
    outcome = F.when(F.col("reason").isNotNull(), F.array(F.struct(
        F.col("reason").alias("reason"), F.lit(None).cast("int").alias("record_pos")))).otherwise(
        F.transform("fichas", lambda f, i: F.struct(
            F.when(blank_to_null(_first(f["nombre"])).isNull(), F.lit("no_name")).alias("reason"),
            i.cast("int").alias("record_pos"))))
    rejects = (shredded.select("response_seq", "status", "strategy", "term",
                               F.explode_outer(outcome).alias("o"))
               .where(F.col("o.reason").isNotNull())
               .select("response_seq", F.col("o.record_pos").alias("record_pos"),
                       F.col("o.reason").alias("reason"), "status", "strategy", "term"))
    return accepted, rejects


def reject_table(responses: DataFrame) -> DataFrame:
    return split_rejects(responses)[1]


def read_feed_xml(spark, path: str, row_tag: str = "ficha") -> DataFrame:
    """Records straight from XML files, one row per ``ficha`` at any depth.

    The declared all-string schema is used (nothing is inferred) and malformed
    records land in ``_corrupt_record``. File reads carry no arrival order, so a
    merge must order records some other way; landed responses go through
    ``parse_records`` instead, which keeps it.
    """
    schema = T.StructType(list(RECORD_SCHEMA.fields) + [T.StructField("_corrupt_record", S)])
    return (spark.read.schema(schema).option("rowTag", row_tag)
            .options(**_XML_OPTIONS).xml(path))


def attach_responses(keys: DataFrame, landed: DataFrame) -> DataFrame:
    """Pair each crawl key (strategy, term) with its latest landed response.

    Instead of one request per key, the keys are joined to what has landed; keys
    without a response keep NULL response columns, which is the work still to do.
    """
    latest = (landed.groupBy("strategy", "term")
              .agg(F.max_by(F.struct(*[c for c in landed.columns if c not in ("strategy", "term")]),
                            F.col("response_seq")).alias("_r")))
    joined = keys.join(latest, ["strategy", "term"], "left")
    return joined.select(*keys.columns, "_r.*")
