"""Plain-Python statements of the feed jobs, row by row, used only by the tests.

Each function takes landed responses as a list of dicts (one per row of
``feed_responses``) and returns rows as tuples in the column order of the Spark
job it checks. The XML is parsed with the standard library, one body at a time,
so these are slow but independent of the Spark implementation.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from decimal import Decimal, InvalidOperation, ROUND_HALF_UP

RECORD_TAGS = ("id", "nombre", "descripcion", "descripcioncorta", "marca", "logo_marca", "familia",
               "subfamilia", "proveedor", "proveedor_cif", "thumb", "img280x240", "img500x500", "amp")
VARIANT_TAGS = ("ean", "ean13", "gtin", "codigo_barras", "sku", "codigo", "ref", "referencia", "pvp",
                "descripcion", "cantidad", "envase")
LONG_MAX = 2 ** 63 - 1


def strip(s):
    """White-space strip as the jobs do it: Unicode white space plus U+001C-U+001F."""
    return None if s is None else s.strip()


def blank_to_none(s):
    s = strip(s)
    return s if s else None


def unique_responses(rows):
    """One row per response_seq (replays are exact copies)."""
    seen = {}
    for r in rows:
        seen.setdefault(r["response_seq"], r)
    return list(seen.values())


def reason_of(r):
    if r["status"] != 200:
        return "status", None
    body = r["body"]
    if body is None or body.strip() == "":
        return "empty", None
    try:
        return None, ET.fromstring(body)
    except ET.ParseError:
        return "malformed", None


def _first_text(el, tag):
    child = el.find(tag)
    if child is None:
        return None
    return child.text or ""


def _variants(ficha):
    out = []
    for refs in ficha.findall("referencias"):
        for v in refs.findall("referencia"):
            out.append({t: _first_text(v, t) for t in VARIANT_TAGS})
    return out


def _steps(ficha):
    aecoc = ficha.find("aecoc")
    if aecoc is None:
        return []
    ruta = aecoc.find("ruta")
    if ruta is None:
        return []
    return [(_first_text(p, "aecocid"), _first_text(p, "nombre")) for p in ruta.findall("paso")]


def records(rows):
    """Every record of every accepted response: dicts with their key and children."""
    out = []
    for r in unique_responses(rows):
        why, root = reason_of(r)
        if why:
            continue
        pos = 0
        for res in root.findall("resultados"):
            for f in res.findall("ficha"):
                rec = {t: _first_text(f, t) for t in RECORD_TAGS}
                rec.update(response_seq=r["response_seq"], record_pos=pos, term=r["term"],
                           strategy=r["strategy"], catalog_id=f.get("idcatalogo"),
                           relevance_text=f.get("relevancia"), variants=_variants(f), steps=_steps(f))
                out.append(rec)
                pos += 1
    return out


def named(recs):
    return [r for r in recs if blank_to_none(r["nombre"]) is not None]


def parse_feed_records(rows):
    return [(r["response_seq"], r["record_pos"], *[r[t] for t in ("id", "catalog_id", "relevance_text")],
             *[r[t] for t in RECORD_TAGS[1:]], len(r["variants"]), len(r["steps"]))
            for r in records(rows)]


def split_rejects(rows):
    out = []
    for r in unique_responses(rows):
        why, root = reason_of(r)
        if why:
            out.append((r["response_seq"], None, why, r["status"], r["strategy"], r["term"]))
    for rec in records(rows):
        if blank_to_none(rec["nombre"]) is None:
            r = next(x for x in rows if x["response_seq"] == rec["response_seq"])
            out.append((rec["response_seq"], rec["record_pos"], "no_name", r["status"], r["strategy"], r["term"]))
    return out


def source_id(rec):
    s = strip(rec["id"])
    if s is not None and re.fullmatch(r"[+-]?[0-9]+", s):
        v = int(s)
        if v != 0 and -LONG_MAX - 1 <= v <= LONG_MAX:
            return v, "id"
    c = rec["catalog_id"]
    if c is not None and re.fullmatch(r"[0-9]+", c) and int(c) <= LONG_MAX:
        return int(c), "catalog"
    return None, "none"


def resolve_source_ids(rows):
    return [(r["response_seq"], r["record_pos"], *source_id(r)) for r in named(records(rows))]


def variant_tags(v):
    return {t: strip(x) for t, x in v.items() if x is not None and strip(x) != ""}


def feed_variants(rows):
    out = []
    for r in records(rows):
        for i, v in enumerate(r["variants"]):
            tags = variant_tags(v)
            if tags:
                out.append((r["response_seq"], r["record_pos"], i, tags))
    return out


IMAGE_SLOTS = ("thumb", "img280x240", "img500x500", "amp")
MAIN_PRIORITY = ("img500x500", "amp", "img280x240", "thumb")


def main_image(r):
    for t in MAIN_PRIORITY:
        u = blank_to_none(r[t])
        if u is not None:
            return u
    return None


def feed_images(rows):
    out = []
    for r in named(records(rows)):
        main = main_image(r)
        for slot in IMAGE_SLOTS:
            u = blank_to_none(r[slot])
            if u is not None:
                out.append((r["response_seq"], r["record_pos"], slot, u, u == main))
    return out


def kept_steps(r):
    kept, parent = [], None
    for code, name in r["steps"]:
        if code is None or name is None:
            continue
        code, name = strip(code), strip(name)
        if not code or not name:
            continue
        level = len(code) // 2 if re.fullmatch(r"[0-9]+", code) else 0
        kept.append((len(kept), code, name, parent, level))
        parent = code
    return kept


def feed_category_paths(rows):
    return [(r["response_seq"], r["record_pos"], *s) for r in named(records(rows)) for s in kept_steps(r)]


def gtin_valid(code):
    """Eight or 12-14 digits that, from the right, weighted 1, 3, 1, 3, ..., add up to tens."""
    return len(code) in (8, 12, 13, 14) and (
        sum(map(int, code[::-1][::2])) + 3 * sum(map(int, code[::-1][1::2]))) % 10 == 0


def mined(r):
    """The record's valid barcodes, 13 digits first, then 8, 12 and 14."""
    def words(text):
        return [w for w in re.split(r"\W+", text or "") if w.isascii() and w.isdigit()]

    found = {}
    for v in r["variants"]:
        whole = [strip(v[t]) for t in ("ean", "ean13", "gtin", "codigo_barras")]
        found |= dict.fromkeys(w for w in whole if w and words(w) == [w])
        found |= dict.fromkeys(w for t in ("sku", "codigo", "ref", "referencia") for w in words(v[t]))
    found |= dict.fromkeys(w for t in ("nombre", "descripcion", "descripcioncorta") for w in words(r[t]))
    return [c for length in (13, 8, 12, 14) for c in found if len(c) == length and gtin_valid(c)]


def mine_gtins(rows):
    return [(r["response_seq"], r["record_pos"], mined(r)) for r in records(rows)]


PACKAGING = (("unit", ("unidad", "unit", "ud", "individual", "single")), ("pack", ("pack", "blister", "blist")),
             ("box", ("caja", "box", "carton")), ("pallet", ("pallet", "pale")))


def packaging(tags):
    text = " ".join(tags[t] for t in ("ref", "descripcion", "cantidad", "envase") if t in tags).lower()
    kind = next((k for k, words in PACKAGING if any(w in text for w in words)), "unit")
    qty = 1
    if kind in ("pack", "box"):
        words = ("pack", "blister") if kind == "pack" else ("caja", "box")
        alt = "|".join(rf"{w}\s*([0-9]+)|([0-9]+)\s*{w}" for w in words)
        m = re.search(alt, text)
        if m:
            qty = int(next(g for g in m.groups() if g is not None))
    return kind, qty


def classify_packaging(rows):
    return [(s, p, i, *packaging(tags)) for s, p, i, tags in feed_variants(rows)]


def parse_decimal(text, digits=12):
    if text is None:
        return None
    t = strip(text).replace(",", ".")
    if not re.fullmatch(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** (digits - 2) else None


def parse_decimals(rows):
    return [(s, p, i, tags["pvp"], parse_decimal(tags["pvp"])) for s, p, i, tags in feed_variants(rows)
            if "pvp" in tags]


def clean_family(s):
    s = blank_to_none(s)
    return None if s is None or s.lower() == "otros" else s


def product_fields(r):
    """The per-record values that the product merge takes."""
    desc = r["descripcion"] if r["descripcion"] else r["descripcioncorta"]
    first = r["variants"][0] if r["variants"] else {}
    return {
        "name": blank_to_none(r["nombre"]),
        "description": strip(desc) if desc is not None else None,
        "brand": blank_to_none(r["marca"]),
        "family": clean_family(r["subfamilia"]) or clean_family(r["familia"]),
        "ean": (mined(r) or [None])[0],
        "price": parse_decimal(first.get("pvp")),
        "image_url": main_image(r),
        "thumb_url": blank_to_none(r["thumb"]),
        "supplier_name": blank_to_none(r["proveedor"]),
        "supplier_cif": blank_to_none(r["proveedor_cif"]),
        "relevance": parse_decimal(r["relevance_text"], 5),
        "catalog_id": r["catalog_id"],
    }


PRODUCT_COLUMNS = ("name", "description", "brand", "family", "ean", "price", "image_url", "thumb_url",
                   "supplier_name", "supplier_cif", "relevance", "catalog_id")


def rebuild_catalog(rows):
    """Products merged by source id in arrival order, from no stored catalog."""
    recs = sorted(named(records(rows)), key=lambda r: (r["response_seq"], r["record_pos"]))
    merged, loose = {}, []
    for r in recs:
        sid, _ = source_id(r)
        vals = product_fields(r)
        if sid is None:
            loose.append((None, *[vals[c] for c in PRODUCT_COLUMNS], True))
            continue
        cur = merged.setdefault(sid, dict.fromkeys(PRODUCT_COLUMNS))
        cur["name"] = vals["name"]
        for c in PRODUCT_COLUMNS[1:]:
            if vals[c] is not None:
                cur[c] = vals[c]
    return [(sid, *[v[c] for c in PRODUCT_COLUMNS], True) for sid, v in merged.items()] + loose


# --- merges against a stored catalog -------------------------------------------------------
# ``cat`` maps table names (cat_products, cat_brands, ...) to lists of row dicts.

def _by_id(rows, key):
    return {r[key]: r for r in rows}


def ingest_feed(rows, cat):
    brands = _by_id(cat["cat_brands"], "brand_id")
    fams = _by_id(cat["cat_families"], "family_id")
    merged, loose = {}, []
    for p in sorted(cat["cat_products"], key=lambda r: r["product_id"]):
        vals = {c: p.get(c) for c in PRODUCT_COLUMNS}
        vals["brand"] = brands.get(p["brand_id"], {}).get("name")
        vals["family"] = fams.get(p["family_id"], {}).get("name")
        if p["source_id"] is None:
            loose.append((None, *[vals[c] for c in PRODUCT_COLUMNS], False))
            continue
        cur = merged.setdefault(p["source_id"], [dict.fromkeys(PRODUCT_COLUMNS), False])
        cur[0]["name"] = vals["name"]
        for c in PRODUCT_COLUMNS[1:]:
            if vals[c] is not None:
                cur[0][c] = vals[c]
    recs = sorted(named(records(rows)), key=lambda r: (r["response_seq"], r["record_pos"]))
    for r in recs:
        sid, _ = source_id(r)
        vals = product_fields(r)
        if sid is None:
            loose.append((None, *[vals[c] for c in PRODUCT_COLUMNS], True))
            continue
        cur = merged.setdefault(sid, [dict.fromkeys(PRODUCT_COLUMNS), True])
        cur[0]["name"] = vals["name"]
        for c in PRODUCT_COLUMNS[1:]:
            if vals[c] is not None:
                cur[0][c] = vals[c]
    return [(sid, *[v[c] for c in PRODUCT_COLUMNS], new) for sid, (v, new) in merged.items()] + loose


def _ordered_records(rows):
    return sorted(named(records(rows)), key=lambda r: (r["response_seq"], r["record_pos"]))


def merge_brands(rows, cat):
    out = {}
    for b in sorted(cat["cat_brands"], key=lambda r: r["brand_id"]):
        cur = out.setdefault(b["name"], {"logo": None, "sid": b["source_id"], "new": False})
        if b["logo_url"] is not None:
            cur["logo"] = b["logo_url"]
    for r in _ordered_records(rows):
        name = blank_to_none(r["marca"])
        if name is None:
            continue
        cur = out.setdefault(name, {"logo": None, "sid": None, "new": True})
        logo = blank_to_none(r["logo_marca"])
        if logo is not None:
            cur["logo"] = logo
    return [(n, v["logo"], v["sid"], v["new"]) for n, v in out.items()]


def merge_families(rows, cat):
    fams = _by_id(cat["cat_families"], "family_id")
    out = {}

    def upsert(name, parent, new):
        cur = out.setdefault(name, {"parent": None, "new": new})
        if parent is not None:
            cur["parent"] = parent

    for f in sorted(cat["cat_families"], key=lambda r: r["family_id"]):
        upsert(f["name"], fams.get(f["parent_id"], {}).get("name"), False)
    for r in _ordered_records(rows):
        fam, sub = clean_family(r["familia"]), clean_family(r["subfamilia"])
        if fam is not None:
            upsert(fam, None, True)
        if sub is not None:
            upsert(sub, fam, True)
    return [(n, v["parent"], v["new"]) for n, v in out.items()]


def merge_categories(rows, cat):
    cats = _by_id(cat["cat_categories"], "category_id")
    out = {}

    def upsert(code, name, level, parent, new):
        cur = out.setdefault(code, {"parent": None, "new": new})
        cur["name"], cur["level"] = name, level
        if parent is not None:
            cur["parent"] = parent

    for c in sorted(cat["cat_categories"], key=lambda r: r["category_id"]):
        upsert(c["aecoc_id"], c["name"], c["level"], cats.get(c["parent_id"], {}).get("aecoc_id"), False)
    for r in _ordered_records(rows):
        for _, code, name, parent, level in kept_steps(r):
            upsert(code, name, level, parent, True)
    return [(k, v["name"], v["level"], v["parent"], v["new"]) for k, v in out.items()]


def _stored_source_ids(cat):
    return {p["product_id"]: p["source_id"] for p in cat["cat_products"] if p["source_id"] is not None}


def link_categories(rows, cat):
    sids = _stored_source_ids(cat)
    codes = {c["category_id"]: c["aecoc_id"] for c in cat["cat_categories"]}
    out = {(sids[l["product_id"]], codes[l["category_id"]]) for l in cat["cat_product_categories"]
           if l["product_id"] in sids and l["category_id"] in codes}
    for r in _ordered_records(rows):
        sid, _ = source_id(r)
        if sid is not None:
            out |= {(sid, code) for _, code, _, _, _ in kept_steps(r)}
    return list(out)


def _main_images(rows, cat):
    return {p[0]: p[7] for p in ingest_feed(rows, cat) if p[0] is not None}


def merge_images(rows, cat):
    sids = _stored_source_ids(cat)
    pairs = {(sids[i["product_id"]], i["url"]) for i in cat["cat_images"] if i["product_id"] in sids}
    for r in _ordered_records(rows):
        sid, _ = source_id(r)
        if sid is None:
            continue
        for slot in IMAGE_SLOTS:
            u = blank_to_none(r[slot])
            if u is not None:
                pairs.add((sid, u))
    main = _main_images(rows, cat)
    return [(s, u, main.get(s) == u) for s, u in pairs]


def merge_product_eans(rows, cat):
    sids = _stored_source_ids(cat)
    products = {p[0]: p[5] for p in ingest_feed(rows, cat) if p[0] is not None}
    out = {}

    def upsert(key, kind, qty, primary):
        cur = out.setdefault(key, {"kind": None, "qty": None, "primary": False})
        if kind is not None:
            cur["kind"] = kind
        if qty is not None:
            cur["qty"] = qty
        cur["primary"] = cur["primary"] or bool(primary)

    for e in sorted(cat["cat_eans"], key=lambda r: r["ean_row_id"]):
        if e["product_id"] in sids:
            upsert((sids[e["product_id"]], e["ean"]), e["packaging_type"], e["quantity"], e["is_primary"])
    for r in _ordered_records(rows):
        sid, _ = source_id(r)
        if sid is None:
            continue
        for v in r["variants"]:
            tags = variant_tags(v)
            if "ean" not in tags:
                continue
            kind, qty = packaging(tags)
            upsert((sid, tags["ean"]), kind, qty, tags["ean"] == products.get(sid))
    return [(s, e, v["kind"], v["qty"], v["primary"]) for (s, e), v in out.items()]


# --- barcode harvest and backfill ------------------------------------------------------------

def normalize_lenient(x):
    d = re.sub(r"[^0-9]", "", x)
    return d if len(d) in (8, 12, 13, 14) else None


def normalize_strict(x):
    t = x.strip()
    if not re.fullmatch(r"[0-9][0-9 -]{6,20}", t):
        return None
    return normalize_lenient(t)


def _distinct(values):
    out = []
    for v in values:
        if v is not None and v not in out:
            out.append(v)
    return out


def harvest_codes(root, mode="lenient"):
    norm = normalize_lenient if mode == "lenient" else normalize_strict
    variant = [e.text for refs in root.iter("referencias") for ref in refs.findall("referencia")
               for e in ref.findall("ean") if e.text]
    codes = _distinct(norm(t) for t in variant)
    if not codes:
        codes = _distinct(norm(e.text) for e in root.iter("ean") if e.text)
    return codes


def harvest_barcodes(rows, mode="lenient"):
    out = []
    for r in unique_responses(rows):
        why, root = reason_of(r)
        if not why:
            out.append((r["response_seq"], r["term"], harvest_codes(root, mode)))
    return out


def best_code(codes):
    for n in (13, 14, 12, 8):
        for c in codes:
            if len(c) == n:
                return c
    return codes[0] if codes else None


def prefer_barcode(rows):
    return [(s, best_code(codes)) for s, _, codes in harvest_barcodes(rows)]


def backfill_barcodes(rows, cat):
    lookups = {}
    for r in unique_responses(rows):
        if r["strategy"] == "ean":
            key = strip(r["term"])
            if key not in lookups or lookups[key]["response_seq"] < r["response_seq"]:
                lookups[key] = r
    out = []
    for p in cat["cat_products"]:
        if p["ean"] is not None or p["source_id"] is None:
            continue
        r = lookups.get(str(p["source_id"]))
        if r is None:
            out.append((p["product_id"], p["source_id"], "no-content", None))
            continue
        why, root = reason_of(r)
        if why:
            out.append((p["product_id"], p["source_id"], "no-content", None))
            continue
        best = best_code(harvest_codes(root))
        out.append((p["product_id"], p["source_id"], "updated" if best else "no-ean", best))
    return out


def ingest_summary(rows):
    groups = {}
    for r in unique_responses(rows):
        g = groups.setdefault((r["run_id"], r["strategy"], r["term"]), [0, 0, 0, [], ])
        g[0] += 1
        why, root = reason_of(r)
        if why:
            g[1] += 1
        else:
            g[2] += sum(1 for res in root.findall("resultados") for f in res.findall("ficha")
                        if blank_to_none(_first_text(f, "nombre")) is not None)
        g[3].append(r["fetched_at"])
    return [(*k, g[0], g[1], g[2], min(g[3]), max(g[3])) for k, g in groups.items()]


# --- legacy catalog documents ------------------------------------------------------------------

MASTER_LISTS = (("brand", "marcas", "marca"), ("family", "familias", "familia"),
                ("subfamily", "subfamilias", "subfamilia"))


def _parse(body):
    try:
        return ET.fromstring(body)
    except ET.ParseError:
        return None


def read_master_data(docs):
    out = {}
    for d in sorted((d for d in docs if d["kind"] == "master"), key=lambda d: d["doc_id"]):
        root = _parse(d["body"])
        if root is None:
            continue
        for kind, container, item in MASTER_LISTS:
            for c in root.findall(container):
                for e in c.findall(item):
                    ident = blank_to_none(_first_text(e, "id"))
                    if ident is None:
                        continue
                    parent = strip(_first_text(e, "familia_id")) if kind == "subfamily" else None
                    out[(kind, ident)] = (strip(_first_text(e, "nombre")), parent)
    return [(k, i, n, p) for (k, i), (n, p) in out.items()]


def read_product_pages(docs, max_pages=100):
    pages = sorted((d for d in docs if d["kind"] == "page" and d["page_no"] is not None
                    and 1 <= d["page_no"] <= max_pages), key=lambda d: d["page_no"])
    items_of = []
    for d in pages:
        root = _parse(d["body"])
        items = [] if root is None else [p for c in root.findall("productos") for p in c.findall("producto")]
        items_of.append((d["page_no"], items))
    stop = min((n for n, items in items_of if not items), default=None)
    out = {}
    for n, items in items_of:
        if stop is not None and n >= stop:
            continue
        for p in items:
            ident = blank_to_none(_first_text(p, "id"))
            if ident is None:
                continue
            name = (blank_to_none(_first_text(p, "nombre")) or blank_to_none(_first_text(p, "descripcion_corta"))
                    or "(sin nombre)")
            out[ident] = (name, blank_to_none(_first_text(p, "marca_id")),
                          blank_to_none(_first_text(p, "familia_id")),
                          blank_to_none(_first_text(p, "subfamilia_id")), strip(_first_text(p, "descripcion")))
    return [(i, *v) for i, v in out.items()]


def ingest_legacy(docs, max_pages=100):
    master = {(k, i): n for k, i, n, _ in read_master_data(docs)}
    return [(i, name, master.get(("brand", b)), master.get(("family", f)), master.get(("subfamily", s)), desc)
            for i, name, b, f, s, desc in read_product_pages(docs, max_pages)]
