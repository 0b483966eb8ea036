"""Brute-force, single-process versions of the core jobs, for comparison in tests.

They follow the jobs' definitions literally with Python's ``json``, ``re``,
``html`` and ``decimal`` on lists of dicts, so a planning or dialect mistake in
the Spark version shows up as a difference.
"""

from __future__ import annotations

import datetime as dt
import html
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from wattlens.operators import descriptions as D
from wattlens.operators.site_rules import FIELDS, POWER_BLOCK, RULES

NINE = Decimal("1e-9")
LIMIT = Decimal("1e9")


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def price(text):
    """Text to a decimal(18,9) value, or None when unreadable or too large."""
    if text is None:
        return None
    try:
        v = Decimal(str(text).replace(",", "."))
    except InvalidOperation:
        return None
    if not v.is_finite():
        return None
    v = v.quantize(NINE, rounding=ROUND_HALF_UP)
    return v if abs(v) < LIMIT else None


def first_in_range(text, patterns, lo, hi, flags=re.I):
    if text is None:
        return None
    lo, hi = Decimal(str(lo)), Decimal(str(hi))
    for p in patterns:
        for m in re.finditer(p, text, flags):
            v = price(m.group(1))
            if v is not None and lo <= v <= hi:
                return v
    return None


def _latest(rows, key, usable=lambda r: True):
    best = {}
    for r in rows:
        if not usable(r):
            continue
        k = key(r)
        order = (r["fetched_ts"], r["body"] is not None, r["body"] or "")
        if k not in best or order > best[k][0]:
            best[k] = (order, r)
    return {k: v[1] for k, v in best.items()}


def _json(body):
    if body is None:
        return False, None
    try:
        return True, json.loads(body)
    except ValueError:
        return False, None


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    if isinstance(v, str):
        return v
    return json.dumps(v)


def scan_offers(lists):
    def entries(r):
        ok, doc = _json(r["body"])
        if not ok or not isinstance(doc, dict):
            return None
        arr = doc.get("resultadoComparador")
        return arr if isinstance(arr, list) else None

    parsed = [dict(r, _entries=entries(r)) for r in lists]
    eff = _latest(parsed, lambda r: (r["run_id"], r["profile_id"]), lambda r: r["_entries"] is not None)
    out = {}
    for (run, prof), r in eff.items():
        rows = []
        for pos, e in enumerate(r["_entries"]):
            e = e if isinstance(e, dict) else {}
            rows.append(dict(run_id=run, profile_id=prof, pos=pos, offer_id=_as_text(e.get("id")),
                             retailer=_as_text(e.get("comercializadora")), name=_as_text(e.get("oferta")),
                             tariff_type=_as_text(e.get("tipoElectricidad")),
                             single_rate=e.get("tienePrecioUnico") == "S"))
        out[(run, prof)] = rows
    return out


def scan_details(details):
    def text(r):
        ok, doc = _json(r["body"])
        if not ok:
            return False, None
        c = doc.get("caracteristicas") if isinstance(doc, dict) else None
        if isinstance(c, dict):
            inner = c.get("caracteristicas")
            return True, inner if isinstance(inner, str) else None
        if isinstance(c, (str, bool, int, float)):
            return True, _as_text(c)
        return True, None

    parsed = []
    for r in details:
        ok, t = text(r)
        parsed.append(dict(r, _ok=ok, _text=t))
    eff = _latest(parsed, lambda r: (r["run_id"], r["profile_id"], r["offer_id"]), lambda r: r["_ok"])
    return {k: r["_text"] for k, r in eff.items()}


def offer_prices(text):
    if not text:
        return None, None, None
    t = text.replace("\xa0", " ")
    mp = re.search(D.POWER_HEADER, t, re.I)
    me = re.search(D.ENERGY_HEADER, t, re.I)
    power = energy = t
    if mp and me:
        if mp.start() < me.start():
            power, energy = t[mp.start():me.start()], t[me.start():]
        else:
            energy, power = t[me.start():mp.start()], t[mp.start():]
    elif mp:
        power = t[mp.start():]
    elif me:
        energy = t[me.start():]
    e = first_in_range(energy, D.ENERGY_PATTERNS, *D.ENERGY_RANGE)
    p1 = first_in_range(power, D.P1_PATTERNS, *D.POWER_RANGE)
    p2 = first_in_range(power, D.P2_PATTERNS, *D.POWER_RANGE)
    return e, p1, p2 if p2 is not None else p1


def discount(text, rule):
    if rule is None or text is None or rule not in D.DISCOUNT_PATTERNS:
        return None
    m = re.search(D.DISCOUNT_PATTERNS[rule], text, re.I)
    return price(m.group(1)) if m else None


def regulator_prices(lists, details, catalog):
    offers = scan_offers(lists)
    texts = scan_details(details)
    out = {}
    for run, prof in {(r["run_id"], r["profile_id"]) for r in lists}:
        listing = offers.get((run, prof), [])
        for s in catalog:
            key = s["legal_key"]
            cands = [o for o in listing if o["tariff_type"] == "TE" and key
                     and key in (o["retailer"] or "").upper()]
            if s["exclude"]:
                cands = [o for o in cands if not re.search(s["exclude"], (o["name"] or "").lower())]
            row = dict(offer_id=None, offer_name=None, e=None, p1=None, p2=None)
            single = [o for o in cands if o["single_rate"]]
            if not cands:
                row["status"] = "no_offer"
            elif not single:
                row["status"] = "no_single_rate"
            else:
                search = s["search"]
                pick = next((o for o in single if search is not None
                             and search.lower() in (o["name"] or "").lower()), single[0])
                row.update(offer_id=pick["offer_id"], offer_name=pick["name"])
                k = (run, prof, pick["offer_id"])
                if k not in texts:
                    row["status"] = "error"
                else:
                    e, p1, p2 = offer_prices(texts[k])
                    o = discount(texts[k], s["discount_rule"])
                    e = o if o is not None else e
                    row.update(e=e, p1=p1, p2=p2)
                    row["status"] = "ok" if None not in (e, p1, p2) else "partial"
            out[(run, prof, s["supplier_id"])] = row
    return out


def strip(raw):
    return re.sub(r"\s+", " ", re.sub(r"<[^>]+>", " ", raw))


def _power(v, factor):
    if v is None:
        return None
    return (v * factor).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _one_pattern(steps):
    """A search of the rules table as one regular expression, and the fields of its groups."""
    pattern, fields = "", []
    for field, label, reach, gap, whole, least, most, unit, unit_gap, number, _, _, until in steps:
        words = ["".join({" ": r"\s*", '"': r'(?:\\?")?', ":": r"\s*:\s*"}.get(c, "." if c in "áéíóúÁÉÍÓÚ" else re.escape(c)) for c in w)
                 for w in (label, unit)]
        between = f"[^{until}]" if until else r"[\s\S]"
        pattern += (rf"\s*{between}{{0,{reach}}}?" if pattern else "") + (r"(?<!\w)" if label[:1].isalnum() else "") + words[0]
        if number == "none":
            continue
        digits = {"price": rf"[0-9]{{1,{whole}}}[.,][0-9]{{{least},{most}}}", "any": "[0-9.,]+",
                  "script": rf"[0-9]{{0,{whole}}}\.[0-9]{{{least},{most}}}"}[number]
        again = rf"(?P={field})" if field in fields else rf"(?P<{field}>{digits})" if field else digits
        pattern += rf"\s*[\s\S]{{0,{gap}}}?(?<![0-9]){again}(?![0-9])"
        pattern += rf"\s*[^0-9]{{0,{unit_gap}}}?{words[1]}(?!h)" if unit else ""
        fields.append(field)
    return pattern, [f for f in fields if f]


def _search(steps, text, exact_case):
    pattern, fields = _one_pattern(steps)
    low, high = steps[0][10:12]
    for m in re.finditer(pattern, text or "", 0 if exact_case else re.I):
        if low is None or Decimal(str(low)) <= price(m[fields[0]]) <= Decimal(str(high)):
            return {f: m[f] for f in fields}
    return {}


def rule_prices(rule_id, body, asset_body):
    """Web triple of one page (raw body) by its rule, or three Nones."""
    if rule_id is None or body is None:
        return None, None, None
    raw = html.unescape(body)
    sources = {"text": strip(raw), "raw": raw, "asset": html.unescape(asset_body or "")}
    for needs, gate, factor, p2_from_p1, tolerance, searches in dict(RULES).get(rule_id, []):
        texts = {}
        for source, exact_case, steps in searches:
            texts = _search(steps, sources[source], exact_case) | texts
        vals = {f: price(texts.get(f)) for f in FIELDS}
        unreadable = any(texts.get(f) is not None and vals[f] is None for f in FIELDS)
        if unreadable or any(texts.get(f) is None for f in needs):
            continue
        e = vals["e"]
        p1, p2 = _power(vals["p1"], factor), _power(vals["p2"], factor)
        if tolerance is not None:
            near = [m for m in re.findall(POWER_BLOCK, raw) if abs(price(m[2]) - e) < Decimal(str(tolerance))]
            p1, p2 = (_power(price(v), factor) for v in near[0][:2]) if near else (None, None)
        if p2_from_p1 and p2 is None:
            p2 = p1
        in_gate = e is not None and Decimal("0.05") <= e <= Decimal("0.30")
        if gate == "row" and not in_gate:
            continue
        if gate == "field" and not in_gate:
            e = None
        return e, p1, p2
    return None, None, None


def site_prices(runs, pages, catalog):
    latest = _latest([p for p in pages if p["kind"] == "page"], lambda r: (r["run_id"], r["supplier_id"]))
    assets = _latest([p for p in pages if p["kind"] == "asset"], lambda r: (r["run_id"], r["url"]))
    rules = {s["supplier_id"]: s["rule_id"] for s in catalog}
    out = {}
    for run in {r["run_id"] for r in runs}:
        for s in catalog:
            sid, rid = s["supplier_id"], s["rule_id"]
            page = latest.get((run, sid))
            e = p1 = p2 = None
            if rid is not None and page is not None and page["body"] is not None:
                asset = None
                if rid == 15:
                    m = re.search(r"/assets/index-[^\"' >]+\.js", page["body"])
                    if m:
                        origin = re.match(r"^([^/]*//[^/]*)", page["url"]).group(1)
                        a = assets.get((run, origin + m.group(0)))
                        asset = a["body"] if a else None
                e, p1, p2 = rule_prices(rules[sid], page["body"], asset)
            status = "no_rule" if rid is None else ("ok" if e is not None or p1 is not None
                                                    else "not_extracted")
            out[(run, sid)] = dict(status=status, e=e, p1=p1, p2=p2)
    return out


def week_of(ts: dt.datetime) -> dt.date:
    d = ts.astimezone(dt.timezone.utc).date()
    return d - dt.timedelta(days=d.weekday())


def weekly_snapshot(root):
    runs = load(root, "collection_runs")
    catalog = load(root, "supplier_catalog")
    counted = {r["run_id"]: r for r in runs if r["finished_ts"] is not None}
    weeks = {}
    for r in counted.values():
        w = week_of(r["run_ts"])
        if w not in weeks or (r["run_ts"], r["run_id"]) > (weeks[w]["run_ts"], weeks[w]["run_id"]):
            weeks[w] = r
    chosen = {r["run_id"] for r in weeks.values()}
    lists = [r for r in load(root, "offer_lists") if r["profile_id"] == 1 and r["run_id"] in chosen]
    details = [r for r in load(root, "offer_details") if r["profile_id"] == 1 and r["run_id"] in chosen]
    reg = regulator_prices(lists, details, catalog)
    web = site_prices([{"run_id": r} for r in chosen],
                      [p for p in load(root, "site_pages") if p["run_id"] in chosen], catalog)
    prof = next((p for p in load(root, "consumption_profiles") if p["profile_id"] == 1), None)
    out = {}
    for w, run in weeks.items():
        for s in catalog:
            g = reg.get((run["run_id"], 1, s["supplier_id"]), {})
            b = web[(run["run_id"], s["supplier_id"])]
            row = {f"{f}_reg": g.get(f) for f in FIELDS}
            row.update({f"{f}_web": b[f] for f in FIELDS})
            e, p1, p2 = (row[f"{f}_reg"] if row[f"{f}_reg"] is not None else row[f"{f}_web"]
                         for f in FIELDS)
            bill = None
            if e is not None and prof is not None:
                bill = float(e) * prof["kwh"] + float((p1 or 0) + (p2 or 0)) * prof["kw"] / 12
            row["bill_month"] = bill
            row["bill_month_taxed"] = (None if bill is None
                                       else bill * (1 + prof["excise"]) * (1 + prof["vat"]))
            for f, t in (("e", "0.01"), ("p1", "0.05"), ("p2", "0.05")):
                a, c = row[f"{f}_reg"], row[f"{f}_web"]
                row[f"{f}_differs"] = a is not None and c is not None and abs(a - c) > Decimal(t)
            row["power_missing"] = e is not None and (p1 is None or p2 is None)
            out[(w, s["supplier_id"])] = row
    return out
