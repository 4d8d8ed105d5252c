"""Plain-Python restatements of the readers, used only to check the Spark jobs.

They follow the same written rules, one document or line at a time, and are
deliberately simple rather than fast.
"""

from __future__ import annotations

import json
import re

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"


def _prefixed(term, ctx):
    if ":" not in term:
        return term
    pfx, rest = term.split(":", 1)
    if pfx == "_" or rest.startswith("//") or pfx.startswith("@"):
        return term
    ns = ctx.get(pfx)
    if isinstance(ns, str):
        return ns + rest
    return term


def _vocab_term(term, ctx):
    if ":" in term:
        return _prefixed(term, ctx)
    v = ctx.get("@vocab")
    return v + term if isinstance(v, str) else None


def _node_id(term, ctx, doc_id):
    if term.startswith("_:"):
        return f"_:d{doc_id}_{term[2:]}"
    return _prefixed(term, ctx)


class Unsupported(Exception):
    pass


def jsonld_document_triples(doc_id, body):
    """Return ('ok', triples) or ('unreadable'|'unsupported', [])."""
    try:
        top = json.loads(body)
    except ValueError:
        return "unreadable", []
    if not isinstance(top, dict):
        return "unsupported", []
    ctx = top.get("@context") if isinstance(top.get("@context"), dict) else {}
    lang = ctx.get("@language")
    lang = lang.lower() if isinstance(lang, str) else None
    if "@graph" in top:
        nodes = top["@graph"] if isinstance(top["@graph"], list) else [top["@graph"]]
    else:
        nodes = [top]
    out = set()
    try:
        for i, n in enumerate(nodes):
            if not isinstance(n, dict) or any(k in n for k in ("@reverse", "@list", "@set")):
                raise Unsupported()
            s = _node_id(n["@id"], ctx, doc_id) if isinstance(n.get("@id"), str) else f"_:d{doc_id}_node{i}"
            types = n.get("@type")
            types = types if isinstance(types, list) else ([types] if types is not None else [])
            for t in types:
                o = _vocab_term(t, ctx)
                if o is not None:
                    out.add((s, RDF_TYPE, o, "iri", None, None))
            for k, v in n.items():
                if k.startswith("@"):
                    continue
                p = _vocab_term(k, ctx)
                for x in (v if isinstance(v, list) else [v]):
                    if isinstance(x, list):
                        raise Unsupported()
                    if isinstance(x, dict):
                        if any(b in x for b in ("@list", "@set", "@reverse")):
                            raise Unsupported()
                        if "@id" in x:
                            o = _node_id(x["@id"], ctx, doc_id)
                            t = (s, p, o, "bnode" if o.startswith("_:") else "iri", None, None)
                        elif "@value" in x:
                            if x["@value"] is None:
                                continue
                            dt = _vocab_term(x["@type"], ctx) if "@type" in x else None
                            lg = x.get("@language")
                            t = (s, p, str(x["@value"]), "literal", dt, lg.lower() if lg else None)
                        else:
                            raise Unsupported()
                    elif isinstance(x, str):
                        t = (s, p, x, "literal", None, lang)
                    else:
                        continue
                    if p is not None:
                        out.add(t)
    except Unsupported:
        return "unsupported", []
    return "ok", sorted(out, key=lambda r: tuple("" if c is None else c for c in r))


def jsonld_scan_rows(rows):
    """rows: iterable of (doc_id, batch, body) -> set of 7-tuples."""
    result = set()
    for doc_id, batch, body in rows:
        status, triples = jsonld_document_triples(doc_id, body)
        for t in triples:
            result.add((batch,) + t)
    return result


_IRI = r'<([^ <>"]*)>'
_BNODE = r"(_:\S+?)"
_NT = re.compile(
    r"^(?:" + _IRI + "|" + _BNODE + r")[ \t]+" + _IRI + r"[ \t]+(?:" + _IRI + "|" + _BNODE
    + r'|"((?:[^"\\]|\\.)*)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^' + _IRI + r")?)[ \t]*\.$"
)


def _unescape(text):
    out, i = [], 0
    simple = {"t": "\t", "n": "\n", "r": "\r", "b": "\b", "f": "\f", '"': '"', "'": "'", "\\": "\\"}
    while i < len(text):
        c = text[i]
        if c == "\\" and i + 1 < len(text):
            n = text[i + 1]
            if n == "U" and re.fullmatch(r"[0-9A-Fa-f]{8}", text[i + 2:i + 10] or ""):
                out.append(chr(int(text[i + 2:i + 10], 16)))
                i += 10
                continue
            if n == "u" and re.fullmatch(r"[0-9A-Fa-f]{4}", text[i + 2:i + 6] or ""):
                out.append(chr(int(text[i + 2:i + 6], 16)))
                i += 6
                continue
            if n in simple:
                out.append(simple[n])
                i += 2
                continue
            out.append(text[i:i + 2])
            i += 2
            continue
        out.append(c)
        i += 1
    return "".join(out)


def nt_line_triple(line):
    """Return a 6-tuple, 'skip' for empty/comment lines, or None when malformed."""
    t = re.sub(r"^[ \t]+", "", line)
    t = re.sub(r"[ \t\r]+$", "", t)
    if t == "" or t.startswith("#"):
        return "skip"
    m = _NT.match(t)
    if not m:
        return None
    s_iri, s_b, p, o_iri, o_b, lit, lang, dt = m.groups()
    s = s_iri if s_iri is not None else s_b
    if o_iri is not None:
        return (s, p, o_iri, "iri", None, None)
    if o_b is not None:
        return (s, p, o_b, "bnode", None, None)
    return (s, p, _unescape(lit), "literal", dt, lang.lower() if lang else None)


def ntriples_scan_rows(rows):
    """rows: iterable of (batch, line) -> (set of 7-tuples, {batch: malformed})."""
    triples, bad = set(), {}
    for batch, line in rows:
        t = nt_line_triple(line)
        if t == "skip":
            continue
        if t is None:
            bad[batch] = bad.get(batch, 0) + 1
            continue
        triples.add((batch,) + t)
    return triples, bad


_CSV_FIELD = re.compile(r',("(?:[^"]|"")*"|[^,]*)')


def csv_fields(text):
    out = []
    for m in _CSV_FIELD.finditer("," + text):
        f = m.group(1)
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def csv_rows(lines):
    """lines: (line_id, file, line_no, line) -> (good rows, bad rows) as the CSV rules state."""
    headers, body = {}, []
    for line_id, file, line_no, line in lines:
        if line_no == 1:
            if file not in headers or line_id < headers[file][0]:
                headers[file] = (line_id, line)
        elif line_no > 1:
            body.append((file, line_no, line))
    cols = {}
    for file, (_, line) in headers.items():
        text = re.sub(r"\r+$", "", line)
        text = re.sub(r"^﻿", "", text)
        text = re.sub(r"^\s+|\s+$", "", text)
        cols[file] = [re.sub(r"^\s+|\s+$", "", c).lower() for c in csv_fields(text)]
    good, bad = [], []
    for file, line_no, line in body:
        if file not in cols:
            continue
        text = re.sub(r"\r+$", "", line)
        if re.fullmatch(r"\s*", text):
            continue
        fields, names = csv_fields(text), cols[file]

        def get(name):
            if name not in names:
                return None
            v = fields[names.index(name)] if names.index(name) < len(fields) else None
            return None if v == "" else v

        if len(fields) != len(names):
            bad.append((file, line_no, line, "field_count"))
            continue
        age = get("age")
        if age is not None and not (re.fullmatch(r"-?[0-9]+", age) and -(2 ** 31) <= int(age) < 2 ** 31):
            bad.append((file, line_no, line, "bad_age"))
            continue
        good.append((file, line_no, get("name"), get("place"), None if age is None else int(age)))
    return good, bad
