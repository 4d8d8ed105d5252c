"""Plain-Python graph computations over a set of triples, for checking the Spark jobs."""

from __future__ import annotations

from collections import defaultdict, deque

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
FUND = "https://spec.edmcouncil.org/fibo/ontology/SEC/Funds/CollectiveInvestmentVehicles/FundPortfolio"
HAS_CONSTITUENT = "https://spec.edmcouncil.org/fibo/ontology/FND/Arrangements/Arrangements/hasConstituent"
HAS_TAG = "https://www.omg.org/spec/LCC/Languages/LanguageRepresentation/hasTag"


def portfolios(g):
    return {(b, s) for b, s, p, o, k, d, l in g if p == RDF_TYPE and o == FUND and k == "iri"}


def tags(g):
    out = {}
    for b, s, p, o, k, d, l in g:
        if p == HAS_TAG and k == "literal":
            out[(b, s)] = min(o, out.get((b, s), o))
    return out


def portfolio_positions(g):
    ports, tag = portfolios(g), tags(g)
    pairs = {(b, s, o) for b, s, p, o, k, d, l in g if p == HAS_CONSTITUENT and (b, s) in ports}
    failed = {b for b, s, o in pairs if (b, s) not in tag}
    return {(b, (s, FUND, tag[(b, s)]), (o, HAS_CONSTITUENT)) for b, s, o in pairs if b not in failed}


def closure(g):
    ports = portfolios(g)
    adj = defaultdict(set)
    for b, s, p, o, k, d, l in g:
        if p == HAS_CONSTITUENT and (b, s) in ports and (b, o) in ports:
            adj[(b, s)].add(o)
    out = set()
    for b, s in ports:
        dist, queue = {}, deque([(x, 1) for x in sorted(adj[(b, s)])])
        while queue:
            n, d = queue.popleft()
            if n in dist:
                continue
            dist[n] = d
            queue.extend((x, d + 1) for x in sorted(adj[(b, n)]) if x not in dist)
        out |= {(b, s, n, d) for n, d in dist.items()}
    return out


def components(g):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for b, s, p, o, k, d, l in g:
        find((b, s))
        if k in ("iri", "bnode") and p != RDF_TYPE:
            ra, rb = find((b, s)), find((b, o))
            if ra != rb:
                parent[ra] = rb
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    out = set()
    for members in groups.values():
        smallest = min(m[1] for m in members)
        for b, n in members:
            out.add((b, n, smallest, len(members)))
    return out


def subgraph(g):
    by_s = defaultdict(list)
    for t in g:
        by_s[(t[0], t[1])].append(t)
    out = set()
    for b, root in portfolios(g):
        seen, queue = {root}, deque([root])
        while queue:
            n = queue.popleft()
            for t in by_s[(b, n)]:
                out.add((root,) + t)
                if t[4] in ("iri", "bnode") and t[3] not in seen:
                    seen.add(t[3])
                    queue.append(t[3])
    return out


def _literal_decimal(o, dt):
    import decimal
    import re

    if dt != "http://www.w3.org/2001/XMLSchema#decimal" or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", o):
        return None
    v = decimal.Decimal(o).quantize(decimal.Decimal("0.000001"), rounding=decimal.ROUND_HALF_UP)
    return None if abs(v) >= 10 ** 14 else v


def _literal_instant(o, dt):
    import datetime as d
    import re

    if dt != "http://www.w3.org/2001/XMLSchema#dateTime":
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?", o)
    if not m:
        return None
    frac = (m.group(2) or ".0")[1:7].ljust(6, "0")
    zone = m.group(3) or "Z"
    zone = "+00:00" if zone == "Z" else zone
    try:
        t = d.datetime.fromisoformat(f"{m.group(1)}.{frac}{zone}")
    except ValueError:
        return None
    return t.astimezone(d.timezone.utc).replace(tzinfo=None)


def _smallest(g, pred):
    out = {}
    for b, s, p, o, k, dt, l in g:
        if p == pred:
            key = (b, s)
            cand = (o, k, dt or "", l or "")
            if key not in out or cand < out[key][0]:
                out[key] = (cand, (o, dt))
    return {k: v[1] for k, v in out.items()}


PRT = "https://ontology.holdings.example/PRT/"
CUR = "https://spec.edmcouncil.org/fibo/ontology/FND/Accounting/CurrencyAmount/"


def held_positions(g):
    """(batch, portfolio, position, valuation|None, type, nav, shares, method, prices tuple)."""
    positions = portfolio_positions(g)
    vals = defaultdict(set)
    prices = defaultdict(set)
    for b, s, p, o, k, d, l in g:
        if p == PRT + "hasPositionValuation":
            vals[(b, s)].add(o)
        if p == CUR + "hasPrice":
            prices[(b, s)].add(o)
    typ = _smallest(g, RDF_TYPE)
    nav = _smallest(g, PRT + "hasNAVDateTime")
    shares = _smallest(g, "https://spec.edmcouncil.org/fibo/ontology/SEC/Equities/EquityInstruments/indicatesNumberOfShares")
    method = _smallest(g, "https://spec.edmcouncil.org/fibo/ontology/FBC/FinancialInstruments/InstrumentPricing/hasPriceDeterminationMethod")
    amount = _smallest(g, CUR + "hasAmount")
    currency = _smallest(g, CUR + "hasCurrency")
    out = set()
    for b, (pid, _, _), (pos, _) in positions:
        vs = vals.get((b, pos))
        if not vs:
            out.add((b, pid, pos, None, None, None, None, None, None))
            continue
        for v in vs:
            plist = []
            for x in prices.get((b, v), ()):
                a = amount.get((b, x))
                plist.append(((typ.get((b, x)) or (None,))[0], x,
                              _literal_decimal(*a) if a else None, (currency.get((b, x)) or (None,))[0]))
            plist.sort(key=lambda t: tuple("" if c is None else str(c) for c in t[:2]))
            m = method.get((b, v))
            out.add((b, pid, pos, v, (typ.get((b, v)) or (None,))[0],
                     _literal_instant(*nav[(b, v)]) if (b, v) in nav else None,
                     _literal_decimal(*shares[(b, v)]) if (b, v) in shares else None,
                     m[0] if m and m[1] in (None, "http://www.w3.org/2001/XMLSchema#string") else None,
                     tuple(plist)))
    return out


def look_through(g):
    ports = portfolios(g)
    reach = closure(g)
    scope = {(b, s, s, 0) for b, s in ports} | {(b, s, r, d) for b, s, r, d in reach}
    held = defaultdict(set)
    for b, s, p, o, k, d, l in g:
        if p == HAS_CONSTITUENT and (b, o) not in ports:
            held[(b, s)].add(o)
    best = {}
    for b, port, q, d in scope:
        for pos in held.get((b, q), ()):
            key = (b, port, pos)
            if key not in best or (q, d) < best[key]:
                best[key] = (q, d)
    return {(b, port, pos, q, d) for (b, port, pos), (q, d) in best.items()}


def inverse_mismatch(g, pairs):
    triples = {(b, s, p, o) for b, s, p, o, k, d, l in g}
    described = {(b, s) for b, s, p, o, k, d, l in g}
    out = set()
    for fwd, inv in pairs:
        for b, s, p, o in triples:
            if p == fwd and (b, o) in described and (b, o, inv, s) not in triples:
                out.add((b, fwd, s, o, "missing_inverse"))
            if p == inv and (b, o, fwd, s) not in triples:
                out.add((b, fwd, o, s, "missing_forward"))
    return out


def graph_diff(g):
    import datetime as d
    import re

    pat = re.compile(r"^landing/ntriples/([^/]+)/(\d{4}-\d{2}-\d{2})/[^/]+$")
    days = defaultdict(set)
    for b, s, p, o, k, dt, l in g:
        m = pat.match(b)
        if not m or s.startswith("_:") or k == "bnode":
            continue
        try:
            day = d.date.fromisoformat(m.group(2))
        except ValueError:
            continue
        days[(m.group(1), day)].add((s, p, o, k, dt, l))
    out = set()
    for (feed, day), cur in days.items():
        earlier = [x for f, x in days if f == feed and x < day]
        if not earlier:
            continue
        prev = max(earlier)
        old = days[(feed, prev)]
        out |= {(feed, day, prev, "added") + t for t in cur - old}
        out |= {(feed, day, prev, "removed") + t for t in old - cur}
    return out
