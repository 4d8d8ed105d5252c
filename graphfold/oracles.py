"""Reference SQL (DuckDB dialect) for queries that plain SQL over the landed tables can state.

Each constant computes, straight from the base tables registered as views
under their own names, the rows the Spark job of the same name returns.  The
test suite runs both and compares them.
"""

# stateChangeTime read as an instant: strict ISO-8601 with an offset, fractions
# cut to microseconds, anything else null.
_STATE_TIME = r"""CASE WHEN regexp_full_match(stateChangeTime,
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
    THEN TRY_CAST(regexp_replace(stateChangeTime, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END"""

MANIFEST_COMPLETED_SQL = """
SELECT uuid, batch, processState, stateChangeTime FROM manifest_log WHERE processState = 'complete'
"""

MANIFEST_TIME_NORMALIZE_SQL = f"""
SELECT uuid, batch, processState, stateChangeTime, {_STATE_TIME} AS state_time FROM manifest_log
"""

MANIFEST_RUN_STATUS_SQL = f"""
WITH t AS (SELECT *, {_STATE_TIME} AS state_time FROM (SELECT DISTINCT * FROM manifest_log)),
r AS (
  SELECT uuid, min(batch) AS batch,
         min(state_time) FILTER (WHERE processState = 'initiated') AS started_at,
         max(state_time) FILTER (WHERE processState = 'complete') AS completed_at,
         bool_or(processState = 'complete') AS done
  FROM t GROUP BY uuid)
SELECT uuid, batch, started_at, completed_at,
       CASE WHEN done THEN 'complete' ELSE 'incomplete' END AS outcome,
       (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM r
"""

MANIFEST_LATEST_STATE_SQL = f"""
WITH t AS (SELECT *, {_STATE_TIME} AS state_time FROM manifest_log),
r AS (SELECT *, row_number() OVER (PARTITION BY batch ORDER BY state_time DESC NULLS LAST,
        CASE WHEN processState = 'complete' THEN 1 ELSE 0 END DESC, uuid DESC, processState DESC) AS rn FROM t)
SELECT batch, CASE WHEN state_time IS NOT NULL THEN uuid END AS uuid,
       CASE WHEN state_time IS NOT NULL THEN processState END AS state, state_time
FROM r WHERE rn = 1
"""

REPEATED_BATCH_LOADS_SQL = f"""
WITH t AS (SELECT *, {_STATE_TIME} AS state_time FROM (SELECT DISTINCT * FROM manifest_log))
SELECT batch, count(DISTINCT uuid) AS completed_runs, min(state_time) AS first_complete,
       max(state_time) AS last_complete
FROM t WHERE processState = 'complete' GROUP BY batch HAVING count(DISTINCT uuid) >= 2
"""

PRICE_LATEST_VERSION_SQL = """
WITH q AS (SELECT DISTINCT quote_id, instrument, price_class, currency, observed_at, version, amount FROM price_quotes),
r AS (SELECT *, row_number() OVER (PARTITION BY instrument, price_class, currency, observed_at
        ORDER BY coalesce(version, -1) DESC, quote_id DESC) AS rn FROM q),
n AS (SELECT instrument, price_class, currency, observed_at, count(DISTINCT quote_id) AS quotes
      FROM q GROUP BY ALL)
SELECT r.instrument, r.price_class, r.currency, r.observed_at, r.quote_id, r.version, r.amount, n.quotes
FROM r JOIN n ON r.instrument IS NOT DISTINCT FROM n.instrument AND r.price_class IS NOT DISTINCT FROM n.price_class
  AND r.currency IS NOT DISTINCT FROM n.currency AND r.observed_at IS NOT DISTINCT FROM n.observed_at
WHERE rn = 1
"""

LATE_DOCUMENT_REPORT_SQL = """
SELECT DISTINCT doc_id, batch, path, as_of, received_at,
       (epoch_us(received_at) - epoch_us(as_of)) / 3.6e9 AS delay_hours
FROM ld_documents WHERE epoch_us(received_at) - epoch_us(as_of) > CAST(259200000000 AS BIGINT)
"""

CSV_HEADER_DRIFT_SQL = r"""
WITH h AS (SELECT file, arg_min(line, line_id) AS line FROM csv_lines WHERE line_no = 1 GROUP BY file),
c AS (SELECT file, lower(regexp_replace(regexp_replace(regexp_replace(line, '\r+$', ''), '^\x{FEFF}', ''),
        '^\s+|\s+$', '', 'g')) AS header FROM h),
s AS (SELECT file, header, list_transform(string_split(header, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS columns FROM c)
SELECT file, header, columns,
  CASE WHEN columns = ['name', 'place', 'age'] THEN 'ok'
       WHEN NOT (list_contains(columns, 'name') AND list_contains(columns, 'place') AND list_contains(columns, 'age')) THEN 'missing'
       WHEN len(columns) = 3 THEN 'reordered'
       ELSE 'extra' END AS status
FROM s
"""

ENTITY_TRIPLES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'register' AS batch, portfolio_iri AS s, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AS p,
         class_iri AS o, 'iri' AS o_kind, NULL::VARCHAR AS datatype, NULL::VARCHAR AS lang
  FROM fund_register WHERE class_iri IS NOT NULL
  UNION ALL
  SELECT 'register', portfolio_iri, 'https://www.omg.org/spec/LCC/Languages/LanguageRepresentation/hasTag',
         tag, 'literal', NULL, NULL FROM fund_register WHERE tag IS NOT NULL
  UNION ALL
  SELECT 'register', portfolio_iri, 'https://www.omg.org/spec/LCC/Languages/LanguageRepresentation/hasTag',
         alt_tag, 'literal', NULL, NULL FROM fund_register WHERE alt_tag IS NOT NULL)
WHERE s IS NOT NULL
"""

PRICE_TRIPLES_SQL = """
WITH q AS (SELECT DISTINCT *, CASE WHEN as_blank THEN '_:q' || quote_id
                  ELSE 'https://custody.example.test/price/' || quote_id END AS node,
                  CASE WHEN as_blank THEN 'bnode' ELSE 'iri' END AS kind FROM price_quotes)
SELECT DISTINCT * FROM (
  SELECT 'prices' AS batch, node AS s, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AS p, price_class AS o,
         'iri' AS o_kind, NULL::VARCHAR AS datatype, NULL::VARCHAR AS lang FROM q WHERE price_class IS NOT NULL
  UNION ALL
  SELECT 'prices', node, 'https://ontology.holdings.example/hasTemporalVersion', CAST(version AS VARCHAR), 'literal',
         'http://www.w3.org/2001/XMLSchema#integer', NULL FROM q WHERE version IS NOT NULL
  UNION ALL
  SELECT 'prices', node, 'https://spec.edmcouncil.org/fibo/ontology/FND/DatesAndTimes/FinancialDates/hasObservedDateTime',
         strftime(timezone('UTC', observed_at), '%Y-%m-%dT%H:%M:%S.%fZ'), 'literal',
         'http://www.w3.org/2001/XMLSchema#dateTime', NULL FROM q WHERE observed_at IS NOT NULL
  UNION ALL
  SELECT 'prices', node, 'https://spec.edmcouncil.org/fibo/ontology/FND/DatesAndTimes/FinancialDates/hasObservedDateTime',
         strftime(timezone('UTC', observed_alt), '%Y-%m-%dT%H:%M:%S.%fZ'), 'literal',
         'http://www.w3.org/2001/XMLSchema#dateTime', NULL FROM q WHERE observed_alt IS NOT NULL
  UNION ALL
  SELECT 'prices', node, 'https://spec.edmcouncil.org/fibo/ontology/FND/Accounting/CurrencyAmount/hasAmount',
         CAST(CAST(amount AS DECIMAL(20, 6)) AS VARCHAR), 'literal', 'http://www.w3.org/2001/XMLSchema#decimal', NULL
  FROM q WHERE amount IS NOT NULL
  UNION ALL
  SELECT 'prices', node, 'https://spec.edmcouncil.org/fibo/ontology/FND/Accounting/CurrencyAmount/hasCurrency',
         currency, 'iri', NULL, NULL FROM q WHERE currency IS NOT NULL)
"""

# The lateness rule stated literally: a row's watermark is the greatest as_of
# among rows that arrived strictly earlier, minus two days.
DOCUMENT_ARRIVAL_WINDOWS_SQL = """
WITH r AS (SELECT DISTINCT doc_id, batch, as_of, received_at,
                  CAST(timezone('UTC', as_of) AS DATE) AS day FROM ld_documents),
j AS (SELECT r.*, (SELECT max(epoch_us(e.as_of)) FROM r e WHERE e.received_at < r.received_at)
                  - CAST(172800000000 AS BIGINT) AS wm FROM r)
SELECT day, count(DISTINCT doc_id) AS documents, count(DISTINCT batch) AS batches
FROM j WHERE wm IS NULL OR (date_diff('day', DATE '1970-01-01', day) + 1) * CAST(86400000000 AS BIGINT) > wm
GROUP BY day
"""

ORACLES: dict[str, str] = {
    "manifest_completed": MANIFEST_COMPLETED_SQL,
    "manifest_time_normalize": MANIFEST_TIME_NORMALIZE_SQL,
    "manifest_run_status": MANIFEST_RUN_STATUS_SQL,
    "manifest_latest_state": MANIFEST_LATEST_STATE_SQL,
    "repeated_batch_loads": REPEATED_BATCH_LOADS_SQL,
    "price_latest_version": PRICE_LATEST_VERSION_SQL,
    "late_document_report": LATE_DOCUMENT_REPORT_SQL,
    "csv_header_drift": CSV_HEADER_DRIFT_SQL,
    "entity_triples": ENTITY_TRIPLES_SQL,
    "price_triples": PRICE_TRIPLES_SQL,
    "document_arrival_windows": DOCUMENT_ARRIVAL_WINDOWS_SQL,
}


# The JSON-LD reading rules in SQL: the CTE chain ends in `ld_triples`
# (batch, s, p, o, o_kind, datatype, lang), distinct, from readable and
# supported documents only.
_JSONLD_TRIPLES_CTE = r"""
docs AS (SELECT DISTINCT doc_id, batch, body FROM ld_documents),
parsed AS (
  SELECT doc_id, batch, CAST(body AS JSON) AS j FROM docs
  WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'),
ctx AS (
  SELECT p.doc_id, e.key AS k, json_extract_string(e.value, '$') AS v
  FROM parsed p, json_each(p.j -> '$."@context"') e),
dctx AS (
  SELECT p.doc_id, max(c.v) FILTER (WHERE c.k = '@vocab') AS vocab,
         lower(max(c.v) FILTER (WHERE c.k = '@language')) AS lang
  FROM parsed p LEFT JOIN ctx c ON c.doc_id = p.doc_id GROUP BY p.doc_id),
nodes AS (
  SELECT p.doc_id, p.batch, CAST(e.key AS BIGINT) AS i, e.value AS n, e.type AS nt
  FROM parsed p, json_each(CASE
      WHEN json_exists(p.j, '$."@graph"') AND json_type(p.j, '$."@graph"') = 'ARRAY' THEN p.j -> '$."@graph"'
      WHEN json_exists(p.j, '$."@graph"') THEN json_array(p.j -> '$."@graph"')
      ELSE json_array(p.j) END) e),
props AS (
  SELECT n.doc_id, n.batch, n.i, e.key AS k, e.value AS v, e.type AS vt
  FROM nodes n, json_each(n.n) e WHERE n.nt = 'OBJECT'),
vals AS (
  SELECT p.doc_id, p.batch, p.i, p.k, x.value AS x, x.type AS xt
  FROM props p, json_each(CASE WHEN p.vt = 'ARRAY' THEN p.v ELSE json_array(p.v) END) x
  WHERE NOT starts_with(p.k, '@')),
bad_docs AS (
  SELECT doc_id FROM nodes WHERE nt <> 'OBJECT'
  UNION SELECT doc_id FROM props WHERE k IN ('@reverse', '@list', '@set')
  UNION SELECT doc_id FROM vals WHERE xt = 'ARRAY' OR (xt = 'OBJECT' AND (
      json_exists(x, '$."@list"') OR json_exists(x, '$."@set"') OR json_exists(x, '$."@reverse"')
      OR (NOT json_exists(x, '$."@id"') AND NOT json_exists(x, '$."@value"'))))),
node_ids AS (
  SELECT doc_id, batch, i, json_extract_string(n, '$."@id"') AS raw_id FROM nodes WHERE nt = 'OBJECT'),
node_types AS (
  SELECT n.doc_id, n.batch, n.i, json_extract_string(t.value, '$') AS term
  FROM nodes n, json_each(CASE WHEN json_type(n.n, '$."@type"') = 'ARRAY' THEN n.n -> '$."@type"'
                              ELSE json_array(n.n -> '$."@type"') END) t
  WHERE n.nt = 'OBJECT' AND json_exists(n.n, '$."@type"')),
value_parts AS (
  SELECT doc_id, batch, i, k, xt,
         CASE WHEN xt = 'OBJECT' AND json_exists(x, '$."@id"') THEN json_extract_string(x, '$."@id"') END AS ref,
         CASE WHEN xt = 'OBJECT' AND NOT json_exists(x, '$."@id"') AND json_exists(x, '$."@value"')
              THEN json_extract_string(x, '$."@value"') END AS val,
         CASE WHEN xt = 'OBJECT' THEN json_extract_string(x, '$."@type"') END AS vtype,
         CASE WHEN xt = 'OBJECT' THEN lower(json_extract_string(x, '$."@language"')) END AS vlang,
         CASE WHEN xt = 'OBJECT' THEN (json_exists(x, '$."@id"') OR json_exists(x, '$."@value"')) END AS known,
         CASE WHEN xt = 'VARCHAR' THEN json_extract_string(x, '$') END AS text
  FROM vals),
terms AS (
  SELECT doc_id, raw_id AS term FROM node_ids WHERE raw_id IS NOT NULL
  UNION SELECT doc_id, k FROM props WHERE NOT starts_with(k, '@')
  UNION SELECT doc_id, term FROM node_types WHERE term IS NOT NULL
  UNION SELECT doc_id, ref FROM value_parts WHERE ref IS NOT NULL
  UNION SELECT doc_id, vtype FROM value_parts WHERE vtype IS NOT NULL),
expanded AS (
  SELECT t.doc_id, t.term,
    CASE WHEN position(':' IN t.term) > 0 AND split_part(t.term, ':', 1) <> '_'
              AND NOT starts_with(substr(t.term, length(split_part(t.term, ':', 1)) + 2), '//')
              AND NOT starts_with(split_part(t.term, ':', 1), '@') AND c.v IS NOT NULL
         THEN c.v || substr(t.term, length(split_part(t.term, ':', 1)) + 2) ELSE t.term END AS prefixed,
    CASE WHEN position(':' IN t.term) > 0 THEN NULL ELSE d.vocab || t.term END AS with_vocab,
    CASE WHEN starts_with(t.term, '_:') THEN '_:d' || t.doc_id || '_' || substr(t.term, 3) END AS scoped
  FROM terms t LEFT JOIN ctx c ON c.doc_id = t.doc_id AND c.k = split_part(t.term, ':', 1)
  JOIN dctx d ON d.doc_id = t.doc_id),
subjects AS (
  SELECT n.doc_id, n.batch, n.i,
         coalesce(coalesce(e.scoped, e.prefixed), '_:n' || n.doc_id || '_' || n.i) AS s
  FROM node_ids n LEFT JOIN expanded e ON e.doc_id = n.doc_id AND e.term = n.raw_id),
raw_triples AS (
  SELECT s.batch, s.doc_id, s.s, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AS p,
         CASE WHEN position(':' IN t.term) > 0 THEN e.prefixed ELSE e.with_vocab END AS o,
         'iri' AS o_kind, NULL::VARCHAR AS datatype, NULL::VARCHAR AS lang
  FROM node_types t JOIN subjects s ON s.doc_id = t.doc_id AND s.i = t.i
  JOIN expanded e ON e.doc_id = t.doc_id AND e.term = t.term
  UNION ALL
  SELECT s.batch, s.doc_id, s.s,
         CASE WHEN position(':' IN v.k) > 0 THEN ek.prefixed ELSE ek.with_vocab END AS p,
         CASE WHEN v.ref IS NOT NULL THEN coalesce(er.scoped, er.prefixed)
              WHEN v.val IS NOT NULL THEN v.val ELSE v.text END AS o,
         CASE WHEN v.ref IS NOT NULL THEN CASE WHEN starts_with(v.ref, '_:') THEN 'bnode' ELSE 'iri' END
              ELSE 'literal' END AS o_kind,
         CASE WHEN v.ref IS NULL AND v.val IS NOT NULL AND v.vtype IS NOT NULL
              THEN CASE WHEN position(':' IN v.vtype) > 0 THEN et.prefixed ELSE et.with_vocab END END AS datatype,
         CASE WHEN v.ref IS NOT NULL THEN NULL WHEN v.val IS NOT NULL THEN v.vlang ELSE d.lang END AS lang
  FROM value_parts v JOIN subjects s ON s.doc_id = v.doc_id AND s.i = v.i
  JOIN dctx d ON d.doc_id = v.doc_id
  JOIN expanded ek ON ek.doc_id = v.doc_id AND ek.term = v.k
  LEFT JOIN expanded er ON er.doc_id = v.doc_id AND er.term = v.ref
  LEFT JOIN expanded et ON et.doc_id = v.doc_id AND et.term = v.vtype
  WHERE v.xt IN ('OBJECT', 'VARCHAR')),
ld_triples AS (
  SELECT DISTINCT batch, s, p, o, o_kind, datatype, lang FROM raw_triples
  WHERE doc_id NOT IN (SELECT doc_id FROM bad_docs) AND s IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL)
"""

JSONLD_SCAN_SQL = f"WITH {_JSONLD_TRIPLES_CTE} SELECT * FROM ld_triples"

_RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
_FUND = "https://spec.edmcouncil.org/fibo/ontology/SEC/Funds/CollectiveInvestmentVehicles/FundPortfolio"
_HAS_CONSTITUENT = "https://spec.edmcouncil.org/fibo/ontology/FND/Arrangements/Arrangements/hasConstituent"
_HAS_TAG = "https://www.omg.org/spec/LCC/Languages/LanguageRepresentation/hasTag"
_HAS_CHANGE = "https://ontology.holdings.example/PRT/hasPositionValuationChange"

# Portfolios, their constituent edges and tags, over the JSON-LD graph.
_HOLDINGS_CTE = _JSONLD_TRIPLES_CTE + f""",
ports AS (SELECT DISTINCT batch, s AS node FROM ld_triples
          WHERE p = '{_RDF_TYPE}' AND o = '{_FUND}' AND o_kind = 'iri'),
edges AS (SELECT DISTINCT t.batch, t.s AS node, t.o AS target FROM ld_triples t
          JOIN ports USING (batch) WHERE t.p = '{_HAS_CONSTITUENT}' AND t.s = ports.node),
tags AS (SELECT batch, s AS node, min(o) AS label FROM ld_triples
         WHERE p = '{_HAS_TAG}' AND o_kind = 'literal' GROUP BY ALL),
holders AS (SELECT DISTINCT batch, node FROM edges),
failed AS (SELECT DISTINCT h.batch FROM holders h LEFT JOIN tags t USING (batch, node) WHERE t.label IS NULL),
positions AS (
  SELECT e.batch, e.node, t.label, e.target FROM edges e JOIN tags t USING (batch, node)
  WHERE e.batch NOT IN (SELECT batch FROM failed))
"""

TRIPLE_MATCH_SQL = f"WITH {_JSONLD_TRIPLES_CTE} SELECT * FROM ld_triples WHERE p = '{_HAS_TAG}'"

NODES_OF_TYPE_SQL = f"WITH {_HOLDINGS_CTE} SELECT batch, node FROM ports"

FOLLOW_EDGE_SQL = f"WITH {_HOLDINGS_CTE} SELECT batch, node, target FROM edges"

DESCRIBE_NODES_SQL = f"""WITH {_HOLDINGS_CTE}
SELECT t.* FROM ld_triples t WHERE (t.batch, t.s) IN (SELECT (batch, target) FROM edges)"""

REQUIRED_PROPERTY_SQL = f"""WITH {_HOLDINGS_CTE}
SELECT h.batch, h.node, t.label AS value FROM holders h LEFT JOIN tags t USING (batch, node)"""

OPTIONAL_PROPERTY_SQL = f"""WITH {_HOLDINGS_CTE},
targets AS (SELECT DISTINCT batch, target AS node FROM edges),
changes AS (SELECT batch, s AS node, min(o) AS value, list_sort(list(DISTINCT o)) AS vs
         FROM ld_triples WHERE p = '{_HAS_CHANGE}' GROUP BY ALL)
SELECT t.batch, t.node, v.value, coalesce(v.vs, []::VARCHAR[]) AS "values"
FROM targets t LEFT JOIN changes v USING (batch, node)"""

PORTFOLIO_POSITIONS_SQL = f"""WITH {_HOLDINGS_CTE}
SELECT batch,
       {{'id': node, 'type': '{_FUND}', 'label': label}} AS "Portfolio",
       {{'id': target, 'type': '{_HAS_CONSTITUENT}'}} AS "Position"
FROM positions"""

NESTED_SELECT_SQL = f"""WITH {_HOLDINGS_CTE}
SELECT batch, node AS portfolio_id, target AS position_id FROM positions"""

POSITIONS_IN_MANY_PORTFOLIOS_SQL = f"""WITH {_HOLDINGS_CTE}
SELECT batch, target AS position, list_sort(list(DISTINCT node)) AS portfolios
FROM positions GROUP BY ALL HAVING count(DISTINCT node) >= 2"""

PORTFOLIO_POSITION_COUNTS_SQL = f"""WITH {_HOLDINGS_CTE},
described_nodes AS (SELECT DISTINCT batch, s FROM ld_triples)
SELECT p.batch, p.node AS portfolio, t.label,
       count(DISTINCT e.target) AS positions,
       count(DISTINCT CASE WHEN sj.s IS NOT NULL THEN e.target END) AS described
FROM ports p LEFT JOIN tags t USING (batch, node)
LEFT JOIN edges e ON e.batch = p.batch AND e.node = p.node
LEFT JOIN described_nodes sj ON sj.batch = e.batch AND sj.s = e.target
GROUP BY p.batch, p.node, t.label"""

UNTAGGED_PORTFOLIOS_SQL = f"""WITH {_HOLDINGS_CTE}
SELECT p.batch, p.node AS portfolio,
       (SELECT count(DISTINCT o) FROM ld_triples c WHERE c.batch = p.batch AND c.s = p.node
          AND c.p = '{_HAS_CONSTITUENT}') AS constituents,
       (SELECT count(DISTINCT o) FROM ld_triples c WHERE c.batch = p.batch AND c.s = p.node
          AND c.p = '{_HAS_CONSTITUENT}') > 0 AS fails
FROM ports p LEFT JOIN tags t USING (batch, node) WHERE t.label IS NULL"""

NEST_ENTITIES_SQL = f"""WITH {_HOLDINGS_CTE},
typed AS (SELECT batch, s, min(o) AS type FROM ld_triples WHERE p = '{_RDF_TYPE}' AND o_kind = 'iri' GROUP BY ALL)
SELECT y.batch, {{'id': y.s, 'type': y.type, 'label': t.label}} AS "Entity"
FROM typed y LEFT JOIN tags t ON t.batch = y.batch AND t.node = y.s"""

MULTI_TYPED_NODES_SQL = f"""WITH {_JSONLD_TRIPLES_CTE}
SELECT batch, s, list_sort(list(DISTINCT o)) AS types FROM ld_triples
WHERE p = '{_RDF_TYPE}' AND o_kind = 'iri' GROUP BY ALL HAVING count(DISTINCT o) >= 2"""

DANGLING_LINKS_SQL = f"""WITH {_JSONLD_TRIPLES_CTE},
described_nodes AS (SELECT DISTINCT batch, s FROM ld_triples)
SELECT t.batch, t.p, t.o AS target, count(DISTINCT t.s) AS referrers
FROM ld_triples t WHERE t.o_kind IN ('iri', 'bnode') AND t.p <> '{_RDF_TYPE}'
  AND NOT EXISTS (SELECT 1 FROM described_nodes x WHERE x.batch = t.batch AND x.s = t.o)
GROUP BY ALL"""

TURTLE_EXPORT_SQL = f"""WITH {_JSONLD_TRIPLES_CTE},
esc AS (SELECT *, replace(replace(replace(replace(replace(o, '\\', '\\\\'), '"', '\\"'), chr(10), '\\n'),
                  chr(13), '\\r'), chr(9), '\\t') AS lit FROM ld_triples)
SELECT batch,
  (CASE WHEN starts_with(s, '_:') THEN s ELSE '<' || s || '>' END) || ' <' || p || '> ' ||
  (CASE WHEN o_kind = 'iri' THEN '<' || o || '>' WHEN o_kind = 'bnode' THEN o
        WHEN lang IS NOT NULL THEN '"' || lit || '"@' || lang
        WHEN datatype IS NOT NULL THEN '"' || lit || '"^^<' || datatype || '>'
        ELSE '"' || lit || '"' END) || ' .' AS line
FROM esc"""

ORACLES.update({
    "jsonld_scan": JSONLD_SCAN_SQL,
    "triple_match": TRIPLE_MATCH_SQL,
    "nodes_of_type": NODES_OF_TYPE_SQL,
    "follow_edge": FOLLOW_EDGE_SQL,
    "describe_nodes": DESCRIBE_NODES_SQL,
    "required_property": REQUIRED_PROPERTY_SQL,
    "optional_property": OPTIONAL_PROPERTY_SQL,
    "portfolio_positions": PORTFOLIO_POSITIONS_SQL,
    "nested_select": NESTED_SELECT_SQL,
    "positions_in_many_portfolios": POSITIONS_IN_MANY_PORTFOLIOS_SQL,
    "portfolio_position_counts": PORTFOLIO_POSITION_COUNTS_SQL,
    "untagged_portfolios": UNTAGGED_PORTFOLIOS_SQL,
    "nest_entities": NEST_ENTITIES_SQL,
    "multi_typed_nodes": MULTI_TYPED_NODES_SQL,
    "dangling_links": DANGLING_LINKS_SQL,
    "turtle_export": TURTLE_EXPORT_SQL,
})


# The N-Triples reading rules in SQL: `nt_parsed` has one row per line with
# its kind and, for statements, the six parts; `nt_triples` is the distinct set.
_NT_STATEMENT = (
    r'^(?:<([^ <>"]*)>|(_:\S+?))[ \t]+<([^ <>"]*)>[ \t]+(?:<([^ <>"]*)>|(_:\S+?)|'
    r'"((?:[^"\\]|\\.)*)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^<([^ <>"]*)>)?)[ \t]*\.$'
)
_NT_TOKENS = r'\\U[0-9A-Fa-f]{8}|\\u[0-9A-Fa-f]{4}|\\.|[^\\]+|\\$'
_NT_CTE = f"""
nt_trimmed AS (
  SELECT batch, line, regexp_replace(regexp_replace(line, '^[ \\t]+', ''), '[ \\t\\r]+$', '') AS t FROM nt_lines),
nt_kinds AS (
  SELECT batch, t, CASE WHEN t = '' OR starts_with(t, '#') THEN 'skip'
                        WHEN regexp_full_match(t, '{_NT_STATEMENT}') THEN 'statement' ELSE 'malformed' END AS kind
  FROM nt_trimmed),
nt_groups AS (
  SELECT batch, kind,
    regexp_extract(t, '{_NT_STATEMENT}', 1) AS s_iri, regexp_extract(t, '{_NT_STATEMENT}', 2) AS s_b,
    regexp_extract(t, '{_NT_STATEMENT}', 3) AS p, regexp_extract(t, '{_NT_STATEMENT}', 4) AS o_iri,
    regexp_extract(t, '{_NT_STATEMENT}', 5) AS o_b, regexp_extract(t, '{_NT_STATEMENT}', 6) AS lit,
    regexp_extract(t, '{_NT_STATEMENT}', 7) AS lg, regexp_extract(t, '{_NT_STATEMENT}', 8) AS dt,
    regexp_extract(t, '^\\S+[ \\t]+\\S+[ \\t]+(.)', 1) AS o_start
  FROM nt_kinds WHERE kind = 'statement'),
nt_parsed AS (
  SELECT batch,
    CASE WHEN s_b <> '' THEN s_b ELSE s_iri END AS s, p,
    CASE WHEN o_start = '<' THEN o_iri WHEN o_start = '_' THEN o_b
         ELSE array_to_string(list_transform(regexp_extract_all(lit, '{_NT_TOKENS}'), lambda k:
           CASE WHEN k = '\\t' THEN chr(9) WHEN k = '\\n' THEN chr(10) WHEN k = '\\r' THEN chr(13)
                WHEN k = '\\b' THEN chr(8) WHEN k = '\\f' THEN chr(12) WHEN k = '\\"' THEN '"'
                WHEN k = '\\''' THEN '''' WHEN k = '\\\\' THEN '\\'
                WHEN starts_with(k, '\\U') AND length(k) = 10 THEN chr(CAST(('0x' || substr(k, 3)) AS INTEGER))
                WHEN starts_with(k, '\\u') AND length(k) = 6 THEN chr(CAST(('0x' || substr(k, 3)) AS INTEGER))
                ELSE k END), '') END AS o,
    CASE WHEN o_start = '<' THEN 'iri' WHEN o_start = '_' THEN 'bnode' ELSE 'literal' END AS o_kind,
    CASE WHEN o_start NOT IN ('<', '_') AND dt <> '' THEN dt END AS datatype,
    CASE WHEN o_start NOT IN ('<', '_') AND lg <> '' THEN lower(lg) END AS lang
  FROM nt_groups),
nt_triples AS (SELECT DISTINCT batch, s, p, o, o_kind, datatype, lang FROM nt_parsed)
"""

NTRIPLES_SCAN_SQL = f"WITH {_NT_CTE} SELECT * FROM nt_triples"

NTRIPLES_MALFORMED_SQL = f"""WITH {_NT_CTE}
SELECT batch, count(*) FILTER (WHERE kind = 'malformed') AS malformed FROM nt_kinds GROUP BY batch"""

PREDICATE_PROFILE_SQL = f"""WITH {_NT_CTE}
SELECT batch, p, count(*) AS triples, count(DISTINCT s) AS subjects,
       count(*) FILTER (WHERE o_kind = 'iri') AS iri_objects,
       count(*) FILTER (WHERE o_kind = 'bnode') AS bnode_objects,
       count(*) FILTER (WHERE o_kind = 'literal') AS literal_objects
FROM nt_triples GROUP BY batch, p"""

CLASS_INSTANCE_COUNTS_SQL = f"""WITH {_NT_CTE}
SELECT batch, o AS class, count(DISTINCT s) AS instances FROM nt_triples
WHERE p = '{_RDF_TYPE}' AND o_kind = 'iri' GROUP BY batch, o"""

GRAPH_TRIPLE_DUPLICATES_SQL = f"""WITH {_NT_CTE}
SELECT batch, s, p, o, o_kind, datatype, lang, count(*) AS copies FROM nt_parsed
GROUP BY ALL HAVING count(*) >= 2"""

APPROX_SUBJECTS_PER_PREDICATE_SQL = f"""WITH {_NT_CTE}
SELECT p, count(DISTINCT (batch, s)) AS subjects, count(DISTINCT (o, o_kind, datatype, lang)) AS objects
FROM nt_triples GROUP BY p"""

IRI_COMPACT_SQL = f"""WITH {_NT_CTE},
iris AS (SELECT s AS iri FROM nt_triples WHERE NOT starts_with(s, '_:')
         UNION SELECT p FROM nt_triples UNION SELECT o FROM nt_triples WHERE o_kind = 'iri'),
cands AS (SELECT i.iri, m.prefix, m.namespace,
                 row_number() OVER (PARTITION BY i.iri ORDER BY length(m.namespace) DESC, m.prefix) AS rn
          FROM iris i JOIN prefix_map m ON starts_with(i.iri, m.namespace) AND length(i.iri) > length(m.namespace))
SELECT i.iri, CASE WHEN c.prefix IS NULL THEN i.iri
                   ELSE c.prefix || ':' || substr(i.iri, length(c.namespace) + 1) END AS compact
FROM iris i LEFT JOIN cands c ON c.iri = i.iri AND c.rn = 1"""

ORACLES.update({
    "ntriples_scan": NTRIPLES_SCAN_SQL,
    "ntriples_malformed": NTRIPLES_MALFORMED_SQL,
    "predicate_profile": PREDICATE_PROFILE_SQL,
    "class_instance_counts": CLASS_INSTANCE_COUNTS_SQL,
    "graph_triple_duplicates": GRAPH_TRIPLE_DUPLICATES_SQL,
    "approx_subjects_per_predicate": APPROX_SUBJECTS_PER_PREDICATE_SQL,
    "iri_compact": IRI_COMPACT_SQL,
})

_XSD = "http://www.w3.org/2001/XMLSchema#"
_LITERAL_VALUES = f"""
  CASE WHEN datatype IS NULL OR datatype = '{_XSD}string' THEN o END AS value_string,
  CASE WHEN datatype = '{_XSD}decimal' AND regexp_full_match(o, '[+-]?[0-9]+(\\.[0-9]+)?')
       THEN TRY_CAST(o AS DECIMAL(20, 6)) END AS value_decimal,
  CASE WHEN datatype = '{_XSD}dateTime'
            AND regexp_full_match(o, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?')
       THEN TRY_CAST(regexp_replace(CASE WHEN regexp_matches(o, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN o ELSE o || 'Z' END,
                                    '(\\.\\d{{6}})\\d+', '\\1') AS TIMESTAMPTZ) END AS value_timestamp"""

LITERAL_VALUES_SQL = f"""WITH {_JSONLD_TRIPLES_CTE}
SELECT batch, s, p, o, datatype, lang, {_LITERAL_VALUES} FROM ld_triples WHERE o_kind = 'literal'"""

MALFORMED_LITERALS_SQL = f"""WITH {_JSONLD_TRIPLES_CTE},
v AS (SELECT batch, s, p, o, datatype, {_LITERAL_VALUES} FROM ld_triples WHERE o_kind = 'literal')
SELECT batch, s, p, o, datatype FROM v
WHERE (datatype = '{_XSD}decimal' AND value_decimal IS NULL) OR (datatype = '{_XSD}dateTime' AND value_timestamp IS NULL)"""

LITERAL_DATATYPE_PROFILE_SQL = f"""WITH {_NT_CTE},
v AS (SELECT DISTINCT p, datatype, lang, batch, s, o, {_LITERAL_VALUES} FROM nt_triples WHERE o_kind = 'literal')
SELECT p, datatype, lang, count(*) AS literals,
       count(*) FILTER (WHERE (datatype = '{_XSD}decimal' AND value_decimal IS NULL)
                           OR (datatype = '{_XSD}dateTime' AND value_timestamp IS NULL)) AS invalid
FROM v GROUP BY p, datatype, lang"""

GRAPH_DIFF_SQL = f"""WITH {_NT_CTE},
dated AS (
  SELECT DISTINCT regexp_extract(batch, '^landing/ntriples/([^/]+)/(\\d{{4}}-\\d{{2}}-\\d{{2}})/[^/]+$', 1) AS feed,
         TRY_CAST(regexp_extract(batch, '^landing/ntriples/([^/]+)/(\\d{{4}}-\\d{{2}}-\\d{{2}})/[^/]+$', 2) AS DATE) AS day,
         s, p, o, o_kind, datatype, lang
  FROM nt_triples
  WHERE regexp_full_match(batch, 'landing/ntriples/([^/]+)/(\\d{{4}}-\\d{{2}}-\\d{{2}})/[^/]+')
    AND NOT starts_with(s, '_:') AND o_kind <> 'bnode'),
days AS (SELECT DISTINCT feed, day FROM dated WHERE day IS NOT NULL),
pairs AS (SELECT d.feed, d.day, max(e.day) AS prev_day FROM days d JOIN days e ON e.feed = d.feed AND e.day < d.day
          GROUP BY d.feed, d.day),
cur AS (SELECT x.feed, x.day, x.prev_day, d.s, d.p, d.o, d.o_kind, d.datatype, d.lang
        FROM pairs x JOIN dated d ON d.feed = x.feed AND d.day = x.day),
old AS (SELECT x.feed, x.day, x.prev_day, d.s, d.p, d.o, d.o_kind, d.datatype, d.lang
        FROM pairs x JOIN dated d ON d.feed = x.feed AND d.day = x.prev_day)
SELECT feed, day, prev_day, 'added' AS change, s, p, o, o_kind, datatype, lang FROM (SELECT * FROM cur EXCEPT SELECT * FROM old)
UNION ALL
SELECT feed, day, prev_day, 'removed', s, p, o, o_kind, datatype, lang FROM (SELECT * FROM old EXCEPT SELECT * FROM cur)"""

ORACLES.update({
    "literal_values": LITERAL_VALUES_SQL,
    "malformed_literals": MALFORMED_LITERALS_SQL,
    "literal_datatype_profile": LITERAL_DATATYPE_PROFILE_SQL,
    "graph_diff": GRAPH_DIFF_SQL,
})

_PRT = "https://ontology.holdings.example/PRT/"
_CMN = "https://ontology.holdings.example/CMN/"
_CUR = "https://spec.edmcouncil.org/fibo/ontology/FND/Accounting/CurrencyAmount/"
_SHARES = "https://spec.edmcouncil.org/fibo/ontology/SEC/Equities/EquityInstruments/indicatesNumberOfShares"
_METHOD = "https://spec.edmcouncil.org/fibo/ontology/FBC/FinancialInstruments/InstrumentPricing/hasPriceDeterminationMethod"
_CLOSING = "https://spec.edmcouncil.org/fibo/ontology/FBC/FinancialInstruments/InstrumentPricing/OfficialClosingPrice"
_OBSERVED = "https://spec.edmcouncil.org/fibo/ontology/FND/DatesAndTimes/FinancialDates/hasObservedDateTime"
_VERSION = "https://ontology.holdings.example/hasTemporalVersion"
_ACQ = "https://spec.edmcouncil.org/fibo/ontology/SEC/Securities/SecurityAssets/hasAcquisitionPricehasAcquisitionPrice"
_OWNED = "https://spec.edmcouncil.org/fibo/ontology/FND/OwnershipAndControl/Ownership/hasOwnedAsset"
_SHORT = "https://spec.edmcouncil.org/fibo/ontology/FBC/FinancialInstruments/FinancialInstruments/hasFinancialInstrumentShortName"
_ISSUER = "https://spec.edmcouncil.org/fibo/ontology/SEC/Securities/SecuritiesIssuance/isIssuedBy"
_COUNTRY = "https://www.omg.org/spec/LCC/Countries/CountryRepresentation/hasCountryOfRisk"
_IDENT = "https://spec.edmcouncil.org/fibo/ontology/FND/Relations/Relations/isIdentifiedBy"
_CLASS = "https://spec.edmcouncil.org/fibo/ontology/FND/Arrangements/ClassificationSchemes/isClassifiedBy"
_RATING = "https://spec.edmcouncil.org/fibo/ontology/FND/Arrangements/Ratings/hasRatingScore"


def _decimal(o: str, dt: str) -> str:
    return (f"CASE WHEN {dt} = '{_XSD}decimal' AND regexp_full_match({o}, '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST({o} AS DECIMAL(20, 6)) END")


def _instant(o: str, dt: str) -> str:
    return (f"CASE WHEN {dt} = '{_XSD}dateTime' AND regexp_full_match({o}, "
            f"'\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?') "
            f"THEN TRY_CAST(regexp_replace(CASE WHEN regexp_matches({o}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {o} "
            f"ELSE {o} || 'Z' END, '(\\.\\d{{6}})\\d+', '\\1') AS TIMESTAMPTZ) END")


# Valuations of portfolio positions, one row per price ('smallest' = by object text).
_VALUATIONS_CTE = _HOLDINGS_CTE + f""",
attr AS (
  SELECT batch, s, p, o, datatype FROM (
    SELECT batch, s, p, o, datatype, row_number() OVER (PARTITION BY batch, s, p
           ORDER BY o, o_kind, datatype NULLS FIRST, lang NULLS FIRST) AS rn
    FROM ld_triples WHERE p IN ('{_RDF_TYPE}', '{_PRT}hasNAVDateTime', '{_SHARES}', '{_METHOD}',
                                '{_CUR}hasAmount', '{_CUR}hasCurrency', '{_VERSION}')) WHERE rn = 1),
link AS (SELECT DISTINCT batch, s, p, o FROM ld_triples),
flat AS (
  SELECT pos.batch, pos.node AS portfolio_id, pos.target AS position_id, v.o AS valuation_id,
         {_instant('nav.o', 'nav.datatype')} AS nav_time,
         {_decimal('sh.o', 'sh.datatype')} AS shares,
         CASE WHEN me.datatype IS NULL OR me.datatype = '{_XSD}string' THEN me.o END AS method,
         pt.o AS price_type, pr.o AS price_id, {_decimal('am.o', 'am.datatype')} AS amount, cu.o AS currency
  FROM positions pos
  JOIN link v ON v.batch = pos.batch AND v.s = pos.target AND v.p = '{_PRT}hasPositionValuation'
  LEFT JOIN attr nav ON nav.batch = v.batch AND nav.s = v.o AND nav.p = '{_PRT}hasNAVDateTime'
  LEFT JOIN attr sh ON sh.batch = v.batch AND sh.s = v.o AND sh.p = '{_SHARES}'
  LEFT JOIN attr me ON me.batch = v.batch AND me.s = v.o AND me.p = '{_METHOD}'
  LEFT JOIN link pr ON pr.batch = v.batch AND pr.s = v.o AND pr.p = '{_CUR}hasPrice'
  LEFT JOIN attr pt ON pt.batch = pr.batch AND pt.s = pr.o AND pt.p = '{_RDF_TYPE}'
  LEFT JOIN attr am ON am.batch = pr.batch AND am.s = pr.o AND am.p = '{_CUR}hasAmount'
  LEFT JOIN attr cu ON cu.batch = pr.batch AND cu.s = pr.o AND cu.p = '{_CUR}hasCurrency'),
per_valuation AS (
  SELECT portfolio_id, position_id, batch, valuation_id, any_value(nav_time) AS nav_time,
         any_value(shares) AS shares,
         arg_min(amount, price_id) FILTER (WHERE price_type = '{_CMN}MarketValueBaseCurrency') AS base_value
  FROM flat WHERE nav_time IS NOT NULL GROUP BY ALL),
latest AS (
  SELECT portfolio_id, position_id, batch, valuation_id, nav_time, shares, base_value FROM (
    SELECT *, row_number() OVER (PARTITION BY portfolio_id, position_id
                                 ORDER BY nav_time DESC, valuation_id DESC, batch DESC) AS rn
    FROM per_valuation) WHERE rn = 1),
owned AS (
  SELECT l.batch, l.s AS position, min(l.o) AS asset FROM link l
  WHERE l.p = '{_OWNED}' AND (l.batch, l.s) IN (SELECT (batch, target) FROM positions) GROUP BY ALL),
asset_links AS (
  SELECT l.batch, l.s AS asset, l.p, l.o AS target, t.o AS tag FROM link l
  LEFT JOIN (SELECT DISTINCT batch, s, o FROM ld_triples WHERE p = '{_HAS_TAG}' AND o_kind = 'literal') t
         ON t.batch = l.batch AND t.s = l.o
  WHERE l.p IN ('{_SHORT}', '{_ISSUER}', '{_COUNTRY}', '{_IDENT}', '{_CLASS}', '{_RATING}')),
per_asset AS (
  SELECT batch, asset,
    min(tag) FILTER (WHERE p = '{_SHORT}') AS short_name,
    min(target) FILTER (WHERE p = '{_ISSUER}') AS issuer,
    min(target) FILTER (WHERE p = '{_COUNTRY}') AS country,
    list_sort(list(DISTINCT tag) FILTER (WHERE p = '{_IDENT}' AND tag IS NOT NULL)) AS identifiers,
    list_sort(list(DISTINCT target) FILTER (WHERE p = '{_CLASS}')) AS classifications,
    list_sort(list(DISTINCT tag) FILTER (WHERE p = '{_RATING}' AND tag IS NOT NULL)) AS ratings
  FROM asset_links GROUP BY ALL),
assets AS (
  SELECT o.batch, o.position, o.asset, a.short_name, a.issuer, a.country,
         coalesce(a.identifiers, []::VARCHAR[]) AS identifiers,
         coalesce(a.classifications, []::VARCHAR[]) AS classifications,
         coalesce(a.ratings, []::VARCHAR[]) AS ratings
  FROM owned o LEFT JOIN per_asset a ON a.batch = o.batch AND a.asset = o.asset)
"""

POSITION_VALUATIONS_FLAT_SQL = f"WITH {_VALUATIONS_CTE} SELECT * FROM flat"

LATEST_POSITION_VALUATION_SQL = f"WITH {_VALUATIONS_CTE} SELECT * FROM latest"

PORTFOLIO_MARKET_VALUE_SQL = f"""WITH {_VALUATIONS_CTE},
once AS (
  SELECT portfolio_id, valuation_id, price_id, arg_min(position_id, batch) AS position_id,
         arg_min(nav_time, batch) AS nav_time, arg_min(price_type, batch) AS price_type,
         arg_min(currency, batch) AS currency, arg_min(amount, batch) AS amount
  FROM flat WHERE price_type IN ('{_CMN}MarketValueBaseCurrency', '{_CMN}MarketValueLocalCurrency')
    AND amount IS NOT NULL AND nav_time IS NOT NULL GROUP BY ALL)
SELECT portfolio_id, CAST(timezone('UTC', nav_time) AS DATE) AS nav_date, price_type, currency,
       CAST(sum(amount) AS DECIMAL(38, 6)) AS market_value, count(DISTINCT position_id) AS positions
FROM once GROUP BY ALL"""

CURRENCY_EXPOSURE_SQL = f"""WITH {_VALUATIONS_CTE}
SELECT f.portfolio_id, f.currency, CAST(sum(f.amount) AS DECIMAL(38, 6)) AS local_value,
       count(DISTINCT f.position_id) AS positions
FROM flat f JOIN latest l ON l.portfolio_id = f.portfolio_id AND l.position_id = f.position_id
  AND l.batch = f.batch AND l.valuation_id = f.valuation_id
WHERE f.price_type = '{_CMN}MarketValueLocalCurrency' AND f.amount IS NOT NULL GROUP BY ALL"""

IMPLIED_FX_RATES_SQL = f"""WITH {_VALUATIONS_CTE},
v AS (
  SELECT batch, valuation_id, any_value(nav_time) AS nav_time,
    count(*) FILTER (WHERE price_type = '{_CMN}MarketValueLocalCurrency' AND amount IS NOT NULL) AS n_local,
    count(*) FILTER (WHERE price_type = '{_CMN}MarketValueBaseCurrency' AND amount IS NOT NULL) AS n_base,
    max(amount) FILTER (WHERE price_type = '{_CMN}MarketValueLocalCurrency' AND amount IS NOT NULL) AS l_amount,
    max(currency) FILTER (WHERE price_type = '{_CMN}MarketValueLocalCurrency' AND amount IS NOT NULL) AS l_cur,
    max(amount) FILTER (WHERE price_type = '{_CMN}MarketValueBaseCurrency' AND amount IS NOT NULL) AS b_amount,
    max(currency) FILTER (WHERE price_type = '{_CMN}MarketValueBaseCurrency' AND amount IS NOT NULL) AS b_cur
  FROM flat GROUP BY ALL)
SELECT CAST(timezone('UTC', nav_time) AS DATE) AS nav_date, l_cur AS local, b_cur AS base,
       count(*) AS valuations, min(b_amount::DOUBLE / l_amount::DOUBLE) AS min_rate,
       max(b_amount::DOUBLE / l_amount::DOUBLE) AS max_rate, avg(b_amount::DOUBLE / l_amount::DOUBLE) AS avg_rate
FROM v WHERE n_local = 1 AND n_base = 1 AND l_amount <> 0 GROUP BY ALL"""

POSITION_ASSETS_SQL = f"WITH {_VALUATIONS_CTE} SELECT * FROM assets"

ISSUER_EXPOSURE_SQL = f"""WITH {_VALUATIONS_CTE}
SELECT a.issuer, CAST(sum(l.base_value) AS DECIMAL(38, 6)) AS base_value,
       count(DISTINCT (l.portfolio_id, l.position_id)) AS positions
FROM latest l JOIN assets a ON a.batch = l.batch AND a.position = l.position_id GROUP BY a.issuer"""

COUNTRY_EXPOSURE_SQL = f"""WITH {_VALUATIONS_CTE},
per AS (
  SELECT l.portfolio_id, a.country, CAST(sum(l.base_value) AS DECIMAL(38, 6)) AS base_value,
         count(DISTINCT l.position_id) AS positions
  FROM latest l JOIN assets a ON a.batch = l.batch AND a.position = l.position_id GROUP BY ALL)
SELECT portfolio_id, country, base_value, positions,
       CASE WHEN sum(base_value) OVER (PARTITION BY portfolio_id) <> 0
            THEN CAST(base_value AS DOUBLE) / CAST(sum(base_value) OVER (PARTITION BY portfolio_id) AS DOUBLE) END AS share
FROM per"""

APPROX_DISTINCT_INSTRUMENTS_SQL = f"""WITH {_VALUATIONS_CTE}
SELECT p.node AS portfolio_id, count(DISTINCT a.asset) AS instruments
FROM positions p JOIN assets a ON a.batch = p.batch AND a.position = p.target
WHERE a.asset IS NOT NULL GROUP BY ALL"""

VALUATION_CHANGES_FLAT_SQL = f"""WITH {_VALUATIONS_CTE},
base_amount AS (
  SELECT pr.batch, pr.s AS change, min(am.o) AS o, arg_min(am.datatype, am.o) AS datatype
  FROM link pr
  JOIN link ty ON ty.batch = pr.batch AND ty.s = pr.o AND ty.p = '{_RDF_TYPE}' AND ty.o = '{_CMN}MarketValueBaseCurrency'
  JOIN (SELECT DISTINCT batch, s, o, datatype FROM ld_triples WHERE p = '{_CUR}hasAmount') am
    ON am.batch = pr.batch AND am.s = pr.o
  WHERE pr.p = '{_CUR}hasPrice' GROUP BY ALL)
SELECT DISTINCT c.batch, c.s AS position, c.o AS change,
       {_instant('nav.o', 'nav.datatype')} AS nav_time,
       {_decimal('sh.o', 'sh.datatype')} AS share_change,
       {_decimal('b.o', 'b.datatype')} AS base_change
FROM link c
LEFT JOIN attr nav ON nav.batch = c.batch AND nav.s = c.o AND nav.p = '{_PRT}hasNAVDateTime'
LEFT JOIN attr sh ON sh.batch = c.batch AND sh.s = c.o AND sh.p = '{_SHARES}'
LEFT JOIN base_amount b ON b.batch = c.batch AND b.change = c.o
WHERE c.p = '{_PRT}hasPositionValuationChange' AND (c.batch, c.s) IN (SELECT (batch, target) FROM positions)"""

COST_VALUATIONS_SQL = f"""WITH {_VALUATIONS_CTE}
SELECT DISTINCT c.batch, c.s AS position, c.o AS cost_valuation,
       {_instant('nav.o', 'nav.datatype')} AS nav_time, x.o AS price_id, pt.o AS price_type,
       {_decimal('am.o', 'am.datatype')} AS amount, cu.o AS currency
FROM link c
JOIN link x ON x.batch = c.batch AND x.s = c.o AND x.p = '{_ACQ}'
LEFT JOIN attr nav ON nav.batch = c.batch AND nav.s = c.o AND nav.p = '{_PRT}hasNAVDateTime'
LEFT JOIN attr pt ON pt.batch = x.batch AND pt.s = x.o AND pt.p = '{_RDF_TYPE}'
LEFT JOIN attr am ON am.batch = x.batch AND am.s = x.o AND am.p = '{_CUR}hasAmount'
LEFT JOIN attr cu ON cu.batch = x.batch AND cu.s = x.o AND cu.p = '{_CUR}hasCurrency'
WHERE c.p = '{_PRT}hasCostValuation' AND (c.batch, c.s) IN (SELECT (batch, target) FROM positions)"""

INSTRUMENT_CLOSING_PRICES_SQL = f"""WITH {_VALUATIONS_CTE},
closing AS (
  SELECT DISTINCT l.batch, l.s AS instrument, l.o AS price FROM link l
  JOIN link ty ON ty.batch = l.batch AND ty.s = l.o AND ty.p = '{_RDF_TYPE}' AND ty.o = '{_CLOSING}'
  WHERE l.p = '{_CUR}hasPrice'),
obs AS (SELECT DISTINCT batch, s, o, datatype FROM ld_triples WHERE p = '{_OBSERVED}'),
rows AS (
  SELECT c.batch, c.instrument, {_instant('ob.o', 'ob.datatype')} AS observed_at, cu.o AS currency,
         {_decimal('am.o', 'am.datatype')} AS amount, TRY_CAST(ve.o AS INTEGER) AS version
  FROM closing c
  LEFT JOIN obs ob ON ob.batch = c.batch AND ob.s = c.price
  LEFT JOIN attr am ON am.batch = c.batch AND am.s = c.price AND am.p = '{_CUR}hasAmount'
  LEFT JOIN attr cu ON cu.batch = c.batch AND cu.s = c.price AND cu.p = '{_CUR}hasCurrency'
  LEFT JOIN attr ve ON ve.batch = c.batch AND ve.s = c.price AND ve.p = '{_VERSION}')
SELECT instrument, observed_at, currency, amount, version, count(DISTINCT batch) AS sources
FROM rows GROUP BY ALL"""

ORACLES.update({
    "position_valuations_flat": POSITION_VALUATIONS_FLAT_SQL,
    "latest_position_valuation": LATEST_POSITION_VALUATION_SQL,
    "portfolio_market_value": PORTFOLIO_MARKET_VALUE_SQL,
    "currency_exposure": CURRENCY_EXPOSURE_SQL,
    "implied_fx_rates": IMPLIED_FX_RATES_SQL,
    "position_assets": POSITION_ASSETS_SQL,
    "issuer_exposure": ISSUER_EXPOSURE_SQL,
    "country_exposure": COUNTRY_EXPOSURE_SQL,
    "approx_distinct_instruments": APPROX_DISTINCT_INSTRUMENTS_SQL,
    "valuation_changes_flat": VALUATION_CHANGES_FLAT_SQL,
    "cost_valuations": COST_VALUATIONS_SQL,
    "instrument_closing_prices": INSTRUMENT_CLOSING_PRICES_SQL,
})

# The same tables reached through the streaming and storing jobs.
ORACLES.update({
    "jsonld_stream_ingest": JSONLD_SCAN_SQL,
    "nt_stream_ingest": NTRIPLES_SCAN_SQL,
    "manifest_stream_status": MANIFEST_LATEST_STATE_SQL,
    "graph_export_ntriples_job": TURTLE_EXPORT_SQL,
    "price_graph_build": PRICE_TRIPLES_SQL,
    "fund_register_graph_build": ENTITY_TRIPLES_SQL,
})

TRIPLE_UNION_SQL = f"""WITH {_NT_CTE}
SELECT * FROM nt_triples
UNION SELECT * FROM ({PRICE_TRIPLES_SQL})
UNION SELECT * FROM ({ENTITY_TRIPLES_SQL})"""

AUDIT_COLUMNS_SQL = """
SELECT *, TIMESTAMPTZ '2026-12-31 12:00:00+00' AS _loadtime, '{}' AS _params, '--batches all' AS _args,
       'graphfold' AS _libs
FROM fund_register"""

POSITIONS_STREAM_SQL = f"""WITH {_HOLDINGS_CTE}
SELECT batch, {{'id': node, 'type': '{_FUND}', 'label': label}} AS "Portfolio",
       {{'id': target, 'type': '{_HAS_CONSTITUENT}'}} AS "Position"
FROM positions WHERE batch IN (SELECT batch FROM manifest_log WHERE processState = 'complete')"""

_CSV_CTE = r"""
csv_heads AS (
  SELECT file, regexp_replace(regexp_replace(regexp_replace(arg_min(line, line_id), '\r+$', ''), '^\x{FEFF}', ''),
                              '^\s+|\s+$', '', 'g') AS head
  FROM csv_lines WHERE line_no = 1 GROUP BY file),
csv_cols AS (
  SELECT file, list_transform(regexp_extract_all(',' || head, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda f:
           lower(regexp_replace(CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                     THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END,
                                '^\s+|\s+$', '', 'g'))) AS cols
  FROM csv_heads),
csv_body AS (
  SELECT l.file, l.line_no, l.line, c.cols,
         list_transform(regexp_extract_all(',' || regexp_replace(l.line, '\r+$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                          THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields
  FROM csv_lines l JOIN csv_cols c USING (file)
  WHERE l.line_no > 1 AND NOT regexp_full_match(regexp_replace(l.line, '\r+$', ''), '\s*')),
csv_typed AS (
  SELECT file, line_no, line, cols, fields,
    nullif(CASE WHEN list_position(cols, 'name') > 0 THEN fields[list_position(cols, 'name')] END, '') AS name,
    nullif(CASE WHEN list_position(cols, 'place') > 0 THEN fields[list_position(cols, 'place')] END, '') AS place,
    nullif(CASE WHEN list_position(cols, 'age') > 0 THEN fields[list_position(cols, 'age')] END, '') AS age_text
  FROM csv_body),
csv_judged AS (
  SELECT *, CASE WHEN len(fields) <> len(cols) THEN 'field_count'
                 WHEN age_text IS NOT NULL AND NOT (regexp_full_match(age_text, '-?[0-9]+')
                      AND TRY_CAST(age_text AS INTEGER) IS NOT NULL) THEN 'bad_age' END AS reason
  FROM csv_typed)
"""

CSV_SCAN_SQL = f"""WITH {_CSV_CTE}
SELECT file, line_no, name, place, CAST(age_text AS INTEGER) AS age FROM csv_judged WHERE reason IS NULL"""

CSV_BAD_ROWS_SQL = f"WITH {_CSV_CTE} SELECT file, line_no, line, reason FROM csv_judged WHERE reason IS NOT NULL"

JOB_FAILURES_SQL = f"""WITH {_HOLDINGS_CTE},
all_batches AS (SELECT batch FROM ld_documents UNION SELECT batch FROM manifest_log),
status AS (
  SELECT DISTINCT d.doc_id, d.batch, d.path,
         CASE WHEN NOT json_valid(d.body) THEN 'unreadable'
              WHEN d.doc_id IN (SELECT doc_id FROM bad_docs) OR json_type(CAST(d.body AS JSON)) <> 'OBJECT'
              THEN 'unsupported' END AS code
  FROM ld_documents d)
SELECT batch, 'read' AS step, 'missing' AS code, batch AS context, 1 AS count
FROM all_batches WHERE batch NOT IN (SELECT batch FROM ld_documents)
UNION ALL
SELECT batch, 'read', code, min(path), count(DISTINCT doc_id) FROM status WHERE code IS NOT NULL GROUP BY batch, code
UNION ALL
SELECT h.batch, 'flatten', 'missing_tag', min(h.node), count(DISTINCT h.node)
FROM holders h LEFT JOIN tags t USING (batch, node) WHERE t.label IS NULL GROUP BY h.batch"""

REGISTER_GRAPH_RECONCILE_SQL = f"""WITH {_HOLDINGS_CTE},
reg AS (SELECT DISTINCT portfolio_iri FROM fund_register WHERE class_iri = '{_FUND}'),
graph AS (SELECT node AS portfolio_iri FROM ports UNION SELECT node FROM positions),
typed AS (SELECT node AS portfolio_iri, count(DISTINCT batch) AS batches FROM ports GROUP BY node)
SELECT x.portfolio_iri, x.portfolio_iri IN (SELECT portfolio_iri FROM reg) AS in_register,
       x.portfolio_iri IN (SELECT portfolio_iri FROM graph) AS in_graph, coalesce(t.batches, 0) AS batches
FROM (SELECT portfolio_iri FROM reg UNION SELECT portfolio_iri FROM graph) x
LEFT JOIN typed t USING (portfolio_iri)"""

INVERSE_LINK_MISMATCH_SQL = f"""WITH {_JSONLD_TRIPLES_CTE},
pairs(fwd, inv) AS (VALUES ('{_HAS_CONSTITUENT}', 'https://spec.edmcouncil.org/fibo/ontology/FND/Arrangements/Arrangements/isConstituentOf'),
  ('{_PRT}hasPositionValuation', '{_PRT}isPositionValuationFor'),
  ('{_PRT}hasPositionValuationChange', '{_PRT}isPositionValuationChangeFor')),
f AS (SELECT DISTINCT t.batch, x.fwd AS forward, t.s AS a, t.o AS b FROM ld_triples t JOIN pairs x ON t.p = x.fwd),
i AS (SELECT DISTINCT t.batch, x.fwd AS forward, t.o AS a, t.s AS b FROM ld_triples t JOIN pairs x ON t.p = x.inv),
described_nodes AS (SELECT DISTINCT batch, s FROM ld_triples)
SELECT batch, forward, a, b, 'missing_inverse' AS side FROM f
WHERE (batch, b) IN (SELECT (batch, s) FROM described_nodes)
  AND (batch, forward, a, b) NOT IN (SELECT (batch, forward, a, b) FROM i)
UNION ALL
SELECT batch, forward, a, b, 'missing_forward' FROM i WHERE (batch, forward, a, b) NOT IN (SELECT (batch, forward, a, b) FROM f)"""

ORACLES.update({
    "triple_union": TRIPLE_UNION_SQL,
    "audit_columns": AUDIT_COLUMNS_SQL,
    "positions_stream": POSITIONS_STREAM_SQL,
    "csv_scan": CSV_SCAN_SQL,
    "csv_bad_rows": CSV_BAD_ROWS_SQL,
    "job_failures": JOB_FAILURES_SQL,
    "register_graph_reconcile": REGISTER_GRAPH_RECONCILE_SQL,
    "inverse_link_mismatch": INVERSE_LINK_MISMATCH_SQL,
})

_DOC_TERMS = """
doc_terms AS (
  SELECT DISTINCT p.doc_id, p.batch, p.k AS term FROM props p WHERE NOT starts_with(p.k, '@')
  UNION SELECT DISTINCT doc_id, batch, term FROM node_types WHERE term IS NOT NULL)
"""

IRI_EXPAND_SQL = f"""WITH {_JSONLD_TRIPLES_CTE}, {_DOC_TERMS}
SELECT t.doc_id, t.term, CASE WHEN position(':' IN t.term) > 0 THEN e.prefixed ELSE e.with_vocab END AS iri
FROM doc_terms t JOIN expanded e ON e.doc_id = t.doc_id AND e.term = t.term"""

UNKNOWN_PREFIXES_SQL = f"""WITH {_JSONLD_TRIPLES_CTE}, {_DOC_TERMS}
SELECT t.doc_id, t.batch, t.term, split_part(t.term, ':', 1) AS prefix FROM doc_terms t
WHERE position(':' IN t.term) > 0 AND split_part(t.term, ':', 1) <> '_'
  AND NOT starts_with(substr(t.term, length(split_part(t.term, ':', 1)) + 2), '//')
  AND NOT EXISTS (SELECT 1 FROM ctx c WHERE c.doc_id = t.doc_id AND c.k = split_part(t.term, ':', 1))"""

BLANK_NODE_SCOPING_SQL = f"""WITH {_JSONLD_TRIPLES_CTE},
labels AS (
  SELECT doc_id, raw_id AS label FROM node_ids WHERE starts_with(raw_id, '_:')
  UNION SELECT doc_id, ref FROM value_parts WHERE starts_with(ref, '_:'))
SELECT doc_id, label, '_:d' || doc_id || '_' || substr(label, 3) AS scoped FROM labels
WHERE doc_id NOT IN (SELECT doc_id FROM bad_docs)"""

ORACLES.update({
    "iri_expand": IRI_EXPAND_SQL,
    "unknown_prefixes": UNKNOWN_PREFIXES_SQL,
    "blank_node_scoping": BLANK_NODE_SCOPING_SQL,
})

FUND_OF_FUNDS_CLOSURE_SQL = f"""WITH RECURSIVE {_HOLDINGS_CTE},
links AS (SELECT e.batch, e.node AS src, e.target AS dst FROM edges e
          JOIN ports p ON p.batch = e.batch AND p.node = e.target),
bound AS (SELECT count(*) AS n FROM ports),
walk(batch, portfolio, reached, depth) AS (
  SELECT batch, src, dst, 1 FROM links
  UNION
  SELECT w.batch, w.portfolio, l.dst, w.depth + 1 FROM walk w JOIN links l ON l.batch = w.batch AND l.src = w.reached
  WHERE w.depth < (SELECT n FROM bound))
SELECT batch, portfolio, reached, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY ALL"""

LOOK_THROUGH_POSITIONS_SQL = f"""WITH RECURSIVE {_HOLDINGS_CTE},
links AS (SELECT e.batch, e.node AS src, e.target AS dst FROM edges e
          JOIN ports p ON p.batch = e.batch AND p.node = e.target),
bound AS (SELECT count(*) AS n FROM ports),
walk(batch, portfolio, reached, depth) AS (
  SELECT batch, src, dst, 1 FROM links
  UNION
  SELECT w.batch, w.portfolio, l.dst, w.depth + 1 FROM walk w JOIN links l ON l.batch = w.batch AND l.src = w.reached
  WHERE w.depth < (SELECT n FROM bound)),
closure AS (SELECT batch, portfolio, reached, min(depth) AS depth FROM walk GROUP BY ALL),
scope AS (SELECT batch, node AS portfolio, node AS q, 0 AS depth FROM ports
          UNION ALL SELECT batch, portfolio, reached, depth FROM closure),
held AS (SELECT DISTINCT t.batch, t.s AS q, t.o AS position FROM ld_triples t
         WHERE t.p = '{_HAS_CONSTITUENT}' AND (t.batch, t.o) NOT IN (SELECT (batch, node) FROM ports)),
joined AS (SELECT s.batch, s.portfolio, h.position, s.q, s.depth,
                  row_number() OVER (PARTITION BY s.batch, s.portfolio, h.position ORDER BY s.q, s.depth) AS rn
           FROM scope s JOIN held h ON h.batch = s.batch AND h.q = s.q)
SELECT batch, portfolio, position, q AS via, CAST(depth AS INTEGER) AS depth FROM joined WHERE rn = 1"""

PORTFOLIO_SUBGRAPH_SQL = f"""WITH RECURSIVE {_HOLDINGS_CTE},
links AS (SELECT DISTINCT batch, s AS src, o AS dst FROM ld_triples WHERE o_kind IN ('iri', 'bnode')),
reach(batch, root, node) AS (
  SELECT batch, node, node FROM ports
  UNION
  SELECT r.batch, r.root, l.dst FROM reach r JOIN links l ON l.batch = r.batch AND l.src = r.node)
SELECT r.root AS portfolio, t.batch, t.s, t.p, t.o, t.o_kind, t.datatype, t.lang
FROM reach r JOIN ld_triples t ON t.batch = r.batch AND t.s = r.node"""

ORACLES.update({
    "fund_of_funds_closure": FUND_OF_FUNDS_CLOSURE_SQL,
    "look_through_positions": LOOK_THROUGH_POSITIONS_SQL,
    "portfolio_subgraph": PORTFOLIO_SUBGRAPH_SQL,
})

HELD_POSITIONS_SQL = f"""WITH {_VALUATIONS_CTE},
price_rows AS (
  SELECT pr.batch, pr.s AS valuation, list_sort(list({{'type': pt.o, 'id': pr.o,
           'amount': {_decimal('am.o', 'am.datatype')}, 'currency': cu.o}})) AS prices
  FROM link pr
  LEFT JOIN attr pt ON pt.batch = pr.batch AND pt.s = pr.o AND pt.p = '{_RDF_TYPE}'
  LEFT JOIN attr am ON am.batch = pr.batch AND am.s = pr.o AND am.p = '{_CUR}hasAmount'
  LEFT JOIN attr cu ON cu.batch = pr.batch AND cu.s = pr.o AND cu.p = '{_CUR}hasCurrency'
  WHERE pr.p = '{_CUR}hasPrice' GROUP BY ALL),
held AS (
  SELECT v.batch, v.s AS position, v.o AS valuation, ty.o AS type,
         {_instant('nav.o', 'nav.datatype')} AS nav, {_decimal('sh.o', 'sh.datatype')} AS shares,
         CASE WHEN me.datatype IS NULL OR me.datatype = '{_XSD}string' THEN me.o END AS method, r.prices
  FROM link v
  LEFT JOIN attr ty ON ty.batch = v.batch AND ty.s = v.o AND ty.p = '{_RDF_TYPE}'
  LEFT JOIN attr nav ON nav.batch = v.batch AND nav.s = v.o AND nav.p = '{_PRT}hasNAVDateTime'
  LEFT JOIN attr sh ON sh.batch = v.batch AND sh.s = v.o AND sh.p = '{_SHARES}'
  LEFT JOIN attr me ON me.batch = v.batch AND me.s = v.o AND me.p = '{_METHOD}'
  LEFT JOIN price_rows r ON r.batch = v.batch AND r.valuation = v.o
  WHERE v.p = '{_PRT}hasPositionValuation')
SELECT p.batch, {{'id': p.node, 'type': '{_FUND}', 'label': p.label}} AS "Portfolio",
       {{'id': p.target, 'type': '{_HAS_CONSTITUENT}'}} AS "Position",
       CASE WHEN h.valuation IS NOT NULL THEN {{'id': h.valuation, 'type': h.type, 'navDateTime': h.nav,
            'shares': h.shares, 'method': h.method,
            'prices': coalesce(h.prices, [])}} END AS "HeldPosition"
FROM positions p LEFT JOIN held h ON h.batch = p.batch AND h.position = p.target"""

ORACLES["held_positions"] = HELD_POSITIONS_SQL

BATCH_PROFILE_SQL = f"""WITH {_HOLDINGS_CTE},
per_doc AS (
  SELECT doc_id, any_value(batch) AS batch, any_value(strlen(body)) AS bytes,
         min(received_at) AS first_received, max(received_at) AS last_received,
         bool_or(NOT json_valid(body) OR doc_id IN (SELECT doc_id FROM bad_docs)
                 OR json_type(CASE WHEN json_valid(body) THEN CAST(body AS JSON) END) <> 'OBJECT') AS rejected
  FROM ld_documents GROUP BY doc_id),
b AS (SELECT batch, count(*) AS documents, sum(bytes) AS bytes, count(*) FILTER (WHERE rejected) AS unreadable,
             min(first_received) AS first_received, max(last_received) AS last_received FROM per_doc GROUP BY batch)
SELECT b.batch, b.documents, CAST(b.bytes AS BIGINT) AS bytes, b.unreadable,
       (SELECT count(*) FROM ld_triples t WHERE t.batch = b.batch) AS triples,
       (SELECT count(*) FROM ports p WHERE p.batch = b.batch) AS portfolios,
       (SELECT count(*) FROM positions q WHERE q.batch = b.batch) AS positions,
       b.first_received, b.last_received
FROM b"""

ORACLES["batch_profile"] = BATCH_PROFILE_SQL

VALUATION_COVERAGE_SQL = f"""WITH {_VALUATIONS_CTE},
pos AS (SELECT DISTINCT batch, node, target FROM positions)
SELECT q.batch, count(*) AS positions,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM link v WHERE v.batch = q.batch AND v.s = q.target
                                 AND v.p = '{_PRT}hasPositionValuation')) AS valued,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM link v JOIN link x ON x.batch = v.batch AND x.s = v.o
                                 AND x.p = '{_CUR}hasPrice'
                                 WHERE v.batch = q.batch AND v.s = q.target AND v.p = '{_PRT}hasPositionValuation')) AS priced,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM link a WHERE a.batch = q.batch AND a.s = q.target
                                 AND a.p = '{_OWNED}')) AS with_asset,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM link a JOIN link d ON d.batch = a.batch AND d.s = a.o
                                 WHERE a.batch = q.batch AND a.s = q.target AND a.p = '{_OWNED}')) AS described_asset
FROM pos q GROUP BY q.batch"""

ORACLES["valuation_coverage"] = VALUATION_COVERAGE_SQL

POSITION_VALUATION_HISTORY_SQL = f"""WITH {_VALUATIONS_CTE},
pv AS (SELECT portfolio_id, position_id, valuation_id, max(batch) AS batch FROM flat
       WHERE nav_time IS NOT NULL GROUP BY ALL),
rows AS (
  SELECT pv.portfolio_id, pv.position_id, pv.valuation_id, pv.batch,
         any_value(f.nav_time) AS nav_time, any_value(f.shares) AS shares,
         arg_min(f.amount, f.price_id) FILTER (WHERE f.price_type = '{_CMN}MarketValueBaseCurrency') AS base_value
  FROM pv JOIN flat f ON f.portfolio_id = pv.portfolio_id AND f.position_id = pv.position_id
    AND f.valuation_id = pv.valuation_id AND f.batch = pv.batch
  GROUP BY ALL)
SELECT portfolio_id, position_id, valuation_id, batch, nav_time, shares, base_value,
  shares - lag(shares) OVER w AS share_change, base_value - lag(base_value) OVER w AS base_change
FROM rows WINDOW w AS (PARTITION BY portfolio_id, position_id ORDER BY nav_time, valuation_id)"""

ORACLES["position_valuation_history"] = POSITION_VALUATION_HISTORY_SQL

BATCH_CHANGES_SQL = f"""WITH {_VALUATIONS_CTE},
feeds AS (
  SELECT batch, regexp_extract(batch, '^(?:landing/jsonld/)?([^/]*)', 1) AS feed,
         coalesce(max(CAST(timezone('UTC', as_of) AS DATE)),
           TRY_CAST(regexp_extract(batch, '^landing/jsonld/[^/]+/(\\d{{4}}-\\d{{2}}-\\d{{2}})/', 1) AS DATE)) AS day
  FROM ld_documents GROUP BY batch),
held AS (
  SELECT DISTINCT feed, day, node AS portfolio_id, target AS position_id FROM positions JOIN feeds USING (batch)),
ranked AS (
  SELECT feed, day, portfolio_id, position_id, shares,
         row_number() OVER (PARTITION BY feed, day, portfolio_id, position_id
           ORDER BY nav_time DESC, valuation_id DESC, batch DESC) AS rn
  FROM flat JOIN feeds USING (batch) WHERE nav_time IS NOT NULL),
state AS (SELECT h.feed, h.day, h.portfolio_id, h.position_id, r.shares FROM held h
          LEFT JOIN ranked r ON r.rn = 1 AND r.feed = h.feed AND r.day = h.day
            AND r.portfolio_id = h.portfolio_id AND r.position_id = h.position_id
          WHERE h.day IS NOT NULL),
days AS (SELECT DISTINCT feed, day FROM state),
pairs AS (SELECT d.feed, d.day, max(e.day) AS prev_day FROM days d JOIN days e ON e.feed = d.feed AND e.day < d.day
          GROUP BY d.feed, d.day),
cur AS (SELECT x.feed, x.day, x.prev_day, s.portfolio_id, s.position_id, s.shares FROM pairs x
        JOIN state s ON s.feed = x.feed AND s.day = x.day),
old AS (SELECT x.feed, x.day, x.prev_day, s.portfolio_id, s.position_id, s.shares AS prev_shares FROM pairs x
        JOIN state s ON s.feed = x.feed AND s.day = x.prev_day)
SELECT c.feed, c.day, c.prev_day, 'added' AS change, c.portfolio_id AS portfolio, c.position_id AS position,
       c.shares, NULL::DECIMAL(20, 6) AS prev_shares
FROM cur c WHERE NOT EXISTS (SELECT 1 FROM old o WHERE o.feed = c.feed AND o.day = c.day
  AND o.portfolio_id = c.portfolio_id AND o.position_id = c.position_id)
UNION ALL
SELECT o.feed, o.day, o.prev_day, 'removed', o.portfolio_id, o.position_id, NULL, o.prev_shares
FROM old o WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE o.feed = c.feed AND o.day = c.day
  AND o.portfolio_id = c.portfolio_id AND o.position_id = c.position_id)
UNION ALL
SELECT c.feed, c.day, c.prev_day, 'revalued', c.portfolio_id, c.position_id, c.shares, o.prev_shares
FROM cur c JOIN old o ON o.feed = c.feed AND o.day = c.day AND o.portfolio_id = c.portfolio_id
  AND o.position_id = c.position_id
WHERE c.shares IS DISTINCT FROM o.prev_shares"""

ORACLES["batch_changes"] = BATCH_CHANGES_SQL
