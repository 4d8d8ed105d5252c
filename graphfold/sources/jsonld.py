"""Read JSON-LD holdings documents into the triple table.

Each row of the input carries one document (doc_id, batch, body).  Spark hands
documents to Python in Arrow batches, and each is parsed once, in the task that
read it, a few MB of text at a time: parsed triples take many times the space.  A document is rejected as a whole when it is not
valid JSON ('unreadable') or uses JSON-LD features this reader does not support
('unsupported': @list, @set, @reverse, nested objects that are neither a
reference nor a value, nodes that are no objects, and a @context other than one
object of texts).

Term expansion follows the document's own @context:
  * 'pfx:local' with pfx bound gives namespace + local (plain concatenation);
  * a name whose prefix is '_' or whose rest starts with '//' stays as written;
  * bare names in property keys and @type get @vocab prepended;
  * @id values never take @vocab;
  * blank labels '_:x' become '_:d<doc_id>_x', so labels stay local to their
    document; nodes without an @id get '_:n<doc_id>_<place>'.

Numbers keep the text they are written in.  Of a repeated key the last counts.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphfold import vocab
from graphfold.functions.batches import slices
from graphfold.session import spread

TRIPLES = "array<struct<s:string,p:string,o:string,o_kind:string,datatype:string,lang:string>>"
TERMS = "array<struct<term:string,iri:string,prefix:string,bound:boolean>>"
#: Bytes of documents parsed at once.
PIECE = 1 << 21
UNREADABLE, UNSUPPORTED, OK = "unreadable", "unsupported", "ok"


class Unsupported(ValueError):
    """A valid JSON document that this reader does not take."""


class Number(str):
    """A JSON number as written."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def load(body: str | None) -> object:
    """The JSON value of a text; ValueError if it is none."""
    if body is None:
        raise ValueError("no text")
    try:
        return json.loads(body, parse_int=Number, parse_float=Number, parse_constant=_no_constant)
    except RecursionError:
        raise Unsupported("nested too deeply") from None


def as_text(value: object) -> str | None:
    """A scalar as text, null as None; objects and arrays have none."""
    if isinstance(value, bool):
        return "true" if value else "false"
    if value is None or isinstance(value, str):
        return value
    raise Unsupported("an object or array in place of a text")


def as_list(value: object) -> list:
    return value if isinstance(value, list) else [value]


class Context:
    """Expansion rules of one document's @context."""

    def __init__(self, context: object, doc_id: object):
        if not isinstance(context, dict) or not all(v is None or isinstance(v, str) for v in context.values()):
            raise Unsupported("a @context other than one object of texts")
        self.names, self.doc_id = context, doc_id
        self.vocab = context.get("@vocab")
        self.language = context["@language"].lower() if context.get("@language") else None

    def prefixed(self, term: str) -> str:
        prefix, colon, rest = term.partition(":")
        if not colon or prefix == "_" or prefix.startswith("@") or rest.startswith("//") or self.names.get(prefix) is None:
            return term
        return self.names[prefix] + rest

    def name(self, term: str | None) -> str | None:
        """Expansion of a property key, type or datatype; None for a bare name without @vocab."""
        if term is None or ":" in term:
            return term and self.prefixed(term)
        return None if self.vocab is None else self.vocab + term

    def node(self, term: str) -> str:
        """Expansion of an @id."""
        return f"_:d{self.doc_id}_{term[2:]}" if term.startswith("_:") else self.prefixed(term)


def nodes_of(document: object, doc_id: object) -> tuple[Context, list]:
    """The context and the top-level nodes of a document."""
    if not isinstance(document, dict):
        raise Unsupported("no object")
    return Context(document.get("@context") or {}, doc_id), as_list(document.get("@graph", document))


def value_triple(context: Context, value: object) -> tuple:
    """(o, o_kind, datatype, lang) of one property value."""
    if isinstance(value, dict):
        if "@list" in value or "@set" in value or "@reverse" in value:
            raise Unsupported("@list, @set or @reverse")
        if "@id" in value:
            target = as_text(value["@id"])
            o = target and context.node(target)
            return o, "bnode" if o and o.startswith("_:") else "iri", None, None
        if "@value" in value:
            language = as_text(value.get("@language"))
            return as_text(value["@value"]), "literal", context.name(as_text(value.get("@type"))), language and language.lower()
        raise Unsupported("an object that is neither a reference nor a value")
    text = as_text(value)
    if isinstance(value, bool):
        return text, "literal", vocab.XSD_BOOLEAN, None
    if isinstance(value, Number):
        return text, "literal", vocab.XSD_INTEGER if text.lstrip("-").isdigit() else vocab.XSD_DOUBLE, None
    return text, "literal", None, context.language


def triples_of(document: object, doc_id: object) -> Iterator[tuple]:
    """All triples (s, p, o, o_kind, datatype, lang) of a document; those without a name or value are left out."""
    context, nodes = nodes_of(document, doc_id)
    for place, node in enumerate(nodes):
        if not isinstance(node, dict) or "@reverse" in node or "@list" in node or "@set" in node:
            raise Unsupported("a node that is no plain object")
        name = as_text(node.get("@id"))
        s = f"_:n{doc_id}_{place}" if name is None else context.node(name)
        for kind in as_list(node.get("@type")):
            kind = context.name(as_text(kind))
            if kind is not None:
                yield s, vocab.RDF_TYPE, kind, "iri", None, None
        for key, values in node.items():
            if key.startswith("@"):
                continue
            p = context.name(key)
            for value in as_list(values):
                triple = value_triple(context, value)
                if p is not None and triple[0] is not None:
                    yield s, p, *triple


def terms_of(document: object, doc_id: object) -> list[tuple]:
    """Each property key and node type of a document as (term, iri, prefix, bound)."""
    context, nodes = nodes_of(document, doc_id)
    terms: dict[str, None] = {}
    for node in nodes:
        if isinstance(node, dict):
            terms |= dict.fromkeys(k for k in node if not k.startswith("@"))
            terms |= dict.fromkeys(k for k in as_list(node.get("@type")) if isinstance(k, str))
    return [(t, context.name(t), t.partition(":")[0] if ":" in t else None, t.partition(":")[0] in context.names) for t in terms]


def _strings(values: list) -> pa.Array:
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:  # half a surrogate pair, which JSON can write and UTF-8 cannot
        return pa.array([v and v.encode("utf-8", "replace").decode() for v in values], pa.string())


def _lists(rows: list[list[tuple]], names: list[str]) -> pa.Array:
    """Lists of tuples as an Arrow list of structs; columns are text but for bound."""
    ends = [0]
    for row in rows:
        ends.append(ends[-1] + len(row))
    columns = list(zip(*(t for row in rows for t in row))) or [()] * len(names)
    fields = [pa.array(c, pa.bool_()) if name == "bound" else _strings(c) for c, name in zip(columns, names)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, names))


def _per_document(docs: DataFrame, keep: list[str], read: Callable[[list, list], dict[str, pa.Array]], added: str) -> DataFrame:
    """The columns keep of docs, and what read makes of a batch's bodies and ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body", PIECE):
            made = read(batch.column("body").to_pylist(), batch.column("doc_id").to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *made.values()], [*keep, *made])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in keep)
    return spread(docs).mapInArrow(run, f"{schema}, {added}")


def _read_triples(bodies: list, ids: list) -> dict[str, pa.Array]:
    statuses, triples = [], []
    for body, doc_id in zip(bodies, ids):
        try:
            found, status = list(triples_of(load(body), doc_id)), OK
        except Unsupported:
            found, status = [], UNSUPPORTED
        except ValueError:
            found, status = [], UNREADABLE
        statuses.append(status)
        triples.append(found)
    return {"status": pa.array(statuses, pa.string()), "triples": _lists(triples, ["s", "p", "o", "o_kind", "datatype", "lang"])}


def _read_terms(bodies: list, ids: list) -> dict[str, pa.Array]:
    terms = []
    for body, doc_id in zip(bodies, ids):
        try:
            terms.append(terms_of(load(body), doc_id))
        except ValueError:
            terms.append([])
    return {"terms": _lists(terms, ["term", "iri", "prefix", "bound"])}


def _read_labels(bodies: list, ids: list) -> dict[str, pa.Array]:
    labels = []
    for body, doc_id in zip(bodies, ids):
        found = set()
        try:
            document = load(body)
            mark = f"_:d{doc_id}_"
            for s, _, o, kind, _, _ in triples_of(document, doc_id):
                found |= {x for x in (s, o if kind == "bnode" else "") if x.startswith(mark)}
            context, nodes = nodes_of(document, doc_id)
            found |= {context.node(n["@id"]) for n in nodes if str(n.get("@id")).startswith("_:")}
        except ValueError:
            found = set()
        labels.append([(f"_:{x[len(mark):]}", x) for x in found])
    return {"labels": _lists(labels, ["label", "scoped"])}


def parse_documents(docs: DataFrame) -> DataFrame:
    """Parse each document row into its status and an array of triples.

    Input columns: doc_id, batch, body; all but body are kept.  Adds
      status   'ok', 'unreadable' or 'unsupported'
      triples  array of (s, p, o, o_kind, datatype, lang); empty unless ok
    """
    return _per_document(docs, [c for c in docs.columns if c != "body"], _read_triples, f"status string, triples {TRIPLES}")


def jsonld_scan(docs: DataFrame) -> DataFrame:
    """One row per distinct (batch, s, p, o, o_kind, datatype, lang) of readable documents.

    Repeated deliveries of a document give the same triples (blank labels are
    scoped by doc_id), so the final distinct removes them without a separate
    shuffle of the document bodies.
    """
    return explode_triples(parse_documents(docs.select("doc_id", "batch", "body")), "batch").distinct()


def explode_triples(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per element of the triples array, with the given columns kept."""
    return parsed.select(*keep, F.inline("triples"))


def document_terms(docs: DataFrame) -> DataFrame:
    """Every property key and node @type used in each JSON document, with its expansion.

    One row per distinct (doc_id, term) over documents that parse as JSON;
    columns doc_id, batch, term, iri, prefix (the text before ':' or null),
    bound (whether that prefix is bound in the document's context).
    """
    docs = docs.select("doc_id", "batch", "body")
    return _per_document(docs, ["doc_id", "batch"], _read_terms, f"terms {TERMS}").select(
        "doc_id", "batch", F.inline("terms")).dropDuplicates(["doc_id", "term"])


def blank_labels(docs: DataFrame) -> DataFrame:
    """Blank labels used as @id in each readable document, with their scoped form."""
    docs = docs.select("doc_id", "body")
    labels = _per_document(docs, ["doc_id"], _read_labels, "labels array<struct<label:string,scoped:string>>")
    return labels.select("doc_id", F.inline("labels")).distinct()
