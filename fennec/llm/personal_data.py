"""Personal data: fixed patterns, and the terms around them that give them away.

Mail addresses, IP addresses, card and phone numbers are found by pattern; they
are the protected entities.  A term next to such an entity can reveal it even
after the entity itself is masked.  How strongly it does is estimated from
co-occurrence over the whole corpus: of all distinct texts that hold the term,
the share that hold it next to this very entity.  Most entities occur once or
twice, so the share is smoothed instead of asking for many texts.  Terms
beyond a first disclosure threshold are generalised, beyond a second removed.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennec.llm.common import distinct_texts, run_folder, stored, text_or_empty

KINDS = ("email", "ip", "card", "phone")
NEAR_WORDS = 5  # on each side of an entity
GENERALISE, REMOVE = 0.5, 0.9  # share of the term's texts
FLUSH_TERMS = 300_000
WORKER_TERMS = 200_000  # disclosing terms that every worker may hold

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")
NEAR_CHARS = 120

SPANS = "array<struct<start: long, kind: long, end: long, action: string>>"
SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64()), ("action", pa.string())])


def _luhn(digits: str) -> bool:
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def entities(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every protected entity, in order."""
    found, free = [], 0
    for match in DOMAIN.finditer(text):  # from the sign, as the part before it may be very long
        start = match.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            free = match.end()
            found.append((start, 0, free))
    for match in IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 12 and 12 <= len(digits := _digits(match[0])) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= len(_digits(match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def _terms(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """(start, end) of every term that belongs to no entity, in order."""
    found, free = [], 0
    for start, _, end in [*spans, (len(text), 0, 0)]:
        if start > free:
            found += [m.span() for m in WORD.finditer(text, free, start)]
        free = max(free, end)
    return found


def _neighbours(text: str, spans: list[tuple[int, int, int]], terms: list[tuple[int, int]]) -> Iterator[tuple[str, int, int]]:
    """Each entity with the (start, end) of the terms next to it."""
    starts = [a for a, _ in terms]
    for start, _, end in spans:
        entity, before, after = text[start:end].lower(), bisect_left(starts, start), bisect_left(starts, end)
        for a, b in terms[max(0, before - NEAR_WORDS) : before] + terms[after : after + NEAR_WORDS]:
            if a >= start - NEAR_CHARS and b <= end + NEAR_CHARS:
                yield entity, a, b


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold an entity next to a term, added up within a task.  A
    null entity or term stands for any, also for none."""
    terms, pairs = Counter(), Counter()

    def packed() -> pa.RecordBatch:
        entity, term = [None] * len(terms) + [e for e, _ in pairs], [*terms, *(t for _, t in pairs)]
        n = [*terms.values(), *pairs.values()]
        return pa.RecordBatch.from_arrays([pa.array(entity, pa.string()), pa.array(term, pa.string()), pa.array(n, pa.int64())], ["entity", "term", "n"])

    for batch in batches:
        for text in batch["text"]:
            text = text.as_py()
            own = entities(text)
            free = _terms(text, own) if own else []
            terms.update({w.lower() for w in ([text[a:b] for a, b in free] if own else WORD.findall(text))})
            pairs.update({(None, None), *((text[a:b].lower(), None) for a, _, b in own), *((e, text[a:b].lower()) for e, a, b in _neighbours(text, own, free))})
            if len(terms) + len(pairs) > FLUSH_TERMS:
                yield packed()
                terms.clear()
                pairs.clear()
    yield packed()


def disclosing_terms(docs: DataFrame, text: str = "text") -> DataFrame:
    """The terms that give an entity away (``term``), each with its ``action``.
    Equal texts count once, so that copies prove nothing.

    The share of a term's texts that hold it next to the entity is taken as if
    one more text held the term without it: a term of a single text is
    generalised, and only one that many texts confirm is removed.  The term must
    also carry more than half of the information that the entity itself has, so
    that an entity found in most texts isn't given away by every word.
    """
    folder = run_folder(docs.sparkSession, "personal-data")
    texts = distinct_texts(docs.select(F.md5(text_or_empty(text)).alias("key"), text_or_empty(text).alias("text")), folder)
    counts = texts.select("text").mapInArrow(_count, "entity string, term string, n long").groupBy("entity", "term").agg(F.sum("n").alias("n"))
    counts = stored(counts, folder, "counts")
    documents = counts.where("entity is null and term is null").agg(F.sum("n")).first()[0]
    pairs = counts.where("entity is not null and term is not null").withColumnRenamed("n", "n_pair")
    holders = counts.where("entity is not null and term is null").select("entity", F.col("n").alias("n_entity"))
    terms = counts.where("term is not null").groupBy("term").agg(F.max(F.when(F.col("entity").isNull(), F.col("n"))).alias("n_term"), F.max(F.when(F.col("entity").isNotNull(), F.col("n"))).alias("most"))
    share = F.col("n_pair") / (F.col("n_term") + 1)
    told = F.pow(F.col("n_pair") / F.col("n_term"), 2) * F.lit(documents) > F.col("n_entity")
    found = pairs.join(terms.where(F.col("most") / (F.col("n_term") + 1) >= GENERALISE), "term").join(holders, "entity")
    found = found.where((share >= GENERALISE) & told).groupBy("term").agg(F.max(share).alias("share"))
    action = F.when(F.col("share") >= REMOVE, "remove").otherwise("generalise")
    return stored(found.select("term", action.alias("action")), folder, "terms")


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pii_spans`` to every row: an array of (start, kind, end, action) by
    start, in characters, end exclusive.  Kinds 0 to 3 are those of ``KINDS``
    with action "mask"; kind 4 is a disclosing term with action "generalise" or
    "remove", wherever it stands, also in texts without the entity.

    Null and empty texts have no spans.  Rows with equal texts get equal spans,
    whatever their ids.  An input column named like the result is replaced.
    """
    disclosing = disclosing_terms(docs, text)
    if disclosing.count() <= WORKER_TERMS:
        held = {r.term: r.action for r in disclosing.collect()}

        def marked(texts: pa.Array) -> pa.Array:
            return pa.array([_marked(t.as_py(), held) for t in texts], pa.list_(SPAN))

        return docs.withColumn("pii_spans", F.arrow_udf(marked, SPANS)(text_or_empty(text)))

    # Too many for every worker: each text gets those among its own words.
    docs = docs.withColumn("_pii_key", F.md5(text_or_empty(text)))
    texts = distinct_texts(docs.select(F.col("_pii_key").alias("key"), text_or_empty(text).alias("text")), run_folder(docs.sparkSession, "personal-data"))
    own = texts.mapInArrow(_own_terms, "key string, term string").join(disclosing, "term")
    own = own.groupBy(F.col("key").alias("_pii_key")).agg(F.map_from_entries(F.collect_list(F.struct("term", "action"))).alias("_pii_terms"))
    spans = F.arrow_udf(_marked_with_own, SPANS)(text_or_empty(text), "_pii_terms")
    return docs.join(own, "_pii_key", "left").withColumn("pii_spans", spans).drop("_pii_key", "_pii_terms")


def _own_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each text."""
    for batch in batches:
        for key, text in zip(batch["key"], batch["text"], strict=True):
            terms = list({w.lower() for w in WORD.findall(text.as_py())})
            yield pa.RecordBatch.from_pydict({"key": pa.array([key.as_py()] * len(terms), pa.string()), "term": pa.array(terms, pa.string())})


def _marked(text: str, disclosing: dict[str, str]) -> list[dict]:
    own = entities(text)
    terms = () if disclosing.keys().isdisjoint({w.lower() for w in WORD.findall(text)}) else _terms(text, own)
    marks = [(a, len(KINDS), b, disclosing[t]) for a, b in terms if (t := text[a:b].lower()) in disclosing]
    return [dict(zip(SPAN.names, s, strict=True)) for s in sorted([*((*s, "mask") for s in own), *marks])]


def _marked_with_own(texts: pa.Array, terms: pa.Array) -> pa.Array:
    rows = zip(texts, terms, strict=True)
    return pa.array([_marked(text.as_py(), dict(own.as_py() or ())) for text, own in rows], pa.list_(SPAN))


def _mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
    masked = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        parts, at = [], 0
        for span in own or []:
            if span["start"] >= at:
                parts += [text[at : span["start"]], {"mask": f"[{[*KINDS, ''][span['kind']]}]", "generalise": "[term]", "remove": ""}[span["action"]]]
            at = max(at, span["end"])
        masked.append("".join([*parts, text[at:]]) if text is not None else None)
    return pa.array(masked, pa.string())


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """``find_personal_data`` applied: entities become their kind in brackets,
    generalised terms ``[term]``, removed terms nothing.  Null stays null."""
    return find_personal_data(docs, text).withColumn(text, F.arrow_udf(_mask, "string")(text, "pii_spans"))
