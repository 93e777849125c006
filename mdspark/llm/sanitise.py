"""Find personal data, and the words that give it away.

Patterns find the protected entities: addresses, card and phone numbers. A
word beside an entity is judged by how much of the entity's information it
carries over the whole corpus: a name that stands by an address and hardly
anywhere else reveals it, "the" does not. Seen once, a name and any other rare
word carry the same information, so how the corpus writes a word decides as
well: names are seldom written small. Everything here is a DataFrame
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdspark.llm.columns import let
from mdspark.llm.storage import stored
from mdspark.operators.trajectory import join_dimension

KINDS = ("email", "ip", "card", "phone")
# A match may begin at the edge of a run of its characters or where the last
# match ended: the same matches as without this, but no run is read twice.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Texts without these have no valid match of the kind.
_HINTS = {"email": "@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"(?:[0-9][\x20-]?){14}", "phone": r"\+[0-9]"}
TERM = "term"
_LETTER = r"[\p{L}\p{M}]"
_NAME = rf"(?<!{_LETTER})\p{{L}}{_LETTER}*+"
_SMALL = rf"(?<!{_LETTER})\p{{Ll}}{_LETTER}*+"
# Words this near to an entity, in characters on either side, may reveal it.
CONTEXT_CHARS = 60
_WHOLE_TEXT = 1 << 30
_SPAN = "array<struct<start:int,end:int,value:string>>"
_TAGGED = "array<struct<start:int,order:int,end:int,kind:string,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: let(
            F.regexp_replace(part, "^0+", ""), lambda n: (F.length(n) < 3) | ((F.length(n) == 3) & (n <= "255"))))
    if kind == "card":
        return let(_digits(value), lambda n: F.length(n).between(14, 19) & F.call_function("luhn_check", n))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _matches(text: Column, pattern: Column) -> Column:
    """Start, end and value of every match, counted in code points.

    The pieces between the matches give their places.
    """
    def place(found: Column) -> Column:
        pairs = F.arrays_zip(found.getField("gap"), found.getField("value"))
        placed = F.aggregate(
            F.slice(pairs, 1, F.size(found.getField("value"))),
            F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans")),
            lambda held, pair: let(held["at"] + F.length(pair["gap"]), lambda start: F.struct(
                (start + F.length(pair["value"])).alias("at"),
                F.concat(held["spans"], F.array(F.struct(
                    start.alias("start"), (start + F.length(pair["value"])).alias("end"), pair["value"].alias("value")))).alias("spans"))))
        return placed["spans"]

    found = F.struct(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    return let(found, place)


def entity_spans(text: Column, kind: str) -> Column:
    """Valid matches of one kind in ``text``: leftmost, not overlapping."""
    spans = F.filter(_matches(text, F.lit(PATTERNS[kind])), lambda s: _valid(kind, s["value"]))
    return F.when(text.rlike(_HINTS[kind]), spans).otherwise(F.array().cast(_SPAN))


def _tagged(spans: Column, kind: str, order: int) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")))


def all_entities(text: Column) -> Column:
    """The spans of every kind in order of their start, then of ``KINDS``."""
    return F.sort_array(F.concat(*(_tagged(entity_spans(text, k), k, i) for i, k in enumerate(KINDS))))


def revealing_terms(found: DataFrame, docs: DataFrame, disclosure: float, small: float, context: int | None) -> DataFrame:
    """Words that reveal an entity, per document that holds the entity.

    ``found`` has ``doc_id``, ``text_key``, ``text`` and ``entities``;
    ``docs`` is the corpus that all counts cover. With N documents, of which
    n(e) hold entity e, the entity carries log(N / n(e)) of information; a
    word next to it carries the pointwise mutual information of the two. One
    more document with the word, as likely to hold the entity as any, is
    imagined: so a single sighting proves little in a handful of documents,
    and nearly all in a large corpus.
    Returns ``doc_id``, ``text_key`` and ``terms``, a pattern of the words
    whose share of the information is at least ``disclosure``, and which at
    most a share of ``small`` of their documents writes with a small first
    letter.
    """
    start, end, reach = F.col("span.start"), F.col("span.end"), context if context is not None else _WHOLE_TEXT
    before = F.substring("text", F.greatest(start - reach, F.lit(0)) + 1, F.least(start, F.lit(reach)))
    after = F.substring("text", end + 1, F.lit(reach))
    # A word that the context cuts does not count; the text's own ends cut none.
    before = F.when(start <= reach, F.concat(F.lit(" "), before)).otherwise(before)
    after = F.when(F.length("text") - end <= reach, F.concat(after, F.lit(" "))).otherwise(after)
    names = F.array_distinct(F.concat(
        F.regexp_extract_all(F.lower(before), F.lit(rf"(?<=(?s:.)){_NAME}"), F.lit(0)),
        F.regexp_extract_all(F.lower(after), F.lit(rf"{_NAME}(?=(?s:.))"), F.lit(0))))
    # Every row is a document, repeated ones and those without an id too.
    rows = found.withColumn("row", F.monotonically_increasing_id())
    entity = stored(
        rows.select("row", "doc_id", "text_key", "text", F.explode("entities").alias("span")).select(
            "row", "doc_id", "text_key", F.lower("span.value").alias("entity"), names.alias("names")), "entities")

    near = entity.select("row", "entity", F.explode("names").alias("term")).distinct()
    pairs = near.groupBy("entity", "term").agg(F.count("*").alias("together"))
    held = entity.select("row", "entity").distinct().groupBy("entity").agg(F.count("*").alias("entity_docs"))
    holders = entity.select("doc_id", "text_key", "entity").distinct()
    # A hyphen in front marks the words that a document writes small.
    words = F.regexp_extract_all(F.lower("text"), F.lit(_NAME), F.lit(0))
    written_small = F.transform(F.array_distinct(F.regexp_extract_all("text", F.lit(_SMALL), F.lit(0))), lambda w: F.concat(F.lit("-"), F.lower(w)))
    spoken = docs.select(F.explode(F.array_distinct(F.concat(words, written_small))).alias("word"))
    is_small = F.col("word").startswith("-")
    spoken = spoken.groupBy("word").count().groupBy(F.ltrim("word", F.lit("-")).alias("term")).agg(
        F.sum(F.when(~is_small, F.col("count"))).alias("term_docs"), F.sum(F.when(is_small, F.col("count")).otherwise(0)).alias("small_docs"))
    spoken = spoken.where(F.col("small_docs") <= small * F.col("term_docs")).drop("small_docs")
    total = docs.agg(F.count("*").alias("total"))
    chance = F.col("entity_docs") / F.col("total")
    share = 1 - F.log((F.col("together") + chance) / (F.col("term_docs") + 1)) / F.log(chance)
    flagged = stored(
        pairs.join(spoken, "term").join(held, "entity").join(F.broadcast(total))
        .where((F.col("total") > F.col("entity_docs")) & (share >= disclosure))
        .groupBy("entity").agg(F.collect_set("term").alias("terms")), "revealing")
    # One entity may stand in a large part of all documents.
    told = join_dimension(holders, flagged, "entity", max_rows=100_000).select("doc_id", "text_key", F.explode("terms").alias("term"))
    return told.groupBy("doc_id", "text_key").agg(F.concat(
        F.lit(rf"(?iu)(?<!{_LETTER})(?:"), F.array_join(F.array_sort(F.collect_set("term")), "|"), F.lit(rf")(?!{_LETTER})")).alias("terms"))


def personal_data(docs: DataFrame, disclosure: float = 0.8, small: float = 0.25, context: int | None = CONTEXT_CHARS) -> DataFrame:
    """Add the personal data of every whole text to ``docs``.

    A word within ``context`` characters of an entity (None: anywhere in its
    text) is taken as well if it carries at least ``disclosure`` of the
    entity's information, and at most ``small`` of the documents that hold it
    write it with a small first letter.

    Adds ``entities`` (matches of ``PATTERNS``) and ``spans`` (those and the
    revealing words, of kind ``term``): arrays of start, end, kind and value in
    order, counted in code points, ends exclusive. ``docs`` needs ``doc_id``
    and ``text``; columns that bear the new names are replaced. A null text has
    no spans; null ids, repeated rows and empty tables are allowed.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    own = docs.select("doc_id", text.alias("text"))
    found = own.select("doc_id", F.xxhash64("text").alias("text_key"), "text", all_entities(F.col("text")).alias("entities"))
    terms = stored(revealing_terms(found.where(F.size("entities") > 0), own, disclosure, small, context), "terms").select(
        F.col("doc_id").alias("_term_doc"), F.col("text_key").alias("_term_key"), F.col("terms").alias("_terms"))
    # Only texts that hold an entity can have terms, so no others are shuffled.
    entities = all_entities(text)
    holding = docs.where(F.size(entities) > 0)
    holding = holding.join(
        terms, holding["doc_id"].eqNullSafe(F.col("_term_doc")) & (F.xxhash64(text) == F.col("_term_key")), "left")
    others = docs.where(F.size(entities) == 0).withColumns({
        **{name: F.lit(None).cast(kind) for name, kind in terms.dtypes}, "entities": F.array().cast(_TAGGED)})
    joined = holding.withColumn("entities", entities).select(others.columns).unionByName(others)
    inside = F.when(F.col("_terms").isNotNull(), F.filter(
        _tagged(_matches(text, F.col("_terms")), TERM, len(KINDS)),
        lambda t: ~F.exists("entities", lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"]))))
    spans = F.when(F.col("_terms").isNull(), F.col("entities")).otherwise(F.sort_array(F.concat("entities", inside)))
    return joined.withColumn("spans", spans).drop("_term_doc", "_term_key", "_terms")


def written_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with entities generalised to their kind and revealing words removed.

    Where spans overlap, the first keeps its label and the rest is removed.
    """
    def cut(held: Column, span: Column) -> Column:
        label = F.when(span["kind"] == TERM, "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        added = F.when(span["start"] >= held["at"], F.concat(
            F.substring(text, held["at"] + 1, span["start"] - held["at"]), label)).otherwise("")
        return F.struct(F.greatest(held["at"], span["end"]).alias("at"), F.concat(held["parts"], F.array(added)).alias("parts"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    done = let(F.aggregate(spans, empty, cut), lambda held: F.concat(
        F.array_join(held["parts"], ""), F.substring(text, held["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
