"""Personal data in texts: fixed patterns, and terms that give away where such data stands.

E-mail addresses, IPv4 addresses, card and phone numbers are found by pattern
and checked by their own rules.  Other terms disclose them: a term that stands
beside an entity almost wherever it occurs carries nearly all the information
that an entity is there.  Disclosure is the pointwise mutual information of
term and entity as a share of the information in the entity itself, from
counts over the whole corpus: 1 means that the term always stands beside the
entity, 0 that it is no more likely there than any word.  It is measured
against each kind of entity, which finds words like "phone", and against each
single value, which finds the name that goes with one address.  Terms above
the limit are replaced like the entities.

Keys and passwords follow no pattern of their own: many harmless strings mix
letters and digits too.  They are entities all the same for the terms beside
them.  Where a term such as "token" turns out to disclose such strings, those
beside it are secrets and are replaced as well.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.sources.stages import checkpoint

# Kind, pattern, and a cheap test that a text may hold a match.  Looking behind for the start of a run keeps long runs linear.
KINDS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", r"@"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][0-9\x20-]{10}"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
}
TERM, SECRET = "term", "secret"
#: Strings that may be secrets: at least 20 characters, letters and digits mixed.
_MIXED = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"
#: Characters beside an entity in which terms count as standing next to it, and the letters that a term needs.
BESIDE, LETTERS = 24, r"\p{L}{3,32}"
_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: Column, kind: str, rank: int) -> Column:
    """All matches with their places, from the lengths of the matches and of what lies between them."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("out"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(span).cast(_SPAN)).alias("out"))

    return F.filter(F.aggregate(parts, nothing, add, lambda done: done["out"]), lambda s: s["value"].isNotNull())


def _entities(text: Column) -> Column:
    """Spans of all kinds in ``KINDS``, by start and then in the order of the kinds."""

    def of(rank: int, kind: str) -> Column:
        pattern, hint = KINDS[kind]
        spans = F.filter(_matches(text, F.lit(pattern), kind, rank), lambda s: _valid(kind, s["value"]))
        return F.when(text.rlike(hint), spans).otherwise(F.array().cast(_SPAN))

    return F.array_sort(F.concat(*[of(rank, kind) for rank, kind in enumerate(KINDS)]))


def _mixed(text: Column) -> Column:
    """Spans of the strings that may be secrets."""
    return F.when(text.rlike(_MIXED), _matches(text, F.lit(_MIXED), SECRET, len(KINDS))).otherwise(F.array().cast(_SPAN))


def disclosing_terms(docs: DataFrame, limit: float = 0.9, support: int = 5) -> DataFrame:
    """(term, kind, disclosure) of the terms that disclose entities in ``docs`` (text).

    Disclosure is the highest of those for the kind and for its single values.
    A term needs ``support`` different texts in which it stands beside the
    entity, so the copies of one text do not make its words suspicious.
    Strings that may be secrets count as entities here.
    """
    text = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    hints = "|".join([*(hint for _, hint in KINDS.values()), _MIXED])
    entities = F.concat(_entities(F.col("text")), _mixed(F.col("text")))
    spans = text.where(F.col("text").rlike(hints)).select("text", F.xxhash64("text").alias("copy"), F.explode(entities).alias("s"))
    first = F.greatest(F.col("s.start") - BESIDE, F.lit(0))
    before = F.regexp_extract_all(F.substr("text", first + 1, F.col("s.start") - first), F.lit(rf"(?<=\P{{L}}){LETTERS}(?!\p{{L}})"), F.lit(0))
    after = F.regexp_extract_all(F.substr("text", F.col("s.end") + 1, F.lit(BESIDE)), F.lit(rf"(?<!\p{{L}}){LETTERS}(?=\P{{L}})"), F.lit(0))
    # One number or address in several spellings is one entity.
    value = F.when(F.col("s.kind").isin("card", "phone"), F.regexp_replace("s.value", "[^0-9]", "")).otherwise(F.lower("s.value")).alias("value")
    terms = spans.select("s.kind", value, "copy", F.explode(F.concat(before, after)).alias("term")).withColumn("term", F.lower("term"))
    beside = checkpoint(terms.groupBy("kind", "value", "term", "copy").agg(F.count("*").alias("n")), "privacy-beside")
    words = text.select(F.explode(F.regexp_extract_all("text", F.lit(rf"(?<!\p{{L}}){LETTERS}(?!\p{{L}})"), F.lit(0))).alias("term"))
    counts = checkpoint(words.groupBy("term").agg(F.count("*").alias("n")).groupBy(F.lower("term").alias("term")).agg(F.sum("n").alias("n")).where(F.col("n") >= support), "privacy-words")
    total = counts.agg(F.sum("n")).first()[0] or 1

    def disclosed(*entity: str) -> DataFrame:
        near = beside.groupBy(*entity, "term").agg(F.sum("n").alias("near"), F.count_distinct("copy").alias("texts")).where(F.col("texts") >= support)
        usual = beside.groupBy(*entity).agg((F.sum("n") / F.lit(float(total))).alias("usual"))
        share = F.least(F.col("near") / F.col("n"), F.lit(1.0))
        disclosure = 1 - F.log(share) / F.log(F.least("usual", F.lit(0.999)))
        # There are only a few kinds, and each has many terms.
        usual = usual if "value" in entity else F.broadcast(usual)
        return near.join(counts, "term").join(usual, list(entity)).select("term", "kind", disclosure.alias("disclosure"))

    found = disclosed("kind").unionByName(disclosed("kind", "value")).where(F.col("disclosure") >= limit)
    return found.groupBy("term", "kind").agg(F.max("disclosure").alias("disclosure"))


def _with_spans(docs: DataFrame, limit: float, support: int) -> DataFrame:
    """(row, text, spans) for every row of ``docs``."""
    text = F.coalesce("text", F.lit(""))
    # Rows without a doc_id are known by their text.
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("id"), text.alias("text"))
    terms = disclosing_terms(docs, limit, support).groupBy("term").agg(F.bool_or(F.col("kind") == SECRET).alias("cue"))
    terms = checkpoint(terms, "privacy-terms")
    entities = _entities(F.col("text"))
    if terms.isEmpty():
        return rows.select("row", "text", entities.alias("spans"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(rf"(?<!\p{{L}}){LETTERS}(?!\p{{L}})"), F.lit(0)))
    listed = lambda term: F.array_join(F.array_sort(F.collect_set(term)), "|")
    held = rows.select("id", F.explode(words).alias("term")).join(terms, "term").groupBy("id")
    held = held.agg(listed(F.col("term")).alias("terms"), listed(F.when(F.col("cue"), F.col("term"))).alias("cues"))
    held = checkpoint(held.withColumnRenamed("id", "holder"), "privacy-held")

    def places(terms: str, kind: str, rank: int) -> Column:
        pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col(terms), F.lit(r")(?!\p{L})"))
        return F.when(F.length(terms) > 0, _matches(F.col("text"), pattern, kind, rank)).otherwise(F.array().cast(_SPAN))

    def apart(spans: str, others: str) -> Column:
        """The spans that overlap with none of the others."""
        return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))

    beside = lambda s: F.exists("cue_places", lambda c: (s["start"] < c["end"] + BESIDE) & (c["start"] < s["end"] + BESIDE))
    joined = rows.join(held, F.col("id") == F.col("holder"), "left").withColumn("entities", entities)
    joined = joined.withColumn("cue_places", places("cues", TERM, len(KINDS) + 1))
    joined = joined.withColumn("mixed", F.when(F.size("cue_places") > 0, _mixed(F.col("text"))).otherwise(F.array().cast(_SPAN)))
    joined = joined.withColumn("secrets", F.filter(apart("mixed", "entities"), beside)).withColumn("found", F.concat("entities", "secrets"))
    # A term inside an entity needs no span of its own.
    joined = joined.withColumn("own", places("terms", TERM, len(KINDS) + 1))
    return joined.select("row", "text", F.array_sort(F.concat("found", apart("own", "found"))).alias("spans"))


def find_personal_data(docs: DataFrame, limit: float = 0.9, support: int = 5) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text; other columns are ignored).

    spans is sorted by place and holds start, end (code points, end
    exclusive), kind (``email``, ``ip``, ``card``, ``phone``, ``secret`` or
    ``term``) and value.  Null and empty texts have no spans, repeated rows have the same,
    and an empty table gives an empty result.
    """
    return _with_spans(docs.select("doc_id", "text"), limit, support).select("row.doc_id", "spans")


def redact(docs: DataFrame, limit: float = 0.9, support: int = 5) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; overlapping spans become one, null texts stay null."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done: Column, span: Column) -> Column:
        gap = F.substr("text", done["at"] + 1, span["start"] - done["at"])
        new = F.concat(done["out"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] >= done["at"], new).otherwise(done["out"]).alias("out"))

    clean = F.aggregate("spans", start, add, lambda done: F.concat(done["out"], F.substr("text", done["at"] + 1, F.length("text"))))
    text = F.when(F.size("spans") > 0, clean).otherwise(F.col("row.text"))
    return _with_spans(docs, limit, support).select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
