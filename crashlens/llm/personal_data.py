"""Personal data in texts: patterns for the entities, co-occurrence for what reveals them.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Other words can give the same person away: a word that occurs hardly anywhere
but in texts with one address says as much as the address.  In terms of
information, a word t discloses of an entity e

    log2(P(e | t) / P(e))

of the -log2 P(e) bits that naming it would.  The probabilities come from
counts over all documents.  Words that disclose more than a set share are
sanitised along with the entities.  Words are runs of letters and digits of any
length, so staff numbers and user names count too.  Scripts without spaces
between words count by pairs of neighbouring letters instead.

A word in f of N documents can disclose the share d of an entity in c documents
only if f <= c^d * N^(1-d).  Most words are too frequent for most entities, so
few pairs are counted.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.corpus import read_table, stage

#: Patterns of the entity kinds.  Possessive repeats and the guards in front keep matching linear in the
#: text's length; they find the same leftmost matches as the plain forms.
ENTITY_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_OCTETS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$"
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
_UNSPACED = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u31F0-\u31FF"
    r"\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
)
_LETTER = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]"
_UNSPACED_LETTER = rf"[\u0E00-\x{{3FFFF}}&&[{_UNSPACED}]&&[\p{{L}}\p{{M}}]]"
_SPANS = "array<struct<kind:string,start:int,end:int>>"
#: Spans are gathered in lists of this length, since adding to a list copies it.
_GATHERED = 256


def luhn_valid(digits: Column) -> Column:
    """The check sum of card numbers: every second digit from the right counts double."""
    places = F.sequence(F.lit(0), F.length(digits) - 1)
    reverse = F.reverse(digits)
    doubled = F.transform(places, lambda place: F.substring(reverse, place + 1, F.lit(1)).cast("int") * (1 + place % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, n: total + F.when(n > 9, n - 9).otherwise(n)) % 10 == 0


def _is_entity(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(_OCTETS)
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), luhn_valid(digits)).otherwise(False)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def pattern_spans(text: Column, kind: str, pattern: Column, valid=lambda match: F.lit(True)) -> Column:
    """Where ``pattern`` matches in ``text``: leftmost matches, in characters, end exclusive."""
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    steps = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), lambda gap: F.char_length(gap)).alias("gap"), matches.alias("match")
    )

    def follow(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.coalesce(F.char_length(step["match"]), F.lit(0))
        span = F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end")))
        wanted = step["match"].isNotNull() & valid(step["match"])
        full = F.size(state["recent"]) >= _GATHERED
        earlier = F.when(full, F.concat(state["earlier"], F.array(state["recent"]))).otherwise(state["earlier"])
        recent = F.when(full, F.array().cast(_SPANS)).otherwise(state["recent"])
        recent = F.when(wanted, F.concat(recent, span)).otherwise(recent)
        return F.struct(end.alias("at"), recent.cast(_SPANS).alias("recent"), earlier.alias("earlier"))

    nothing = F.array().cast(_SPANS)
    start = F.struct(F.lit(0).alias("at"), nothing.alias("recent"), F.array().cast(f"array<{_SPANS}>").alias("earlier"))
    spans = F.aggregate(steps, start, follow, lambda state: F.flatten(F.concat(state["earlier"], F.array(state["recent"]))))
    return F.when(F.rlike(text, pattern), spans).otherwise(nothing)


def entity_spans(text: Column) -> Column:
    """Spans of all entities, by kind in the order of ``ENTITY_PATTERNS``, then by start."""
    kinds = ENTITY_PATTERNS.items()
    return F.concat(*(pattern_spans(text, k, F.lit(p), lambda m, k=k: _is_entity(k, m)) for k, p in kinds))


def _terms(text: Column) -> Column:
    """Different words of a text, and pairs of neighbouring letters where words have no spaces between them."""
    lower = F.lower(text)
    words = F.regexp_extract_all(lower, F.lit(f"{_LETTER}++"), F.lit(0))
    pairs = F.regexp_extract_all(lower, F.lit(f"(?=({_UNSPACED_LETTER}{{2}}))"), F.lit(1))
    return F.array_distinct(F.concat(words, pairs))


def _term_pattern(terms: Column) -> Column:
    """A pattern for whole words, and for runs of letters that pairs cover; ``(?!)`` stands for no term."""
    paired = F.filter(terms, lambda term: term.rlike(f"^{_UNSPACED_LETTER}"))
    words = F.array_join(F.concat(F.array(F.lit("(?!)")), F.array_except(terms, paired)), "|")
    either = F.transform(paired, lambda t: F.concat(t, F.lit("|(?<="), F.substring(t, 1, 1), F.lit(")"), F.substring(t, 2, 1)))
    pairs = F.array_join(F.concat(F.array(F.lit("(?!)")), either), "|")
    return F.concat(F.lit(f"(?iu)(?<!{_LETTER})(?:"), words, F.lit(f")(?!{_LETTER})|(?:"), pairs, F.lit(")++"))


def _kind_label(kind: Column) -> Column:
    return F.concat(F.lit("["), F.upper(kind), F.lit("]"))


def without_personal_data(text: Column, spans: Column, label: Callable[[Column], Column] = _kind_label) -> Column:
    """The text with each span generalised to its kind, such as ``[EMAIL]``; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def replace(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        done = F.when(span["start"] >= state["at"], F.concat(state["done"], kept, label(span["kind"]))).otherwise(state["done"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), done.alias("done"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    rest = F.aggregate(
        ordered, start, replace, lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.char_length(text)))
    )
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def _own_terms() -> Column:
    """Words of ``text`` outside its ``entities``."""
    return _terms(without_personal_data(F.col("text"), F.col("entities"), lambda kind: F.lit(" ")))


def revealing_terms(found: DataFrame, disclosure: float, min_contexts: int) -> DataFrame:
    """Words (``term``) that disclose an entity of any text.

    ``found`` has ``text`` and ``entities``.  A word and an entity count
    together wherever they stand in the same text.  They need ``min_contexts``
    different texts, so that copies of one text prove nothing.  Parts of an
    entity are not words of their text.
    """
    documents = float(max(found.count(), 1))
    entity = F.transform("entities", lambda span: F.substring(F.col("text"), span["start"] + 1, span["end"] - span["start"]))
    texts = (
        found.where(F.size("entities") > 0)
        .select(F.xxhash64("text").alias("text_id"), F.array_distinct(entity).alias("entities"), _own_terms().alias("terms"))
        .groupBy("text_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("entities").alias("entities"), F.first("terms").alias("terms"))
    )
    texts = stage(texts, "personal-data")
    mentions = texts.select("text_id", "copies", F.explode("entities").alias("entity"))
    entities = mentions.groupBy("entity").agg(F.sum("copies").alias("with_entity"), F.count(F.lit(1)).alias("contexts"))
    frequent = F.pow("with_entity", F.lit(disclosure)) * documents ** (1 - disclosure) * (1 + 1e-9)
    entities = stage(
        entities.where((F.col("contexts") >= min_contexts) & (F.col("with_entity") < documents)).withColumn("most", frequent).drop("contexts"),
        "personal-data",
    )
    repeated = mentions.join(entities, "entity").groupBy("text_id").agg(F.collect_list(F.struct("entity", "most")).alias("repeated"))
    said = texts.select("text_id", "copies", F.explode("terms").alias("term")).join(repeated.select("text_id"), "text_id", "left_semi")
    highest = entities.agg(F.max("most")).first()[0] or 0.0
    seen = said.groupBy("term").agg(F.sum("copies").alias("seen"), F.count(F.lit(1)).alias("contexts"))
    seen = seen.where((F.col("contexts") >= min_contexts) & (F.col("seen") <= highest)).drop("contexts")
    near = (
        said.join(seen, "term")
        .join(repeated, "text_id")
        .select("copies", "term", F.explode(F.filter("repeated", lambda one: one["most"] >= F.col("seen"))["entity"]).alias("entity"))
        .groupBy("term", "entity")
        .agg(F.sum("copies").alias("together"), F.count(F.lit(1)).alias("contexts"))
        .where(F.col("contexts") >= min_contexts)
    )
    share = F.col("with_entity") / F.lit(documents)

    def discloses(with_term: Column) -> Column:
        return F.log2(F.col("together") / with_term / share) >= -disclosure * F.log2(share)

    # A word is in at least as many documents as in those seen so far, so only these can turn out to disclose.
    near = near.join(seen, "term").join(entities, "entity").where(discloses(F.col("seen")))
    near = stage(near.select("term", "with_entity", "together"), "personal-data")
    # All words are counted before they meet these: tasks send each different word once, not its occurrences.
    with_term = found.select(F.explode(_own_terms()).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    return near.join(with_term, "term").where(discloses(F.col("with_term"))).select("term").distinct()


def personal_data_spans(docs: DataFrame, disclosure: float = 0.9, min_contexts: int = 3) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``entities`` and ``revealing``: spans of personal data and of words that reveal it.

    ``docs`` has ``text``; other columns, whatever their names, only travel along
    in ``row``.  Words count as revealing from a share of ``disclosure`` of an
    entity's information on.  Revealing words inside an entity belong to the
    entity.  NULL texts have no spans.
    """
    text = F.coalesce("text", F.lit(""))
    marked = docs.select(F.struct("*").alias("row"), entity_spans(text).alias("entities"))
    marked = stage(marked.withColumn("id", F.monotonically_increasing_id()), "personal-data")
    text = F.coalesce("row.text", F.lit(""))
    found = marked.select("id", text.alias("text"), "entities")
    revealing = stage(revealing_terms(found, disclosure, min_contexts), "personal-data")
    terms = found.select("id", F.explode(_own_terms()).alias("term")).join(revealing, "term")
    terms = stage(terms.groupBy("id").agg(F.collect_list("term").alias("terms")), "personal-data")
    words = F.when(F.col("terms").isNotNull(), pattern_spans(text, "term", _term_pattern(F.col("terms")))).otherwise(F.array().cast(_SPANS))
    apart = F.filter(
        words, lambda word: ~F.exists("entities", lambda e: (e["start"] < word["end"]) & (word["start"] < e["end"]))
    )
    return marked.join(terms, "id", "left").select("row", "entities", apart.alias("revealing"))


def sanitise_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and the words that reveal it generalised in ``text``."""
    marked = personal_data_spans(docs)
    clean = without_personal_data(F.col("row.text"), F.concat("entities", "revealing"))
    return marked.select(*(clean.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in docs.columns))


def _written(spans: Column | str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text of ``documents``: counts by kind, a digest of the entities, all spans."""
    marked = personal_data_spans(read_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("entities", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return marked.select(
        "row.doc_id",
        *(count(kind) for kind in ENTITY_PATTERNS),
        F.sha2(_written("entities").cast("binary"), 256).alias("base_sha256"),
        _written(F.concat("entities", "revealing")).alias("spans"),
    )
