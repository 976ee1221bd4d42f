"""Finding and removing personal data, and the words that give it away.

Direct identifiers (e-mail addresses, IP addresses, card and phone numbers) are found by
pattern.  Removing them is not enough when a word of the document points to the same person,
so the corpus is asked how much such words reveal.  For an identifier e and a word t anywhere
in its documents, the pointwise mutual information

    PMI(t; e) = log( N * n(t, e) / (n(t) * n(e)) )

over numbers of documents says how much t tells about e, and -log(n(e) / N) is all there is
to tell.  The quotient is the disclosed share.  From ``GENERALISE`` on the word is replaced
by its class, from ``REMOVE`` on it is removed, wherever it stands in documents with that
identifier.

Evidence is counted in different texts, so copies of one text are no evidence.  An identifier
in fewer than ``MIN_TEXTS`` of them borrows it from the narrowest class that has enough: its
mail domain, then its kind.  If all members of a class c are alike, PMI(t; e) is PMI(t; c).
Words that would meet an identifier so often by chance once in N trials do not count.

Everything is built from SQL functions.  Texts are scanned once for identifiers and once
to count words; all other steps work on the documents that hold identifiers.

Defined results: a NULL text is empty and has no spans.  Positions are code points, the end
is exclusive.  Matches of one kind do not overlap; those failing their check are dropped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickvault.llm.columns import stored, text_or_empty

# Possessive quantifiers and the look-behind keep long runs linear; the matches are those of
# [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+     e-mail address
# [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)                   IP address
# [0-9]([\x20-]?[0-9])+                                  card number
# \+[0-9][\x20().0-9-]+[0-9]                             phone number
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
TERM = "term"
MIN_TEXTS = 3
GENERALISE = 0.6
REMOVE = 0.9
_WORD = r"[\p{L}\p{N}]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _matches(text: Column, kind: str) -> Column:
    """Matches in order: value and characters since the last match."""
    pattern = PATTERNS[kind]
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(values))
    found = F.zip_with(
        values, gaps, lambda value, gap: F.struct(F.lit(kind).alias("kind"), value.alias("value"), F.length(gap).alias("gap"))
    )
    return F.when(text.rlike(pattern), found)


def _passes_luhn(digits: Column) -> Column:
    """Whether the weighted digit sum, every second digit from the right doubled, ends in 0."""
    backwards = F.reverse(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(backwards, place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(kind == "card", F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _identifiers(docs: DataFrame) -> DataFrame:
    """Valid matches of all documents: row, kind, value, start, end and scopes.

    ``scopes`` names the identifier and then the classes it belongs to, the narrowest first.
    """
    matches = docs.select("row", F.explode("matches").alias("own")).select("row", F.posexplode("own").alias("nth", "m"))
    reached = Window.partitionBy("row", "m.kind").orderBy("nth")
    length = F.length("m.value")
    end = F.sum(F.col("m.gap") + length).over(reached)
    placed = matches.withColumn("end", end).select("row", "m.*", (F.col("end") - length).alias("start"), "end")
    domain = F.when(F.col("kind") == "email", F.concat(F.lit("email @"), F.lower(F.substring_index("value", "@", -1))))
    scopes = F.array_compact(F.array(F.concat_ws(" ", "kind", "value"), domain, "kind"))
    return placed.where(_valid(F.col("kind"), F.col("value"))).drop("gap").withColumn("scopes", scopes)


def _lowered(text: Column) -> Column:
    """``text`` in lower case with every character in its place (the dotted capital I alone would become two)."""
    return F.lower(F.replace(text, F.lit("\u0130"), F.lit("i")))


def _words(rows: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Words of the documents with identifiers, outside of these: row, term (lower case), start, end."""
    lowered = _lowered(F.col("content"))
    words = F.regexp_extract_all(lowered, F.lit(f"{_WORD}+"), F.lit(0))
    gaps = F.transform(F.slice(F.split(lowered, f"{_WORD}+", -1), 1, F.size(words)), F.length)
    taken = identifiers.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("taken"))
    each = rows.where("content IS NOT NULL").select("row", F.posexplode(F.arrays_zip(words.alias("term"), gaps.alias("gap"))).alias("nth", "w"))
    length = F.length("w.term")
    end = F.sum(F.col("w.gap") + length).over(Window.partitionBy("row").orderBy("nth"))
    placed = each.withColumn("end", end).select("row", "w.term", (F.col("end") - length).alias("start"), "end")
    inside = F.exists("taken", lambda t: (t["start"] < F.col("end")) & (t["end"] > F.col("start")))
    return placed.join(taken, "row").where(~inside).drop("taken")


def disclosing_terms(docs: DataFrame, rows: DataFrame, identifiers: DataFrame, words: DataFrame, text: str) -> DataFrame:
    """row, term and the disclosed share, for words that reveal at least ``GENERALISE`` of an identifier in their document."""
    total = float(rows.count())
    first = rows.where("content IS NOT NULL").groupBy("text_hash").agg(F.min("row").alias("row"))
    held = stored(
        identifiers.select("row", F.explode("scopes").alias("scope"))
        .distinct()
        .join(first.select("row", F.lit(1).alias("new")), "row", "left")
        .fillna(0, "new")
    )
    sizes = held.groupBy("scope").agg(F.count(F.lit(1)).alias("n_scope"), F.sum("new").alias("texts"))
    everything = F.log(F.lit(total) / F.col("n_value"))
    # A class so large that even a word found in all of it and nowhere else reveals too little is left out.
    sources = stored(
        identifiers.select("scopes")
        .distinct()
        .select(F.col("scopes")[0].alias("identifier"), F.posexplode("scopes").alias("level", "scope"))
        .join(sizes, "scope")
        .groupBy("identifier")
        .agg(
            F.min(F.when(F.col("texts") >= MIN_TEXTS, F.struct("level", "scope", "n_scope"))).alias("source"),
            F.max(F.when(F.col("level") == 0, F.col("n_scope"))).alias("n_value"),
        )
        .select("identifier", "source.scope", "source.n_scope", everything.alias("everything"))
        .where((F.col("everything") > 0) & (F.log(F.lit(total) / F.col("n_scope")) >= GENERALISE * F.col("everything")))
    )
    terms = words.select("row", "term").distinct()
    together = (
        held.join(sources.select("scope", "n_scope").distinct(), "scope")
        .join(terms, "row")
        .groupBy("scope", "n_scope", "term")
        .agg(F.count(F.lit(1)).alias("n_both"), F.sum("new").alias("texts"))
        .where(F.col("texts") >= MIN_TEXTS)
    )
    all_words = F.array_distinct(F.split(_lowered(text_or_empty(text)), r"[^\p{L}\p{N}]+"))
    in_documents = docs.select(F.explode(all_words).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    revealed = F.log(F.lit(total) * F.col("n_both") / (F.col("n_term") * F.col("n_scope")))
    evidence = (
        together.join(in_documents, "term")
        .select("scope", "term", "texts", revealed.alias("revealed"))
        .where(F.col("texts") * F.col("revealed") >= math.log(max(total, 1)))
    )
    holders = identifiers.select("row", F.col("scopes")[0].alias("identifier")).distinct()
    told = holders.join(sources, "identifier").groupBy("row", "scope").agg(F.min("everything").alias("everything"))
    return (
        told.join(terms, "row")
        .join(evidence, ["scope", "term"])
        .groupBy("row", "term")
        .agg(F.max(F.col("revealed") / F.col("everything")).alias("share"))
        .where(F.col("share") >= GENERALISE)
    )


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, text_hash and ``spans``.

    ``spans`` is an array of (start, kind_order, end, kind, replacement) by position; kinds are those
    of ``PATTERNS`` and ``term``.
    """
    content = text_or_empty(text)
    found = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(f"`{doc_id}`").alias("doc_id"),
        content.alias("content"),
        F.array_compact(F.array(*(_matches(content, kind) for kind in KINDS))).alias("matches"),
    )
    holds = F.exists("matches", lambda own: F.exists(own, lambda m: _valid(m["kind"], m["value"])))
    # Only the texts that hold identifiers are needed again.
    rows = stored(
        found.withColumn("holds", holds).select(
            "row",
            "doc_id",
            F.xxhash64("content").alias("text_hash"),
            *(F.when(F.col("holds"), F.col(c)).alias(c) for c in ("content", "matches")),
        )
    )
    identifiers = stored(_identifiers(rows))
    words = _words(rows, identifiers)
    terms = disclosing_terms(docs, rows, identifiers, words, text)
    word = F.substring("content", F.col("start").cast("int") + 1, F.lit(1))
    word_class = F.when(F.col("term").rlike(r"^\p{N}+$"), "<NUMBER>").when(word.rlike(r"^\p{Lu}"), "<NAME>")
    replacement = F.when(F.col("share") >= REMOVE, "").otherwise(F.coalesce(word_class, F.lit("<WORD>")))
    revealing = words.join(terms, ["row", "term"]).join(rows.select("row", "content"), "row").select(
        "row", F.lit(TERM).alias("kind"), "start", "end", replacement.alias("replacement")
    )
    direct = identifiers.select("row", "kind", "start", "end", F.concat(F.lit("<"), F.upper("kind"), F.lit(">")).alias("replacement"))
    order = F.array_position(F.array(*map(F.lit, [*KINDS, TERM])), F.col("kind"))
    spans = (
        direct.unionByName(revealing)
        .select("row", F.struct("start", order.alias("kind_order"), "end", "kind", "replacement").alias("span"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("span")).alias("spans"))
    )
    none = F.array().cast("array<struct<start: bigint, kind_order: bigint, end: bigint, kind: string, replacement: string>>")
    return rows.join(spans, "row", "left").select("doc_id", "text_hash", F.coalesce("spans", none).alias("spans"))


def redact(docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every span of ``found`` in ``text`` replaced.  Where spans overlap the first one counts."""
    key = F.struct(F.col(f"`{doc_id}`").alias("id"), F.xxhash64(text_or_empty(text)).alias("hash"))
    named = found.where(F.size("spans") > 0).select(
        F.struct(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).alias("key"), "spans"
    )
    rows = docs.select(F.struct("*").alias("doc"), text_or_empty(text).alias("content"), key.alias("key"))
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def replace(done: Column, span: Column) -> Column:
        between = F.substring(F.col("content"), (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        replaced = F.struct(F.concat(done["text"], between, span["replacement"]).alias("text"), span["end"].alias("at"))
        return F.when(span["start"] >= done["at"], replaced).otherwise(done)

    done = F.aggregate("spans", start, replace)
    rest = F.substring(F.col("content"), (done["at"] + 1).cast("int"), F.length("content"))
    joined = rows.join(named.dropDuplicates(["key"]), "key", "left")
    redacted = F.when(F.col("spans").isNull(), F.col(f"doc.`{text}`")).otherwise(F.concat(done["text"], rest))
    return joined.select(
        *(redacted.alias(c) if c.lower() == text.lower() else F.col(f"doc.`{c}`") for c in docs.columns)
    )
