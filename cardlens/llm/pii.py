"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust their score.

Everything here is built from SQL functions.  The patterns use possessive
repeats and look-behinds so that each runs in linear time on any text, and the time
for the spans found grows with their number, also if one text holds very many.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What is looked for, in order of precedence.  An e-mail address begins where a
# run of its characters begins, or where the address before it ended.  An account
# number is found by its first four signs; the group holds all that it may extend to.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+[A-Za-z0-9]?))[A-Z]{2}[0-9]{2}",
    "id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
# Words near a span, on either side, that make it likelier to be personal data.
CONTEXT = {
    "email": "mail|contact|write", "ip": "ip|address|host|login", "card": "card|visa|credit|pay",
    "phone": "phone|tel|call|mobile|fax", "iban": "iban|account|bank|transfer", "id": "ssn|social security|tax|identity",
}
CONTEXT_CHARS = 40
# Score of a confirmed span without and with a context word; those under KEEP are dropped.
SCORES = {"email": (0.8, 1.0), "ip": (0.6, 0.9), "card": (0.8, 1.0), "phone": (0.6, 0.9), "iban": (0.8, 1.0), "id": (0.3, 0.8)}
KEEP = 0.5
# Long texts and lists are handled in parts of this size (a power of two): to reach a place
# in a text, or to add to a list, takes as long as the whole of it is.
PART_BITS = 8
PART = 1 << PART_BITS
SPANS = "array<struct<start:int,end:int,value:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def states_before(items: Column, step: Callable[[Column, Column], Column]) -> Column:
    """For each item the number that ``step(number, item)`` has made of 0 by the items before it."""
    def parts_of(items: Column) -> Column:
        def part(i: Column) -> Column:
            places = F.sequence(i * PART, F.least((i + 1) * PART, F.size(items)) - 1)
            return F.transform(places, lambda place: F.get(items, place))

        return F.transform(F.sequence(F.lit(0), F.shiftright(F.size(items) - 1, PART_BITS)), part)

    def within(part: Column, start: Column) -> Column:
        every = F.aggregate(part, F.array(start), lambda out, item: F.array_append(out, step(F.element_at(out, -1), item)))
        return F.slice(every, 1, F.size(part))

    def joined(parts: Column) -> Column:
        starts = F.aggregate(parts, F.array(F.lit(0)), lambda out, part: F.array_append(out, F.aggregate(part, F.element_at(out, -1), step)))
        return bound(starts, lambda starts: F.flatten(F.transform(parts, lambda part, i: within(part, F.get(starts, i)))))

    return bound(items, lambda items: F.when(F.size(items) > 0, bound(parts_of(items), joined)).otherwise(F.array().cast("array<int>")))


def text_parts(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))


def excerpt(parts: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end`` (exclusive), from its :func:`text_parts`."""
    first = F.shiftright(start, PART_BITS)
    near = F.transform(F.sequence(first, F.greatest(first, F.shiftright(end - 1, PART_BITS))), lambda i: F.get(parts, i))
    return F.substr(F.array_join(near, ""), start - F.shiftleft(first, PART_BITS) + 1, end - start)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    def add(total: Column, pair: Column) -> Column:
        doubled = pair["digit"] * 2
        return total + F.when(pair["place"] % 2 == 0, pair["digit"]).otherwise(
            F.when(doubled > 9, doubled - 9).otherwise(doubled))

    places = F.transform(F.split(F.reverse(number), ""),
                         lambda d, i: F.struct(d.cast("int").alias("digit"), i.alias("place")))
    return F.aggregate(places, F.lit(0), add) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an account number in capitals and digits leaves 1 when divided by 97, letters counting from A = 10."""
    turned = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))

    def add(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


def confirmed(kind: str, value: Column) -> Column:
    """The checks of a kind beyond its pattern."""
    if kind == "ip":
        return ~value.rlike(r"(?<![0-9])0*+(?:[0-9]{4}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")
    if kind == "card":
        return passes_luhn(digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    if kind == "iban":
        bare = F.replace(value, F.lit(" "), F.lit(""))
        return F.length(bare).between(15, 34) & ~bare.rlike("[a-z]") & passes_mod97(bare)
    return F.lit(True)


def located(found: Column, gaps: Column) -> Column:
    """Matches with their offsets, from the matches and the stretches of text before and between them."""
    steps = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")))

    def span(pair: Column, before: Column) -> Column:
        start = before + pair["gap"]
        return F.struct(start.alias("start"), (start + F.length(pair["value"])).alias("end"), pair["value"].alias("value"))

    return bound(steps, lambda steps: F.zip_with(
        steps, states_before(steps, lambda at, pair: at + pair["gap"] + F.length(pair["value"])), span))


def whole_accounts(heads: Column, runs: Column) -> Column:
    """Account numbers from their beginnings and the runs of capitals and digits there.

    The words after a number may look like a part of it, so the longest part of
    the run that ends with a word and passes the checks counts.
    """
    def extended(head: Column, run: Column) -> Column:
        words = F.split(run, " ")
        parts = F.transform(words, lambda _, i: F.array_join(F.slice(words, 1, i + 1), " "))
        value = F.try_element_at(F.filter(parts, lambda part: confirmed("iban", part)), F.lit(-1))
        return F.struct(head["start"].alias("start"), (head["start"] + F.length(value)).alias("end"), value.alias("value"))

    def end_of_last(at: Column, span: Column) -> Column:
        return F.when(at <= span["start"], span["end"]).otherwise(at)

    def apart(found: Column) -> Column:
        free = F.zip_with(found, states_before(found, end_of_last), lambda span, at: F.when(at <= span["start"], span))
        return F.filter(free, lambda span: span.isNotNull())

    return bound(F.filter(F.zip_with(heads, runs, extended), lambda span: span["value"].isNotNull()), apart)


def find_pii(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text, spans)``: for each text its spans ``(start, kind, end, value, score)`` in order of start.

    Offsets count code points, the end is exclusive.  Spans of one kind never
    overlap; spans of different kinds may.  E-mail and IP addresses, card and
    phone numbers stay whatever their score; an identity number without a
    context word nearby is dropped.  A null text counts as empty.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in PATTERNS.items()])
    none = F.array().cast(SPANS)
    any_found = F.greatest(*[F.size(k) for k in PATTERNS]) > 0
    rows = rows.select("doc_id", "text", F.when(any_found, text_parts(F.col("text"))).alias("parts"), *[
        F.when(F.size(k) > 0, located(F.col(k), F.split("text", p, -1))).otherwise(none).alias(k) for k, p in PATTERNS.items()])

    runs = F.regexp_extract_all("text", F.lit(PATTERNS["iban"]), F.lit(1))
    rows = rows.withColumn("iban", F.when(F.size("iban") > 0, whole_accounts(F.col("iban"), runs)).otherwise(none))

    def scored(kind: str, order: int) -> Column:
        plain, near = SCORES[kind]

        def score(span: Column) -> Column:
            before = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
            around = F.concat_ws("\n", excerpt(F.col("parts"), before, span["start"]),
                                 excerpt(F.col("parts"), span["end"], span["end"] + CONTEXT_CHARS))
            return F.struct(span["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
                            span["end"].alias("end"), span["value"].alias("value"),
                            F.when(F.lower(around).rlike(rf"\b(?:{CONTEXT[kind]})"), near).otherwise(plain).alias("score"))

        checked = F.filter(F.col(kind), lambda span: confirmed(kind, span["value"]))
        return F.filter(F.transform(checked, score), lambda span: span["score"] >= KEEP)

    return rows.select("doc_id", "text", F.array_sort(F.concat(*[scored(k, i) for i, k in enumerate(PATTERNS)])).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; spans that overlap become one."""
    def replaced(parts: Column) -> Column:
        def piece(span: Column, at: Column) -> Column:
            return F.when(span["start"] >= at, F.concat(excerpt(parts, at, span["start"]), F.lit("["), F.upper(span["kind"]), F.lit("]")))

        done = states_before(spans, lambda at, span: F.greatest(at, span["end"]))
        rest = F.substr(text, F.array_max(F.transform(spans, lambda span: span["end"])) + 1)
        return F.concat(F.array_join(F.zip_with(spans, done, piece), ""), rest)

    return bound(text_parts(text), replaced)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced and ``n_chars`` counted anew; other columns stay."""
    kept = [c for c in docs.columns if c not in ("text", "n_chars")]
    found = find_pii(docs.select(F.struct(*kept).alias("doc_id"), "text"))
    text = F.when(F.size("spans") > 0, redacted(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    whole = found.select("doc_id", text.alias("text")).select("doc_id.*", "text")
    return whole.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)
