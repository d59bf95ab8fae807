"""Personal data in texts, found and masked with built-in Spark functions.

Regular expressions propose spans and validators confirm them: the Luhn sum
for cards, the remainder by 97 for bank accounts, number ranges for addresses.
Words close to a span raise its score; kinds that are easily mistaken need
such a word, or a neighbour of their kind that has one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = "[A-Za-z0-9._%+-]"
#: Length of a bank account number by country code.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban() -> str:
    """Accounts in groups of four, each as long as its country has them, so
    that a word behind one is not taken for its last group."""

    def rest(length: int) -> str:
        groups, last = divmod(length - 4, 4)
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{last}}}" if last else "")

    lengths = "|".join(f"(?:{'|'.join(codes.split())})[0-9]{{2}}{rest(length)}" for length, codes in IBAN_LENGTHS.items())
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{lengths})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """What one kind of personal data looks like. ``hint`` is a plain string
    or a cheap pattern without which a text has none; ``words`` raise the score
    from ``score``; a span stays from a score of 0.5.

    Repeats are possessive and a match cannot begin inside a run of its own
    characters, so a very long run costs one pass and no stack."""

    name: str
    pattern: str
    hint: str
    words: str
    score: float


KINDS = [
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "mail|contact|write", 0.8),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9][.][0-9]", "address|host|server|client", 0.7),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", "card|visa|credit|debit", 0.8),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "[+][0-9]", "phone|call|mobile|tel", 0.7),
    Kind("iban", _iban(), "[A-Z][0-9][0-9]", "iban|account|bank", 0.8),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-[0-9][0-9]-", "ssn|social security", 0.3),
]
#: Characters before and behind a span that are searched for context words.
CONTEXT = 40
#: Matches, each of two characters or more, that can lie in these.
REACH = CONTEXT // 2
#: What a context word adds to the score.
RAISE = 0.2
#: Matches whose lengths are summed in one block.
BLOCK = 256


def _valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return hit.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "iban":
        # Country and check digits go last, letters count from A = 10; the
        # number leaves 1 when divided by 97.
        plain = F.replace(hit, F.lit(" "), F.lit(""))
        moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
        values = F.transform(
            F.split(moved, ""), lambda c: F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        )
        remainder = F.aggregate(values, F.lit(0), lambda r, v: (r * F.when(v > 9, 100).otherwise(10) + v) % 97)
        return F.length(plain).between(15, 34) & (remainder == 1)
    return F.lit(True)


def _around(cuts: Column, at: Column) -> Column:
    """The text close to a match on both sides, whatever other matches it holds."""

    def joined(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda c: F.concat(c["before"], F.coalesce(c["hit"], F.lit("")))), "")

    first = F.greatest(at - REACH, F.lit(0))
    before = F.concat(joined(F.slice(cuts, first + 1, at - first)), cuts[at]["before"])
    behind = joined(F.slice(cuts, at + 2, F.lit(REACH)))
    return F.concat_ws("\n", F.substring(before, -CONTEXT, CONTEXT), F.substring(behind, 1, CONTEXT))


def _shared(cuts: Column) -> Column:
    """``cuts`` where ``near`` holds for a whole run of close matches if it does
    for one of them. Runs are found in a string with a letter per match."""
    letters = F.transform(
        cuts, lambda c: F.concat(F.when(F.char_length(c["before"]) > CONTEXT, "|").otherwise(""), F.when(c["near"], "x").otherwise("-"))
    )
    runs = F.split(F.array_join(letters, ""), "[|]")
    near = F.flatten(F.transform(runs, lambda run: F.array_repeat(run.contains("x"), F.char_length(run))))
    return F.zip_with(
        cuts, near, lambda c, n: F.struct(c["before"].alias("before"), c["hit"].alias("hit"), F.when(c["near"].isNotNull(), n).alias("near"))
    )


def _proposals(text: Column, kind: Kind) -> Column:
    """The text cut at the matches of one kind: an array of ``before`` (text
    since the match before), ``hit`` (null after the last match) and ``score``
    (null where the match is not confirmed)."""
    pieces = F.split(text, kind.pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    cuts = F.zip_with(pieces, hits, lambda before, hit: F.struct(before.alias("before"), hit.alias("hit")))

    def read(own: Column) -> Column:
        def marked(c: Column, at: Column) -> Column:
            valid = c["hit"].isNotNull() & _valid(kind.name, c["hit"])
            near = F.when(valid, F.lower(_around(own, at)).rlike(kind.words))
            return F.struct(c["before"].alias("before"), c["hit"].alias("hit"), near.alias("near"))

        return F.transform(own, marked)

    def judged(c: Column) -> Column:
        score = F.lit(kind.score) + F.when(c["near"], RAISE).otherwise(0.0)
        confirmed = c["near"].isNotNull() & (score >= 0.5)
        return F.struct(c["before"].alias("before"), c["hit"].alias("hit"), F.when(confirmed, score).alias("score"))

    found = _once(cuts, read)
    return F.transform(_once(found, _shared) if kind.score < 0.5 else found, judged)


def _hinted(text: Column, kind: Kind) -> Column:
    return text.contains(kind.hint) if len(kind.hint) == 1 else text.rlike(kind.hint)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it
    for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _spans(cuts: Column, kind: Kind) -> Column:
    """Places of the confirmed matches. The lengths before a match add up to
    its start; they are summed by blocks first, so that a text with very many
    matches does not sum them all for each."""

    def blocks_of(sizes: Column) -> Column:
        last = F.floor((F.size(sizes) - 1) / BLOCK).cast("int")
        numbers = F.sequence(F.lit(0), last)
        sums = F.transform(numbers, lambda b: _total(F.slice(sizes, b * BLOCK + 1, F.lit(BLOCK))))
        return _once(sums, lambda own: F.transform(numbers, lambda b: _total(F.slice(own, F.lit(1), b))))

    def place(sizes: Column, blocks: Column) -> Column:
        def placed(cut: Column, at: Column) -> Column:
            block = F.floor(at / BLOCK).cast("int")
            start = blocks[block] + _total(F.slice(sizes, block * BLOCK + 1, at % BLOCK)) + F.char_length(cut["before"])
            end = start + F.char_length(cut["hit"])
            return F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), cut["score"].alias("score"))

        return F.filter(F.transform(cuts, placed), lambda s: s["score"].isNotNull())

    sizes = F.transform(cuts, lambda c: F.char_length(c["before"]) + F.coalesce(F.char_length(c["hit"]), F.lit(0)))
    return _once(sizes, lambda each: _once(blocks_of(each), lambda blocks: place(each, blocks)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with column ``pii``: an array of ``kind, start, end, score``, by
    kind in the order of :data:`KINDS` and then by start.

    Places count code points from 0, ends are exclusive. Matches of one kind
    never overlap; those of different kinds may. Null and empty texts have an
    empty array. All columns of ``docs`` stay; one named ``pii`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    cut = docs.select(
        *[F.col(f"`{c}`") for c in docs.columns if c != "pii"],
        F.struct(*[F.when(_hinted(text, kind), _proposals(text, kind)).alias(kind.name) for kind in KINDS]).alias("pii"),
    )
    spans = [F.when(F.col(f"pii.{k.name}").isNull(), none).otherwise(_spans(F.col(f"pii.{k.name}"), k)) for k in KINDS]
    return cut.withColumn("pii", F.concat(*spans))


def _masked(mask: Column) -> Callable[[Column], Column]:
    return lambda c: F.concat(c["before"], F.when(c["score"].isNotNull(), mask).otherwise(F.coalesce(c["hit"], F.lit(""))))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets,
    such as ``[email]``, and ``n_chars``, where there is one, set to the new
    length of a changed text. Kinds that can hold another one's digits are
    masked first. Null and empty texts, the rows and all other columns stay as
    they are."""
    out = docs.withColumn("__masked", F.col("text"))
    text = F.col("__masked")
    for name in ("email", "iban", "phone", "card", "ssn", "ip"):
        kind = next(k for k in KINDS if k.name == name)
        parts = F.transform(_proposals(text, kind), _masked(F.lit(f"[{name}]")))
        out = out.withColumn("__masked", F.when(_hinted(text, kind), F.array_join(parts, "")).otherwise(text))
    size = F.when(text == F.col("text"), F.col("n_chars")).otherwise(F.char_length(text).cast("long")) if "n_chars" in docs.columns else None
    new = {"text": text.alias("text"), "n_chars": size.alias("n_chars") if size is not None else None}
    return out.select(*[new.get(c) if c in new else F.col(f"`{c}`") for c in docs.columns])
