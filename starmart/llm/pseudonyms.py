"""Format-preserving pseudonyms for personal data.

Card numbers, phone numbers, network addresses and dates are found by pattern,
validated, and replaced by another valid value of the same format.  The
replacement is a keyed Feistel permutation: equal values stay equal across
documents, different ones stay different, and the key holder can undo it.
Mail addresses have no fixed format; their local part becomes a keyed name.

Defined cases: a null text stays null; numbers that fail validation stay as
they are; repeated rows get equal pseudonyms; an empty table gives an empty
result.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.spans import replace_matches
from starmart.llm.tables import read_table

MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec"
MONTH = (
    "(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?|Sep(?:tember)?|Oct(?:ober)?"
    "|Nov(?:ember)?|Dec(?:ember)?)"
)
YEAR = "(?:1[89]|20|21)[0-9]{2}"

#: Card numbers in groups of four, with any such groups beside them, in groups of
#: 4, 6 and 5 or 4, and in one run.
FOURS = r"[0-9]{4}(?:[ -][0-9]{4}(?![0-9]|-[0-9]{2}-)){3,}+(?:[ -][0-9]{1,3}(?![0-9/.-]))?"
LAYOUTS = rf"(?:{FOURS}|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{4,5}}|[0-9]{{13,19}})(?![0-9])"

#: Patterns by kind.  Each starts where no longer match could begin and never
#: steps back inside a run, so a scan is linear in the length of the text.  Repeated
#: groups without an upper bound keep what they took (``++``), since Java would keep a
#: stack frame for each turn otherwise.
KINDS = {
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "date": rf"(?<![0-9-]){YEAR}-[01][0-9]-[0-3][0-9](?![0-9-])",
    "written": rf"(?<![0-9./-])(?:{YEAR}(?:/[0-9]{{1,2}}/|\.[0-9]{{1,2}}\.)[0-9]{{1,2}}"
    rf"|[0-9]{{1,2}}(?:/[0-9]{{1,2}}/|\.[0-9]{{1,2}}\.|-[0-9]{{1,2}}-){YEAR})(?![0-9/-]|\.[0-9])",
    "named": rf"(?<![A-Za-z0-9])(?:[0-9]{{1,2}}\.? {MONTH}\.?,? {YEAR}|{MONTH}\.? [0-9]{{1,2}},? {YEAR})(?![0-9])",
    "phone": r"(?<![0-9+])\+[0-9]{1,3}(?:[ .-]?\([0-9]{2,4}\)|[ .-]?[0-9]{2,4}){2,5}(?![0-9])",
    "national": rf"(?<![0-9+./-])(?![0-9]{{1,6}}[ -]{LAYOUTS})(?:(?:1[ .-])?(?:\([2-9][0-9]{{2}}\) ?|[2-9][0-9]{{2}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}"
    r"|\(?00?[1-9][0-9]{0,4}\)?(?:[ /-]{1,3}[0-9]{2,8}){1,5}|00?[1-9][0-9]{8,10})(?![0-9]|[.-][0-9])",
    "address": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
    "card": rf"(?<![0-9-])(?:{LAYOUTS}|(?![0-9]+[ -]{LAYOUTS})[0-9]{{4}}(?:[ -]?[0-9]){{9,15}}(?![0-9]))",
}
ANY = "|".join(KINDS.values())

ROUNDS = 8

#: Dates are permuted within four centuries, whose days factor as 189 * 773.
FIRST_DATE = "1800-01-01"
DAY_FACTORS = (189, 773)

#: Dates whose order only a day above 12 tells are permuted again until they have
#: one.  About three in five days do, so this many turns always suffice.
WALK = 40


def permute(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: str) -> Column:
    """Permute pairs of numbers below ``sizes``: ``struct<left, right>``.

    In turn, each half is shifted by a keyed hash of the other.
    """

    def shift(number: Column, other: Column, size: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), size, turn, other), 256)
        return F.pmod(number + F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size), size)

    def turn(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, shift(state["left"], state["right"], sizes[0], i)).otherwise(state["left"]).alias("left"),
            F.when(even, state["right"]).otherwise(shift(state["right"], state["left"], sizes[1], i)).alias("right"),
        )

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn)


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Permute strings of 2 to 30 digits among those of equal length."""
    n_left = F.floor(F.length(digits) / 2).cast("int")
    n_right = F.length(digits) - n_left
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    halves = permute(
        F.substring(digits, F.lit(1), n_left), F.substring(digits, n_left + 1, n_right), (size(n_left), size(n_right)), key, kind
    )
    padded = lambda name, n: F.lpad(halves[name].cast("string"), n, "0")
    return F.concat(padded("left", n_left), padded("right", n_right))


def refill(form: Column, digits: Column) -> Column:
    """Put new digits in place of the digits of ``form``; its other characters stay."""

    def put(state: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(
            F.concat(state["out"], F.when(is_digit, F.substring(digits, state["i"], F.lit(1))).otherwise(char)).alias("out"),
            (state["i"] + is_digit.cast("int")).alias("i"),
        )

    return F.aggregate(F.split(form, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("i")), put, lambda s: s["out"])


def check_sum(digits: Column) -> Column:
    """The sum that a card number's check digit brings to a multiple of ten."""
    doubled = lambda d: d * 2 - F.when(d > 4, 9).otherwise(0)
    each = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int")),
    )
    return F.aggregate(each, F.lit(0), lambda total, d: total + d)


def cards_in(value: Column) -> Column:
    """The valid card numbers of a match, which may have other numbers beside them.

    Four groups that start like a bank card come first, then any four, then the whole.
    """
    fours = F.regexp_extract_all(value, F.lit(r"(?<![0-9])(?=([0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9]))"), F.lit(1))
    every = F.concat(F.filter(fours, lambda c: c.rlike("^[3-6]")), fours, F.array(value))
    digits = lambda c: F.regexp_replace(c, "[^0-9]", "")
    good = F.filter(every, lambda c: F.length(digits(c)).between(13, 19) & (check_sum(digits(c)) % 10 == 0))

    def take(state: Column, card: Column) -> Column:
        free = state["rest"].contains(card)
        return F.struct(
            F.when(free, F.replace(state["rest"], card, F.lit("#"))).otherwise(state["rest"]).alias("rest"),
            F.when(free, F.array_append(state["cards"], card)).otherwise(state["cards"]).alias("cards"),
        )

    start = F.struct(value.alias("rest"), F.array().cast("array<string>").alias("cards"))
    return F.aggregate(good, start, take, lambda state: state["cards"])


def written_date(value: Column) -> tuple[Column, Column, Column]:
    """Day of a date that isn't yyyy-MM-dd, whether only its day above 12 tells the order, and its form.

    With slashes the month comes first, otherwise the day, unless that can't be.
    """
    part = lambda i: F.regexp_extract(value, r"([0-9]+)[^0-9]+([0-9]+)[^0-9]+([0-9]+)", i)
    name = F.regexp_extract(value, MONTH, 0)
    slash = value.contains("/")
    year_first, named = F.length(part(1)) == 4, name != ""
    swapped = ~named & ~year_first & (F.when(slash, part(1)).otherwise(part(2)).cast("int") > 12)
    month_first = slash != swapped
    number = ((F.instr(F.lit(MONTHS), F.substring(name, 1, 3)) + 3) / 4).cast("int").cast("string")
    year = F.when(named, F.substring(value, -4, 4)).when(year_first, part(1)).otherwise(part(3))
    month = F.when(named, number).when(year_first | ~month_first, part(2)).otherwise(part(1))
    day = F.when(named, F.regexp_extract(value, "[0-9]+", 0)).when(year_first, part(3)).when(month_first, part(2)).otherwise(part(1))
    width = lambda p, letter: F.when(F.length(p) == 2, letter * 2).otherwise(letter)
    order = (
        F.when(year_first, F.concat(F.lit("yyyy~"), width(part(2), "M"), F.lit("~"), width(part(3), "d")))
        .when(month_first, F.concat(width(part(1), "M"), F.lit("~"), width(part(2), "d"), F.lit("~yyyy")))
        .otherwise(F.concat(width(part(1), "d"), F.lit("~"), width(part(2), "M"), F.lit("~yyyy")))
    )
    mark = F.regexp_extract(value, "[./-]", 0)
    spelled = F.regexp_replace(F.regexp_replace(value, f"{YEAR}$", "yyyy"), "[0-9]+", "d")
    spelled = F.replace(spelled, name, F.when(F.length(name) > 3, "MMMM").otherwise("MMM"))
    day_of = F.try_to_timestamp(F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), F.lit("yyyy-MM-dd")).cast("date")
    return day_of, swapped, F.when(named, spelled).otherwise(F.replace(order, F.lit("~"), mark))


def permute_day(date: Column, key: str) -> Column:
    """Permute the dates of four centuries."""
    day = F.date_diff(date, F.to_date(F.lit(FIRST_DATE)))
    halves = permute(F.floor(day / DAY_FACTORS[1]), day % DAY_FACTORS[1], tuple(map(F.lit, DAY_FACTORS)), key, "date")
    return F.date_add(F.to_date(F.lit(FIRST_DATE)), (halves["left"] * DAY_FACTORS[1] + halves["right"]).cast("int"))


def is_kind(value: Column, kind: str) -> Column:
    return value.rlike(f"^(?:{KINDS[kind]})$")


def valid(value: Column) -> Column:
    """Whether a match is a possible value of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    return (
        F.when(value.contains("@"), True)
        .when(is_kind(value, "written") | is_kind(value, "named"), written_date(value)[0].isNotNull())
        .when(is_kind(value, "date"), F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).isNotNull())
        .when(is_kind(value, "phone") | is_kind(value, "national"), F.length(digits).between(8, 15))
        .when(is_kind(value, "address"), F.forall(octets, lambda o: o <= 255))
        .otherwise(F.size(cards_in(value)) > 0)
    )


def pseudonym(value: Column, key: str) -> Column:
    """The replacement of a match; the match itself if it isn't valid."""
    name = F.concat(F.lit("user"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("mail"), F.lower(value)), 256), 1, 16))
    mail = F.concat(name, F.lit("@"), F.substring_index(value, "@", -1))

    date = F.date_format(permute_day(F.to_date(F.substring(value, 1, 10)), key), "yyyy-MM-dd")
    old_day, swapped, form = written_date(value)
    again = lambda d, _: F.when(swapped & (F.dayofmonth(d) <= 12), permute_day(d, key)).otherwise(d)
    new_day = F.aggregate(F.array(*map(F.lit, range(WALK))), permute_day(old_day, key), again)
    written = F.call_function("date_format", new_day.cast("timestamp"), form)

    country = F.regexp_extract(value, r"^(?:\+[0-9]{1,3}(?=[^0-9])|(?:1[ .-])?\(?(?:00?[1-9]|[2-9]))", 0)
    national = F.regexp_replace(F.substring(value, F.length(country) + 1, F.length(value)), "[^0-9]", "")
    phone = F.concat(
        country, refill(F.substring(value, F.length(country) + 1, F.length(value)), permute_digits(national, key, "phone"))
    )

    octet = lambda i: F.split(value, r"\.")[i].cast("long")
    pair = permute(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), (F.lit(65536), F.lit(65536)), key, "address")
    parts = [p for half in ("left", "right") for p in (F.floor(pair[half] / 256), pair[half] % 256)]
    address = F.concat_ws(".", *(p.cast("string") for p in parts))

    def card(old: Column) -> Column:
        digits = F.regexp_replace(old, "[^0-9]", "")
        body = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        last = F.pmod(-check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
        return refill(old, F.concat(body, last))

    cards = F.aggregate(cards_in(value), value, lambda text, old: F.replace(text, old, card(old)))

    new = (
        F.when(value.contains("@"), mail)
        .when(is_kind(value, "date"), date)
        .when(is_kind(value, "written") | is_kind(value, "named"), written)
        .when(is_kind(value, "phone") | is_kind(value, "national"), phone)
        .when(is_kind(value, "address"), address)
        .otherwise(cards)
    )
    return F.when(valid(value), new).otherwise(value)


def with_pseudonyms(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in every whole text; rows and columns stay."""
    return docs.withColumn(text, replace_matches(F.col(text), ANY, lambda value: pseudonym(value, key)))


def pseudonymised_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with pseudonyms, and the number of values replaced.

    Without a key, each run draws its own and its pseudonyms link within the run.
    """
    docs = read_table(spark, folder, "documents")
    n_values = lambda v: F.when(valid(v), F.when(is_kind(v, "card"), F.greatest(F.size(cards_in(v)), F.lit(1))).otherwise(1)).otherwise(0)
    found = F.when(F.col("text").rlike(ANY), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    n_replaced = F.aggregate(found, F.lit(0), lambda n, v: n + n_values(v))
    rows = docs.withColumn("n_replaced", F.coalesce(n_replaced, F.lit(0)).cast("long"))
    return with_pseudonyms(rows, key or secrets.token_hex(32)).select("doc_id", "text", "n_replaced")
