"""Format-preserving pseudonyms for personal data.

Numbers, dates, addresses and secrets found in a text are validated and then
replaced by a keyed permutation of their format: a card number becomes another
valid card number, a date another date.  Equal values get equal pseudonyms in
every document, so records stay linked, and separators and letter case stay as
they were.  Only SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 4
DATE = r"(?<![\d/-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})(?![\d/-])"
SSN = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
IP = (r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\d]|\.\d)")
LOCAL_PHONE = r"(?<![\d(])(?:\(\d{3}\)[ .-]?|\(?\d{3}\)?[ .-])\d{3}[ .-]\d{4}(?!\d)"
# A number in groups ends where a value of another kind begins.
APART = rf"(?! (?:{IP}|{DATE}|{SSN}|{LOCAL_PHONE}|[\w.%+-]++@))"
# Card numbers in any grouping, and in the usual ones, which can begin at each
# group of a longer row of numbers.
ANY_CARD = r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d]|-\d)"
USUAL_CARDS = [rf"(?<!\d)(?=({form})(?!\d))" for form in (
    r"\d{13,19}", r"[2-6]\d{3}([ -])\d{4}\2\d{4}\2\d{4}", r"3\d{3}[ -]\d{6}[ -]\d{4,5}",
    r"[2-6]\d{3}([ -])\d{4}\2\d{4}\2\d{4}\2\d{1,3}")]
# Country codes of telephone numbers.
COUNTRY = r"^\+([17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# What to look for, and the order in which a find is tried for its kind.
PATTERNS = {
    "secret": r"(?i:password|passwd|secret|token|api_?key)[ ]?[=:][ ]?[\"']?[A-Za-z0-9+/_-]{8,}+",
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": IP,
    "date": DATE,
    "phone": r"(?<![\d+])\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
             rf"|(?<![\d+])\+\d(?:{APART}(?:[ ./-]?\(?|\)[ ./-]?)\d){{7,14}}(?!\d)"
             rf"|{LOCAL_PHONE}",
    "ssn": SSN,
    "card": rf"(?<![\d-])(?=\d(?:[ -]?\d){{12}})\d++(?:{APART}[ -]\d++)*+",
}
# Numbers are only tried where one can begin, names and labels where a word does.
ANY = (r"(?=[\d(+])(?:" + "|".join(PATTERNS[k] for k in ("ip", "date", "phone", "ssn", "card")) + ")"
       r"|(?<![A-Za-z0-9])(?:" + PATTERNS["secret"] + "|" + PATTERNS["email"] + ")")
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FIRST_DAY = "1900-01-01"
# Dates of these squared many days from the first on are permuted: to 2101-01-27.
DAY_ROOT = 271


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used;
    Spark otherwise repeats it at every place, inside of loops too."""
    return F.transform(F.array(value), use)[0]


def _digest(key: str, turn: Column, half: Column) -> Column:
    """Keyed hash of one half in one turn, as 64 hexadecimal digits."""
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), half.cast("string")), 256)


def _draw(key: str, turn: Column, half: Column) -> Column:
    """A keyed pseudo-random integer of 48 bits."""
    return F.conv(F.substring(_digest(key, turn, half), 1, 12), 16, 10).cast("long")


def permute_number(value: Column, root: int, key: str) -> Column:
    """Keyed permutation of the numbers below ``root`` squared."""
    start = F.struct(F.floor(value / root).cast("long").alias("l"), (value % root).cast("long").alias("r"))
    done = F.reduce(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, i: F.struct(
        s["r"].alias("l"), ((s["l"] + _draw(key, i, s["r"])) % root).alias("r")),
        lambda s: s["l"] * root + s["r"])
    return done


def _byte(digest: Column, at: Column) -> Column:
    """The byte of a hexadecimal digest for a place counted from 1."""
    high = (2 * at - 2) % 64 + 1
    one, two = (F.instr(F.lit("0123456789abcdef"), F.substr(digest, i, F.lit(1))) - 1 for i in (high, high + 1))
    return one * 16 + two


def _shift(char: Column, by: Column, hexadecimal: bool) -> Column:
    """Move a character on within its own kind."""
    low, up = (LOWER[:6], UPPER[:6]) if hexadecimal else (LOWER, UPPER)
    moved = char
    for alphabet in (DIGITS, low, up):
        at = F.instr(F.lit(alphabet), char)
        moved = F.when(at > 0, F.substr(F.lit(alphabet), ((at - 1 + by) % len(alphabet) + 1).cast("int"), F.lit(1))) \
            .otherwise(moved)
    return moved


def permute_text(value: Column, key: str, hexadecimal: bool = False) -> Column:
    """Keyed permutation of the texts that have a digit, a small or a capital
    letter at the same places."""
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), half).alias("l"),
                     F.substr(value, half + 1, F.length(value)).alias("r"))

    def turn(s: Column, i: Column) -> Column:
        places = F.when(F.length(s["l"]) > 0, F.sequence(F.lit(1), F.length(s["l"]))).otherwise(F.array().cast("array<int>"))
        # Each place takes two digits of the digest, over again after 32 places.
        moved = _bound(_digest(key, i, s["r"]), lambda drawn: F.array_join(F.transform(
            places, lambda at: _shift(F.substr(s["l"], at, F.lit(1)), _byte(drawn, at), hexadecimal)), ""))
        return F.struct(s["r"].alias("l"), moved.alias("r"))

    # After an even number of turns both halves are back at their places.
    return F.reduce(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["l"], s["r"]))


def _refill(value: Column, letters: Column) -> Column:
    """Put letters and digits in place of those of ``value``, in order."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def put(s: Column, at: Column, letters: Column) -> Column:
        char = F.substr(value, at, F.lit(1))
        fits = char.rlike("[0-9A-Za-z]")
        return F.struct(F.concat(s["out"], F.when(fits, F.substr(letters, s["next"], F.lit(1))).otherwise(char)).alias("out"),
                        (s["next"] + fits.cast("int")).alias("next"))
    return _bound(letters, lambda bound: F.reduce(
        F.sequence(F.lit(1), F.length(value)), start, lambda s, at: put(s, at, bound), lambda s: s["out"]))


def check_sum(digits: Column) -> Column:
    """Luhn sum of a number whose last digit is the check digit."""
    n = F.length(digits)

    def add(total: Column, at: Column) -> Column:
        digit = F.substr(digits, at, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when((n - at) % 2 == 0, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))
    return F.reduce(F.sequence(F.lit(1), n), F.lit(0), add)


def _card(value: Column, key: str) -> Column:
    """Each number in a row of digits that passes the card check becomes
    another one with the same first digit; any other number stays."""
    def other(digits: Column) -> Column:
        body = F.concat(F.substr(digits, F.lit(1), F.lit(1)),
                        permute_text(F.substr(digits, F.lit(2), F.length(digits) - 2), key))
        return _bound(F.concat(body, F.lit("0")), lambda open_: F.concat(
            F.substr(open_, F.lit(1), F.length(open_) - 1), ((10 - check_sum(open_) % 10) % 10).cast("string")))

    def replaced(row: Column, card: Column) -> Column:
        return _bound(F.regexp_replace(card, "[^0-9]", ""), lambda digits: F.when(
            check_sum(digits) % 10 == 0, F.replace(row, card, _refill(card, other(digits)))).otherwise(row))

    # Once a number is replaced, longer ones that it is a part of are not found any more.
    numbers = F.concat(*(F.regexp_extract_all(value, F.lit(form), F.lit(1)) for form in USUAL_CARDS),
                       F.regexp_extract_all(value, F.lit(ANY_CARD), F.lit(0)))
    return F.reduce(F.array_distinct(numbers), value, replaced)


def _date(value: Column, key: str) -> Column:
    """A real date becomes another one in the same format.  With slashes, the
    month comes first only where the date is none otherwise."""
    out = value
    for shape, form in (("^....-", "yyyy-MM-dd"), ("^../", "MM/dd/yyyy"), ("^../", "dd/MM/yyyy")):
        day = F.datediff(F.try_to_date(value, form), F.lit(FIRST_DAY).cast("date"))
        other = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), permute_number(day, DAY_ROOT, key).cast("int")), form)
        out = F.when(value.rlike(shape) & day.between(0, DAY_ROOT ** 2 - 1), other).otherwise(out)
    return out


def _address(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.")
    number = reduce(lambda n, k: n * 256 + parts[k].cast("long"), range(4), F.lit(0).cast("long"))
    other = permute_number(number, 1 << 16, key)
    return F.concat_ws(".", *(F.shiftright(other, 8 * k).bitwiseAND(255).cast("string") for k in (3, 2, 1, 0)))


def _digits(value: Column, key: str) -> Column:
    """All digits change but those of a country code."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    fixed = F.length(F.regexp_extract(F.regexp_replace(value, "[^0-9+]", ""), COUNTRY, 1))
    return _refill(value, F.concat(F.substr(digits, F.lit(1), fixed),
                                   permute_text(F.substr(digits, fixed + 1, F.length(digits)), key)))


def _mail(value: Column, key: str) -> Column:
    """Only the name before the @ changes."""
    return F.concat(permute_text(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1))


def _secret(value: Column, key: str) -> Column:
    label = F.regexp_extract(value, r"^([A-Za-z_]+[ ]?[=:][ ]?[\"']?)", 1)
    rest = F.substr(value, F.length(label) + 1, F.length(value))
    return F.concat(label, F.when(rest.rlike("^[0-9a-fA-F]+$"), permute_text(rest, key, hexadecimal=True))
                    .otherwise(permute_text(rest, key)))


_MAKERS = {"secret": _secret, "email": _mail, "ip": _address, "date": _date, "phone": _digits, "ssn": _digits, "card": _card}


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value."""
    out = value
    for kind in reversed(PATTERNS):
        out = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), _MAKERS[kind](value, f"{key}|{kind}")).otherwise(out)
    return out


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The same rows and columns with pseudonyms in the texts, and one more
    column, ``values_replaced``.

    Values that only look like a card number or a date, but fail its check, are
    left alone.  A null text stays null.  Rows need no id, and repeated rows are
    changed alike.
    """
    text = F.col(f"`{text_col}`")
    found = docs.withColumn("__found", F.regexp_extract_all(text, F.lit(ANY), F.lit(0))) \
        .withColumn("__other", F.when(F.size("__found") > 0, F.transform("__found", lambda v: pseudonym(v, key))))
    between = F.split(text, ANY, -1)
    merged = F.array_join(F.zip_with(between, F.col("__other"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("__found", "__other", lambda a, b: a != b), lambda x: x))
    return found.select(
        *(F.when(F.size("__found") > 0, merged).otherwise(text).alias(c) if c == text_col else F.col(f"`{c}`")
          for c in docs.columns if c not in ("values_replaced",)),
        F.when(F.size("__found") > 0, changed).otherwise(0).alias("values_replaced"))
