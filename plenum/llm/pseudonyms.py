"""Personal data in texts replaced by pseudonyms of the same format.

Card, account, phone and national identity numbers, network addresses and dates
are validated and then permuted within their own format by a keyed Feistel
network: equal values get equal pseudonyms in every document, different values
different ones, and numbers with check digits still pass their check.  E-mail addresses and access tokens, which
have no fixed range to permute, get keyed hashes in their own form.  Everything
else in a text stays as it is.  All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
DATE = r"\d{4}-\d{2}-\d{2}|\d{1,2}[/.]\d{1,2}[/.]\d{4}"
#: The date of a timestamp, whose time of day stays.
STAMPED = r"\d{4}-\d{2}-\d{2}(?=T\d{2}:?\d{2})"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
#: Ten digits in groups of 3, 3 and 4 or in one; with a country code in any grouping; with a leading 0 in pairs or after an area code.
LOCAL = r"(?:\+\d{1,3}[ .-]?|1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|1?[2-9]\d{2}[2-9]\d{6}"
ABROAD = r"(?:\+|00)[1-9](?:[ ()./-]{0,3}\d){7,14}"
TRUNK = r"0[1-9](?<gap>[ .-]?)\d{2}(?:\k<gap>\d{2}){3}|\(?0[1-9]\d{0,3}(?:\) ?|[ /-])\d{3,8}(?:[ -]\d{2,6})?"
PHONE = f"{LOCAL}|{ABROAD}|{TRUNK}"
COUNTRY = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
#: What stays of a phone number: country code, and a 0 that is dialled only within the country.
DIALLED = rf"^(?:(?:\+|00)(?:{COUNTRY})(?:\D*\(0\))?|1(?=(?:\D*\d){{10}}$)|\(?0(?!\d\d[ .-]\d{{3}}[ .-]\d{{4}}$|\d\d\) ?\d{{3}}[ .-]\d{{4}}$))"
CARD = r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19}"
#: First digits of payment cards; others are those of loyalty cards, parcels, order numbers and times.
ISSUERS = r"^(?:2[2-7]|3[04-9]|[456])"
#: Length of an international bank account number by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "DZ|IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
ACCOUNT = "|".join(rf"(?:{lands})\d\d(?: ?[A-Z0-9]){{{length - 4}}}" for length, lands in ACCOUNT_LENGTHS.items())
#: Identity numbers of the United States, the United Kingdom, Spain (with a check letter) and France (with a check number).
SOCIAL = r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}"
INSURANCE = r"[A-CEGHJ-PR-TW-Z][A-CEGHJ-NPR-TW-Z](?: ?\d{2}){3} ?[A-D]"
LETTERED = r"\d{8}[ -]?[A-HJ-NP-TV-Z]"
LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
REGISTERED = r"[12] \d{2} \d{2} \d{2} \d{3} \d{3} \d{2}"
IDENTITY = f"{SOCIAL}|{INSURANCE}|{LETTERED}|{REGISTERED}"
TOKEN = r"[0-9a-f]{32,64}|[0-9A-F]{32,64}"
#: Candidates begin and end where no letter, digit or joining mark continues them.
CANDIDATE = rf"(?<![\p{{L}}\p{{N}}._%+-])(?:{EMAIL}|{STAMPED}|(?:{TOKEN}|{ACCOUNT}|{DATE}|{ADDRESS}|{IDENTITY}|{CARD}|{PHONE})(?![\p{{L}}\p{{N}}]|[.-]\d))"
#: Dates move within spans of 2 to the 16th days from here, some 179 years.
FIRST_DAY = "1900-01-01"
SIDE = 256


def _let(value: Column, use) -> Column:
    return F.transform(F.array(value), use)[0]


def _keyed(key: str | Column, kind: str, *values: Column) -> Column:
    """SHA-256 of the key, the kind of data and the values, in hexadecimal."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), *values), 256)


def permuted(left: Column, right: Column, left_size: Column, right_size: Column, key: str | Column, kind: str) -> Column:
    """The pair (left, right) permuted among all pairs below the two sizes: each round adds a keyed hash of one to the other."""

    def noise(turn: Column, other: Column) -> Column:
        return F.conv(F.substring(_keyed(key, kind, turn.cast("string"), other.cast("string")), 1, 15), 16, 10).cast("long")

    def turned(pair: Column, turn: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.when(turn % 2 == 0, F.struct(((a + noise(turn, b)) % left_size).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), ((b + noise(turn, a)) % right_size).alias("b"))
        )

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turned)


def permuted_digits(digits: Column, key: str | Column, kind: str) -> Column:
    """Another string of as many digits (2 to 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = permuted(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), size(half), size(rest), key, kind)
    return _let(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), half, "0"), F.lpad(p["b"].cast("string"), rest, "0")))


def check_sum(digits: Column) -> Column:
    """Luhn sum: from the right, every second digit counts double, less 9 if that exceeds 9."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order."""

    def place(char: Column, i: Column) -> Column:
        nth = F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"\D", ""))
        return F.when(char.rlike(r"\d"), F.substring(digits, nth, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(value, ""), place), "")


def _card(value: Column, key: str | Column) -> Column:
    """The issuer's digit stays, the check digit follows from the others; one in ten long numbers has a valid one by chance."""

    def changed(digits: Column) -> Column:
        first = F.substring(digits, 1, 1)
        body = F.concat(first, permuted_digits(F.substring(digits, F.lit(2), F.length(digits) - 2), key, "card"))
        checked = _let(body, lambda b: F.concat(b, ((10 - check_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
        return F.when(digits.rlike(ISSUERS) & (check_sum(digits) % 10 == 0), _let(checked, lambda c: _refilled(value, c)))

    return _let(F.regexp_replace(value, r"\D", ""), changed)


def _phone(value: Column, key: str | Column) -> Column:
    """The number within its country changes; 8 to 17 digits with all codes."""

    def changed(digits: Column) -> Column:
        kept = F.length(F.regexp_replace(F.regexp_extract(value, DIALLED, 0), r"\D", ""))
        number = permuted_digits(F.substring(digits, kept + 1, F.length(digits)), key, "phone")
        whole = F.concat(F.substring(digits, F.lit(1), kept), number)
        return F.when(F.length(digits).between(8, 17), _let(whole, lambda w: _refilled(value, w)))

    return _let(F.regexp_replace(value, r"\D", ""), changed)


def _remainder(characters: Column) -> Column:
    """Remainder by 97 of the number that digits and letters (A is 10, Z is 35) spell."""

    def add(total: Column, char: Column) -> Column:
        return F.when(char.rlike(r"\d"), total * 10 + F.ascii(char) - 48).otherwise(total * 100 + F.ascii(char) - 55) % 97

    return F.aggregate(F.split(characters, ""), F.lit(0), add)


def _account(value: Column, key: str | Column) -> Column:
    """Country and letters of the bank stay, the two check digits follow from the rest."""

    def changed(plain: Column) -> Column:
        land, body = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain))
        digits = permuted_digits(F.regexp_replace(body, r"\D", ""), key, "account")

        def checked(new: Column) -> Column:
            check = 98 - _remainder(F.concat(_refilled(body, new), land, F.lit("00")))
            return _refilled(value, F.concat(F.lpad(check.cast("string"), 2, "0"), new))

        valid = _remainder(F.concat(body, F.substring(plain, 1, 4))) == 1
        return F.when(valid, _let(digits, checked))

    return _let(F.replace(value, F.lit(" "), F.lit("")), changed)


def _identity(value: Column, key: str | Column) -> Column:
    """Letters and the first digit of French numbers stay; check letters and numbers follow from the rest."""
    digits = F.regexp_replace(value, r"\D", "")
    letter = lambda number: F.substring(F.lit(LETTERS), (number.cast("long") % 23 + 1).cast("int"), F.lit(1))
    rest = lambda number: F.lpad((97 - number.cast("long") % 97).cast("string"), 2, "0")
    lettered = _let(permuted_digits(digits, key, "identity"), lambda n: F.concat(_refilled(F.substring(value, F.lit(1), F.length(value) - 1), n), letter(n)))
    body = F.substring(digits, 1, 13)
    registered = _let(
        F.concat(F.substring(digits, 1, 1), permuted_digits(F.substring(digits, 2, 12), key, "identity")),
        lambda n: _refilled(value, F.concat(n, rest(n))),
    )
    return (
        F.when(value.rlike(f"^(?:{LETTERED})$"), F.when(F.right(value, F.lit(1)) == letter(digits), lettered))
        .when(value.rlike(f"^(?:{REGISTERED})$"), F.when(F.right(digits, F.lit(2)) == rest(body), registered))
        .otherwise(_let(permuted_digits(digits, key, "identity"), lambda n: _refilled(value, n)))
    )


def _address(value: Column, key: str | Column) -> Column:
    def changed(octets: Column) -> Column:
        whole = lambda i: F.get(octets, i) * SIDE + F.get(octets, i + 1)
        size = F.lit(SIDE * SIDE)
        pair = permuted(whole(0), whole(2), size, size, key, "address")
        parts = lambda p: [f(p[side]) for side in "ab" for f in (lambda n: F.floor(n / SIDE), lambda n: n % SIDE)]
        return F.when(F.array_max(octets) < SIDE, _let(pair, lambda p: F.concat_ws(".", *(n.cast("string") for n in parts(p)))))

    return _let(F.transform(F.split(value, r"\."), lambda part: part.cast("int")), changed)


def _date(value: Column, key: str | Column) -> Column:
    """ISO dates, and day, month, year with slashes or points, or month first if only that is a date; else no change."""
    iso = value.contains("-")
    parts = F.split(value, "[-/.]")
    ordered = lambda month, day: F.concat_ws("-", F.get(parts, 2), F.lpad(F.get(parts, month), 2, "0"), F.lpad(F.get(parts, day), 2, "0"))
    day_first = ordered(1, 0).try_cast("date")
    read = F.when(iso, value.try_cast("date")).otherwise(F.coalesce(day_first, ordered(0, 1).try_cast("date")))

    def changed(days: Column) -> Column:
        low = F.pmod(days, F.lit(SIDE * SIDE))
        pair = permuted(F.floor(low / SIDE), low % SIDE, F.lit(SIDE), F.lit(SIDE), key, "date")
        moved = _let(pair, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (days - low + p["a"] * SIDE + p["b"]).cast("int")))
        mark = F.regexp_extract(value, "[/.]", 0)
        written = lambda d: F.when(iso, F.date_format(d, "yyyy-MM-dd")).otherwise(
            F.concat(
                F.when(day_first.isNull(), F.date_format(d, "MM")).otherwise(F.date_format(d, "dd")), mark,
                F.when(day_first.isNull(), F.date_format(d, "dd")).otherwise(F.date_format(d, "MM")), mark, F.date_format(d, "yyyy"),
            )
        )
        return F.when(days.isNotNull(), _let(moved, written))

    return _let(F.date_diff(read, F.lit(FIRST_DAY).cast("date")), changed)


def _named(kind: str, replacement: Column) -> Column:
    return _let(replacement, lambda r: F.when(r.isNotNull(), F.struct(F.lit(kind).alias("kind"), r.alias("value"))))


def pseudonym(value: Column, key: str | Column) -> Column:
    """kind and replacement of one candidate; NULL if it is not valid personal data."""

    def is_a(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    token = F.substring(_keyed(key, "token", F.lower(value)), F.lit(1), F.length(value))
    kinds = (
        (value.contains("@"), "email", F.concat(F.lit("user-"), F.substring(_keyed(key, "email", F.lower(value)), 1, 16), F.lit("@example.invalid"))),
        (is_a(TOKEN), "token", F.when(value == F.upper(value), F.upper(token)).otherwise(token)),
        (is_a(ACCOUNT), "account", _account(value, key)),
        (is_a(DATE), "date", _date(value, key)),
        (is_a(ADDRESS), "address", _address(value, key)),
        (is_a(IDENTITY), "identity", _identity(value, key)),
        (is_a(CARD), "card", _card(value, key)),
        (is_a(PHONE), "phone", _phone(value, key)),
    )
    chosen = F.lit(None).cast("struct<kind: string, value: string>")
    for matches, kind, replacement in reversed(kinds):
        chosen = F.when(matches, _named(kind, replacement)).otherwise(chosen)
    return chosen


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, text with pseudonyms, n_replaced, and kinds (sorted, each once) of every document.

    The same ``key`` gives the same pseudonyms in any table; keep it secret and
    long.  It is read from a row of its own, so plans and logs do not show it.
    NULL text stays NULL with nothing replaced.  Every row has its own result,
    an empty table gives none, and other columns are not read.
    """
    secret = docs.sparkSession.sql("SELECT * FROM VALUES (:key) AS secrets(secret)", {"key": key}).scalar()
    has_any = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))
    found = F.when(has_any, F.regexp_extract_all("text", F.lit(CANDIDATE), 0))
    rows = docs.select("doc_id", "text", found.alias("found"), secret.alias("secret"))
    rows = rows.withColumn("changes", F.transform("found", lambda value: pseudonym(value, F.col("secret"))))
    written = F.zip_with("found", "changes", lambda value, change: F.coalesce(change["value"], value))
    pieces = F.zip_with(F.split("text", CANDIDATE, -1), written, lambda before, value: F.concat(before, F.coalesce(value, F.lit(""))))
    valid = F.filter("changes", lambda change: change.isNotNull())
    return rows.select(
        "doc_id",
        F.when(F.col("found").isNull(), F.col("text")).otherwise(F.array_join(pieces, "")).alias("text"),
        F.coalesce(F.size(valid), F.lit(0)).cast("long").alias("n_replaced"),
        F.coalesce(F.array_sort(F.array_distinct(F.transform(valid, lambda c: c["kind"]))), F.array().cast("array<string>")).alias("kinds"),
    )
